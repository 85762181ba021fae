"""Entry points that run the operations reports on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.model.build import write_model_from_landing
from carelake.plans.model.study import open_study
from carelake.plans.operations import jobs, stays, workload
from carelake.session import new_scratch_path
from carelake.sources.layers import Layer
from carelake.window import STUDY_WINDOW


def run_operations_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model, publish the seven reports from it, and return the size of each."""
    model_folder = write_model_from_landing(spark, folder, jobs.REPORTED_TABLES)
    reports = jobs.publish_operations_reports(
        spark, model_folder, new_scratch_path(spark, "reports")
    )
    return jobs.summarize_report_sizes(reports)


def export_ordered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five unranked reports as sorted CSV files and read their rows back."""
    study = open_study(spark, folder).with_stored_encounters(
        "organization", "provider", "encounterclass"
    )
    export = jobs.export_ordered_reports(
        study, study.window, Layer.scratch(spark, "reports")
    )
    return jobs.read_exported_lines(export)


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average length of stay by facility and department group."""
    return stays.length_of_stay(open_study(spark, folder))


def facility_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed encounter count and average length of stay per facility."""
    return stays.facility_stays(open_study(spark, folder))


def top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent diagnoses for encounters in the study window."""
    return stays.top_diagnoses(open_study(spark, folder))


def department_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encounter count and hours of care per department group."""
    return stays.department_volume(open_study(spark, folder))


def department_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Return utilization per department group and register it as a temp view of the same name."""
    utilization = stays.department_utilization(open_study(spark, folder))
    utilization.createOrReplaceTempView(stays.UTILIZATION_VIEW)
    return utilization


def provider_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten provider-facility pairs by appointment count."""
    return workload.provider_workload(open_study(spark, folder))


def overloaded_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return providers with an above-average appointment count."""
    return workload.overloaded_providers(open_study(spark, folder))


def provider_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return appointment counts and minutes per provider and day in the study window."""
    study = open_study(spark, folder)
    return workload.provider_daily_workload(study, STUDY_WINDOW.start, STUDY_WINDOW.end)


def workload_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of appointments handled by the busiest 10% of providers."""
    return workload.workload_concentration(open_study(spark, folder))
