"""Entry points that run the patient journey queries on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.journeys import flow, readmissions
from carelake.plans.model.study import open_study


def readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day inpatient readmission rate for each facility."""
    study = open_study(spark, folder)
    return readmissions.readmission_rates(study, study.window)


def patient_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return transition counts and average time gaps between department groups."""
    return flow.patient_flow(open_study(spark, folder))


def facility_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each facility's peak number of concurrent encounters, for staffing decisions."""
    return flow.peak_load(open_study(spark, folder))
