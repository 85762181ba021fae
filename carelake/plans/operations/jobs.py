"""Publish the operations reports from the stored model."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns
from carelake.operators.joins import union_all
from carelake.operators.numbering import with_unique_key
from carelake.operators.ranking import largest_first
from carelake.operators.sequences import with_group_position
from carelake.plans.model.schema import Model, StoredModel
from carelake.plans.operations import stays, workload
from carelake.sources.layers import Layer, Release
from carelake.window import StudyWindow

REPORTED_TABLES = (
    "patients",
    "organizations",
    "providers",
    "encounters",
    "appointments",
    "conditions",
)

# Maps each report to the column that holds its per-group record count.
COUNT_COLUMNS = {
    "length_of_stay": "num_encounters",
    "top_diagnoses": "num_cases",
    "provider_workload": "num_appointments",
    "overloaded_providers": "num_appointments",
    "provider_daily_workload": "num_appointments",
    "department_volume": "num_encounters",
    "department_utilization": "num_encounters",
}


class ReportSortSpec(NamedTuple):
    """A report's metric and key columns, and whether to sort by ``value`` or by the keys alone."""

    value: str
    subject: str
    detail: str | None = None
    largest_first: bool = True


# Sort order of the reports that have no rank column.
REPORT_SORT_SPECS = {
    "length_of_stay": ReportSortSpec(
        "avg_stay_hours", "organization_name", "department"
    ),
    "overloaded_providers": ReportSortSpec("num_appointments", "provider_source_id"),
    "provider_daily_workload": ReportSortSpec(
        "num_appointments", "provider_source_id", "appt_date", False
    ),
    "department_volume": ReportSortSpec("num_encounters", "department"),
    "department_utilization": ReportSortSpec("num_encounters", "department"),
}


def publish_operations_reports(
    spark: SparkSession, model_folder: str, report_folder: str
) -> Release:
    """Overwrite the seven operations reports and register department utilization as a temp view."""
    model_release = Layer(spark, model_folder).current()
    model = StoredModel(model_release)
    window = StudyWindow.parse(model_release.properties["window"])
    ranked_builders = {
        "top_diagnoses": partial(stays.top_diagnoses, model),
        "provider_workload": partial(workload.provider_workload, model),
    }
    reports = Layer(spark, report_folder).publish(
        ranked_builders | _get_sorted_report_builders(model, window)
    )
    reports["department_utilization"].createOrReplaceTempView(stays.UTILIZATION_VIEW)
    return reports


def export_ordered_reports(model: Model, window: StudyWindow, layer: Layer) -> Release:
    """Overwrite the CSV export of the unranked reports; file name order preserves the row order."""
    return layer.publish(_get_sorted_report_builders(model, window), "csv")


def read_exported_lines(export: Release) -> DataFrame:
    """Read every exported data row with its 1-based ``position`` across its report's files."""

    def read_report_lines(name: str, sort_spec: ReportSortSpec) -> DataFrame:
        return with_unique_key(export[name], "line").select(
            "line",
            "_metadata.file_name",
            *alias_columns(
                report=lit(name),
                subject=sort_spec.subject,
                detail=f"string({sort_spec.detail or 'NULL'})",
                value=col(sort_spec.value).cast("decimal(18,1)"),
            ),
        )

    all_lines = union_all(
        read_report_lines(*report) for report in REPORT_SORT_SPECS.items()
    )
    return with_group_position(all_lines, "report", ["file_name", "line"]).selectExpr(
        "report", "position + 1 AS position", "subject", "detail", "value"
    )


def summarize_report_sizes(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count and the sum of its count column."""
    return union_all(
        reports[name].agg(
            lit(name).alias("report"),
            count("*").alias("num_rows"),
            total(count_col).alias("total"),
        )
        for name, count_col in COUNT_COLUMNS.items()
    )


def _get_sorted_report_builders(
    model: Model, window: StudyWindow
) -> dict[str, Callable[[], DataFrame]]:
    builders = {
        "length_of_stay": stays.length_of_stay,
        "overloaded_providers": workload.overloaded_providers,
        "provider_daily_workload": partial(
            workload.provider_daily_workload,
            first_day=window.start,
            last_day=window.end,
        ),
        "department_volume": stays.department_volume,
        "department_utilization": stays.department_utilization,
    }

    def build_sorted_report(name: str) -> DataFrame:
        sort_spec = REPORT_SORT_SPECS[name]
        key_cols = list(filter(None, (sort_spec.subject, sort_spec.detail)))
        sort_order = (
            largest_first(sort_spec.value, *key_cols)
            if sort_spec.largest_first
            else key_cols
        )
        return builders[name](model).orderBy(*sort_order)

    return {name: partial(build_sorted_report, name) for name in builders}
