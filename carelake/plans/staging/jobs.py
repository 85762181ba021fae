"""Load a delivery of CSV extracts into the staging layer."""

from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from carelake.operators.joins import union_all
from carelake.session import run_concurrently
from carelake.sources.csv_files import (
    GZIP_OPTIONS,
    read_extract,
    write_extract,
    write_extract_lines,
)
from carelake.sources.extracts import EXTRACTS, MODEL_EXTRACTS
from carelake.sources.landing import LandingZone
from carelake.sources.layers import Layer, Release


def export_extracts(
    spark: SparkSession, landing_folder: str, extract_folder: str, gzip: bool = False
) -> None:
    """Export a landing zone's extracts as CSV files to a folder with no existing extracts.

    With ``gzip`` the files are not splittable, but each contains only the input of one task.
    """
    landing = LandingZone(spark, landing_folder)
    options = GZIP_OPTIONS if gzip else {}

    def export(name: str) -> None:
        if name in MODEL_EXTRACTS:
            write_extract(landing.raw(name), extract_folder, name, **options)
        else:
            write_extract_lines(
                landing.data_lines(name), extract_folder, name, **options
            )

    run_concurrently(spark, {name: partial(export, name) for name in EXTRACTS})


def load_staging(
    spark: SparkSession,
    extract_folder: str,
    staging_folder: str,
    multiline: Collection[str] = (),
    **properties: Any,
) -> Release:
    """Replace the staging layer with the fifteen extracts of a delivery.

    Line breaks inside quoted fields are detected automatically. ``multiline`` lists extracts that
    are known to contain them, which skips the detection scan.
    """
    draft = Layer(spark, staging_folder).draft()

    def load(name: str) -> None:
        raw_df = read_extract(spark, extract_folder, name, multiline=name in multiline)
        draft.write(name, EXTRACTS[name].stage(raw_df))

    run_concurrently(spark, {name: partial(load, name) for name in EXTRACTS})
    return draft.publish(**properties)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and per-column null counts, using one scan per table."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"'{column}', count(*) - count(`{column}`)" for column in df.columns
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS num_rows",
            f"map({null_counts_sql}) AS nulls",
        )

    return (
        union_all(count_nulls(name, df) for name, df in tables.items())
        .select("*", explode("nulls").alias("column_name", "num_nulls"))
        .select("table_name", "column_name", "num_rows", "num_nulls")
    )
