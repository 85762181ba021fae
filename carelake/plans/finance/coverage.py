"""Find gaps in patients' insurance coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    year,
)

from carelake.functions.records import alias_columns
from carelake.operators.joins import lookup, union_all
from carelake.plans.model.study import Study
from carelake.window import AS_OF

NO_INSURANCE = "No Insurance"


def coverage_gaps(study: Study, last_year: int = AS_OF.year) -> DataFrame:
    """Return one row per patient and maximal run of consecutive uninsured years.

    The observation period runs from the patient's first payer span or retained encounter through
    ``last_year`` or the year of death, whichever is earlier. Spans with a null end year are
    open-ended. Spans are pre-aggregated to the latest covered year per start year, which limits
    the sort to one span per patient and year.
    """
    start = col("start_year").cast("bigint")
    end = col("end_year").cast("bigint")
    payers = study.select("payers", "payer_id", "payer_name")
    coverage_end = when(
        col("payer_name") != NO_INSURANCE, coalesce(end, lit(last_year))
    )
    spans = (
        lookup(study.select("payer_transitions", any_patient=True), payers, "payer_id")
        .filter(start <= coalesce(end, start))
        .select("patient_id", *alias_columns(year=start, reach=coverage_end))
    )
    encounters = study.kept_encounters.select(
        *alias_columns(patient_id="patient", year=year("start_time"), seen=lit(True))
    )
    patient_years = (
        union_all([spans, encounters])
        .groupBy("patient_id", "year")
        .agg(*alias_columns(reach=F.max("reach"), seen=F.max("seen")))
    )
    insured_span = when(isnotnull("reach"), struct("year", "reach"))
    timelines = (
        patient_years.groupBy("patient_id")
        .agg(
            *alias_columns(
                first=F.min("year"),
                spans=collect_list(insured_span),
                seen=F.max("seen"),
            )
        )
        .filter("seen")
        .join(
            study.select("patients", "patient_id", "deathdate", any_patient=True),
            "patient_id",
        )
        .withColumn("last", least(year("deathdate"), lit(last_year)).cast("bigint"))
    )

    # A gap ends where the next span starts, so append a sentinel span to capture a trailing gap.
    sentinel_span = struct(*alias_columns(year=col("last") + 1, reach=col("last") + 1))
    patient_window = Window.partitionBy("patient_id").orderBy("year")
    preceding_rows = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = timelines.select("*", inline(array_append("spans", sentinel_span))).select(
        *alias_columns(
            patient_source_id="patient_id",
            since=greatest("first", F.max("reach").over(preceding_rows) + 1),
            until=least("last", col("year") - 1),
        )
    )
    return gaps.filter("since <= until").selectExpr(
        "patient_source_id",
        "int(since) AS gap_start_year",
        "int(until) AS gap_end_year",
        "until - since + 1 AS num_years",
    )
