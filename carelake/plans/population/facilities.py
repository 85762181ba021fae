"""Encounter volume and claim cost reports by facility and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    month,
    year,
)

from carelake.functions.numbers import ratio
from carelake.functions.records import alias_columns, record
from carelake.functions.text import clean_facility_name
from carelake.functions.times import format_year_month
from carelake.operators.ranking import largest_first, top, top_k_per_group
from carelake.plans.population.views import PATIENT_KEY, Population

# A patient with more encounters than this at one facility is a frequent visitor there.
FREQUENT_VISITOR_THRESHOLD = 50

# 2**14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def facility_costs(population: Population, k: int = 8) -> DataFrame:
    """Return claim metrics for the top ``k`` facilities by encounters; the null facility is ranked too."""
    encounter_count = count("*")
    revenue = F.sum("claim")
    facility_metrics = (
        population.visits("facility", "claim")
        .groupBy("facility")
        .agg(
            *alias_columns(
                total_encounters=encounter_count,
                avg_claim_cost=ratio(revenue, encounter_count),
                total_revenue=revenue,
            )
        )
    )
    return top(facility_metrics, k, largest_first("total_encounters", "facility"))


def facility_performance(population: Population, k: int = 10) -> DataFrame:
    """Return the top ``k`` facilities by revenue and by encounters, with distinct patient counts."""
    encounter_count = count("*")
    revenue = F.sum("claim")
    patient_count = count_distinct(PATIENT_KEY)
    facility_metrics = (
        population.visits("facility", PATIENT_KEY, "claim")
        .groupBy("facility")
        .agg(
            *alias_columns(
                total_encounters=encounter_count,
                total_revenue=revenue,
                avg_claim_cost=ratio(revenue, encounter_count),
                unique_patients=patient_count,
                encounters_per_patient=ratio(encounter_count, patient_count),
            )
        )
    )
    scores = array(
        record(ranked_by=lit("revenue"), score="total_revenue"),
        record(ranked_by=lit("visits"), score="total_encounters"),
    )
    facility_scores = facility_metrics.select("*", inline(scores))
    ranked_facilities = top_k_per_group(
        facility_scores, "ranked_by", k, largest_first("score", "facility")
    )
    return ranked_facilities.select("ranked_by", "rank", *facility_metrics.columns)


def is_facility(name: str) -> Column:
    """Check whether ``facility`` matches ``name``, given in either its staged or raw source form."""
    return col("facility").isin(lit(name), clean_facility_name(lit(name)))


def frequent_visitors(
    population: Population,
    visit_threshold: int = FREQUENT_VISITOR_THRESHOLD,
    facility: str | None = None,
) -> DataFrame:
    """Return patients with over ``visit_threshold`` encounters at ``facility``, or any one if None."""
    frequent_patients = _count_visits_per_patient(population).filter(
        col("num_encounters") > visit_threshold
    )
    return (
        frequent_patients
        if facility is None
        else frequent_patients.filter(is_facility(facility))
    )


def compute_facility_utilization(
    population: Population, visit_threshold: int = FREQUENT_VISITOR_THRESHOLD
) -> DataFrame:
    """Count ``total_encounters`` and ``frequent_visitors`` for each non-null facility."""
    encounter_count = col("num_encounters")
    return (
        _count_visits_per_patient(population)
        .groupBy("facility")
        .agg(
            *alias_columns(
                total_encounters=F.sum(encounter_count),
                frequent_visitors=count_if(encounter_count > visit_threshold),
            )
        )
    )


def monthly_trend(population: Population, first_months: int | None = None) -> DataFrame:
    """Aggregate encounters and claims per non-empty calendar month, optionally the ``first_months``."""
    encounter_count = count("*")
    total_cost = F.sum("claim")
    monthly_metrics = (
        population.visits("start_time", "claim")
        .groupBy(
            *alias_columns(
                visit_year=year("start_time"), visit_month=month("start_time")
            )
        )
        .agg(
            *alias_columns(
                encounter_count=encounter_count,
                total_cost=total_cost,
                avg_cost=ratio(total_cost, encounter_count),
            )
        )
    )
    if first_months is None:
        return monthly_metrics
    return monthly_metrics.orderBy("visit_year", "visit_month").limit(first_months)


def estimate_distinct_patients(population: Population) -> DataFrame:
    """Count encounters and estimate distinct patients per facility, by month and for ``all`` months.

    Only HyperLogLog sketches are shuffled; the overall estimate unions the monthly sketches.
    """
    monthly_sketches = (
        population.visits("facility", PATIENT_KEY, "start_time")
        .groupBy("facility", format_year_month(col("start_time")).alias("month"))
        .agg(
            *alias_columns(
                visits=count("*"), patients=hll_sketch_agg(PATIENT_KEY, HLL_LG_CONFIG_K)
            )
        )
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("facility", "period")
        .agg(
            F.sum("visits").alias("num_encounters"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def _count_visits_per_patient(population: Population) -> DataFrame:
    return (
        population.visits("facility", PATIENT_KEY)
        .filter(isnotnull("facility"))
        .groupBy("facility", PATIENT_KEY)
        .agg(count("*").alias("num_encounters"))
    )
