"""Build the dashboard snapshot: counters stored as ``metric``, ``item`` and ``value`` rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, when

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns, record
from carelake.functions.times import utc_now
from carelake.operators.joins import union_all
from carelake.operators.ranking import largest_first, top, top_k_per_group
from carelake.plans.documents.assembly import DATA_VERSION
from carelake.plans.population.conditions import get_top_conditions
from carelake.plans.population.patients import COST_BRACKETS, CostBracket, is_high_cost
from carelake.plans.population.views import Population, read_stored_population
from carelake.sources.layers import Layer, Release

SNAPSHOT = "snapshot"
ALL_FACILITIES = "all_facilities"

# Number of facilities and conditions shown in the dashboard rankings.
NUM_TOP_FACILITIES = 15
NUM_TOP_CONDITIONS = 20

# Metric names.
TOTAL_PATIENTS = "total_patients"
HIGH_COST_PATIENTS = "high_cost_patients"
FACILITY_VISITS = "departments"
TOP_CONDITIONS = "top_conditions"
COST_DISTRIBUTION = "cost_distribution"


def refresh_snapshot(
    spark: SparkSession,
    document_folder: str,
    snapshot_folder: str,
    facilities: int = NUM_TOP_FACILITIES,
    conditions: int = NUM_TOP_CONDITIONS,
    **properties: Any,
) -> Release:
    """Recompute the counters from the stored documents and publish a new snapshot.

    ``facilities`` and ``conditions`` set the size of the two rankings. Visit counts for all
    facilities are written to a separate table as the baseline for the live totals.
    """
    population = read_stored_population(spark, document_folder)
    counters = [
        patient_counters(population, COST_BRACKETS),
        facility_counters(population, facilities),
        condition_counters(population, conditions),
    ]
    tables = {
        SNAPSHOT: _add_audit_columns(union_all(counters)),
        ALL_FACILITIES: facility_counters(population),
    }
    return Layer(spark, snapshot_folder).publish(tables, **properties)


def publish_snapshot(counters: DataFrame, layer: Layer) -> Release:
    """Publish the given counters as the layer's snapshot."""
    return layer.publish({SNAPSHOT: _add_audit_columns(counters)})


def get_baseline_counters(release: Release) -> DataFrame:
    """Return the snapshot's counters, with all facilities instead of the top ones if available."""
    if ALL_FACILITIES not in release:
        return release[SNAPSHOT]
    other_counters = release[SNAPSHOT].filter(col("metric") != FACILITY_VISITS)
    return union_all([other_counters, release[ALL_FACILITIES]])


def read_snapshot(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Read the current snapshot."""
    return Layer(spark, snapshot_folder).current()[SNAPSHOT]


def patient_counters(
    population: Population, brackets: Sequence[CostBracket] = ()
) -> DataFrame:
    """Count all patients, high-cost patients and patients per cost bracket in a single pass."""

    def build_counter(metric: str, item: str | None, predicate: Column) -> Column:
        return record(
            metric=lit(metric), item=lit(item).cast("string"), value=count_if(predicate)
        )

    counters = array(
        build_counter(TOTAL_PATIENTS, None, lit(True)),
        build_counter(HIGH_COST_PATIENTS, None, is_high_cost()),
        *(
            build_counter(
                COST_DISTRIBUTION, b.name.lower().replace(" ", "_"), b.holds()
            )
            for b in brackets
        ),
    )
    return (
        population.patients("total_expenses")
        .agg(counters.alias("all"))
        .select(inline("all"))
    )


def facility_counters(population: Population, k: int | None = None) -> DataFrame:
    """Count visits per facility, including the unknown one, optionally limited to the top ``k``."""
    visit_counts = population.visits("facility").groupBy("facility").count()
    if k is not None:
        visit_counts = top(visit_counts, k, largest_first("count", "facility"))
    return to_counters(visit_counts, FACILITY_VISITS, "facility", "count")


def condition_counters(population: Population, k: int) -> DataFrame:
    """Count diagnosis records for the ``k`` most frequent conditions."""
    return to_counters(
        get_top_conditions(population, k), TOP_CONDITIONS, "description", "num_records"
    )


def to_counters(
    df: DataFrame, metric: str, item: Column | str, value: str
) -> DataFrame:
    """Convert report rows to counters for a single metric."""
    return df.select(*alias_columns(metric=lit(metric), item=item, value=value))


def metric_total(metric: str) -> Column:
    """Return an aggregate expression that sums the counter values of one metric."""
    return total(when(col("metric") == metric, col("value")))


def build_leaderboards(counters: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top ``k`` facilities and the top ``k`` conditions by counter value."""
    candidates = counters.filter(col("metric").isin(FACILITY_VISITS, TOP_CONDITIONS))
    ranked = top_k_per_group(candidates, "metric", k, largest_first("value", "item"))
    return ranked.select("metric", "rank", "item", "value")


def _add_audit_columns(counters: DataFrame) -> DataFrame:
    return counters.withColumns(
        {"data_version": lit(DATA_VERSION), "updated_at": utc_now()}
    )
