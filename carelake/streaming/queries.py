"""Run the streaming jobs on all available data in a landing folder and return their results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.joins import union_all
from carelake.plans.dashboard.snapshot import (
    facility_counters,
    patient_counters,
    publish_snapshot,
)
from carelake.plans.model.study import open_study
from carelake.plans.population.views import Population, open_population
from carelake.session import new_scratch_path, scratch_table
from carelake.sources.extracts import EXTRACTS
from carelake.sources.landing import ACTIVITY_SCHEMA, LandingZone
from carelake.sources.layers import Layer
from carelake.streaming import dashboard
from carelake.streaming.arrivals import read_file_stream, replay
from carelake.streaming.ingest import EncounterIngest

# Network-wide views, with no breakdown by facility.
NETWORK_VIEWS = ("patient_total", "daily_encounters")


def run_live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient, daily and facility counters from a snapshot plus the activity stream."""
    return _compute_live_view(
        spark, folder, "counters", patient_counters, facility_counters
    )


def live_patient_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot's patient count plus the registrations in the activity stream."""
    return _compute_live_view(spark, folder, "patient_total", patient_counters)


def live_daily_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters per day in the activity stream."""
    return _compute_live_view(spark, folder, "daily_encounters")


def live_facility_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each facility's snapshot visit count plus its encounters in the activity stream."""
    return _compute_live_view(spark, folder, "facility_totals", facility_counters)


def live_facility_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each facility's daily volume in the activity stream as High, Normal or Low."""
    return _compute_live_view(spark, folder, "facility_status")


def live_utilization_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a warning for each facility whose running total exceeds the threshold."""
    return _compute_live_view(spark, folder, "utilization_warnings", facility_counters)


def live_condition_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the conditions extract and return the twenty most common conditions."""
    landing = LandingZone(spark, folder)
    output_layer = Layer.scratch(spark, "ranking")
    patients = scratch_table(
        open_study(spark, folder).select("patients", "patient_source_id")
    )
    stream_df = read_file_stream(
        spark, landing.path("raw_conditions"), EXTRACTS["conditions"].raw_schema
    )
    dashboard.start_condition_ranking(
        stream_df, patients, output_layer.folder
    ).awaitTermination()
    return output_layer.current()[dashboard.CONDITION_RANKING]


def stream_encounter_ingest(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Ingest the encounters extract in micro-batches and return the resulting visits table."""
    landing = LandingZone(spark, folder)
    schema = EXTRACTS["encounters"].raw_schema
    stream_df = replay(spark, landing.path("raw_encounters"), schema, num_batches)
    ingest = EncounterIngest(
        spark, new_scratch_path(spark, "visits"), landing.staged["patients"]
    )
    ingest.start(stream_df).awaitTermination()
    return ingest.visits().select(
        "encounter_source_id",
        "patient_source_id",
        "dept_group",
        "start_time",
        "stop_time",
        "total_claim_cost",
    )


def _compute_live_view(
    spark: SparkSession,
    folder: str,
    view_name: str,
    *baseline_builders: Callable[[Population], DataFrame]
) -> DataFrame:
    """Compute one view from the full activity stream and a snapshot of any baseline counters."""
    landing = LandingZone(spark, folder)
    output_layer = Layer.scratch(spark, "live")
    snapshot_layer = Layer.scratch(spark, "snapshot")
    if baseline_builders:
        population = open_population(spark, folder)
        publish_snapshot(
            union_all(build(population) for build in baseline_builders), snapshot_layer
        )
    feed = read_file_stream(spark, landing.path("activity_feed"), ACTIVITY_SCHEMA)
    organizations = (
        None if view_name in NETWORK_VIEWS else landing.staged["organizations"]
    )
    dashboard.start_live_dashboard(
        feed,
        organizations,
        snapshot_layer.folder,
        output_layer.folder,
        views=[view_name],
    ).awaitTermination()
    return output_layer.current()[view_name]
