"""Refresh the layers from a delivery of extracts and start the streaming dashboard in one step."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns
from carelake.functions.text import map_values
from carelake.operators.joins import union_all
from carelake.plans.dashboard.snapshot import (
    FACILITY_VISITS,
    HIGH_COST_PATIENTS,
    TOTAL_PATIENTS,
    get_baseline_counters,
)
from carelake.plans.refresh.jobs import LayerFolders, refresh_layers
from carelake.sources.landing import ACTIVITY_SCHEMA
from carelake.sources.layers import Layer
from carelake.streaming.arrivals import read_file_stream
from carelake.streaming.dashboard import start_live_dashboard
from carelake.window import AS_OF, STUDY_WINDOW, StudyWindow

LIVE_FOLDER = "live"

# Maps each live alert rule to the metric it monitors.
ALERT_METRICS = {
    "high_cost_share": HIGH_COST_PATIENTS,
    "facility_utilization": FACILITY_VISITS,
}


def refresh_and_start_streaming(
    spark: SparkSession,
    extract_folder: str,
    feed_folder: str,
    output_folder: str,
    window: StudyWindow = STUDY_WINDOW,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the layers under ``output_folder``, then stream its ``live`` counters and alerts.

    A rerun resumes where the previous run stopped. After a new delivery the counters reset to the
    new snapshot and the feed is replayed from the beginning, so the feed folder should contain only
    events that occurred after the extracts were taken.
    """
    folders = LayerFolders.under(output_folder)
    refresh_layers(spark, extract_folder, folders, window, as_of)
    return start_live_dashboard(
        read_file_stream(spark, feed_folder, ACTIVITY_SCHEMA),
        Layer(spark, folders.staging).current()["organizations"],
        folders.snapshot,
        f"{output_folder}/{LIVE_FOLDER}",
        interval=interval,
        may_start_over=True,
    )


def read_dashboard_state(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the patient and facility counters with their baseline values and alerts."""
    live_release = Layer(spark, f"{output_folder}/{LIVE_FOLDER}").current()
    baseline = get_baseline_counters(
        Layer(spark, LayerFolders.under(output_folder).snapshot).current()
    )
    alert_keys = alias_columns(
        metric=map_values(col("rule_name"), ALERT_METRICS), item="subject"
    )
    state_dfs = [
        baseline.selectExpr("metric", "item", "value AS seed"),
        live_release["counters"],
        live_release["alerts"]
        .select(inline("alerts"))
        .select(*alert_keys, "severity", "message"),
    ]
    return (
        union_all(state_dfs)
        .filter(col("metric").isin(TOTAL_PATIENTS, *ALERT_METRICS.values()))
        .groupBy("metric", "item")
        .agg(
            *alias_columns(
                snapshot_value=total("seed"),
                value=coalesce(F.max("value"), F.max("seed")),
                severity=F.max("severity"),
                message=F.max("message"),
            )
        )
    )
