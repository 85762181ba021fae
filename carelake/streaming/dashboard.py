"""Streaming jobs that update the dashboard's counters and condition ranking."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.checks import first_violated_rule
from carelake.operators.joins import keep_matching
from carelake.operators.ranking import largest_first, top
from carelake.plans.dashboard import activity
from carelake.plans.dashboard.snapshot import (
    NUM_TOP_CONDITIONS,
    SNAPSHOT,
    get_baseline_counters,
)
from carelake.plans.model.schema import TABLES
from carelake.sources.extracts import EXTRACTS
from carelake.sources.layers import Layer
from carelake.streaming.tallies import StreamingCounter, Transform

# Views that need no snapshot. They grow daily, so their changed rows are also published.
DAILY_VIEWS = {
    "daily_encounters": activity.daily_encounters,
    "facility_status": activity.facility_status,
}
DAILY_KEYS = {
    "daily_encounters": ["activity_date"],
    "facility_status": ["activity_date", "facility"],
}

# Views that add the activity counts to a baseline snapshot.
SNAPSHOT_VIEWS = {
    "counters": activity.live_counters,
    "patient_total": activity.patient_total,
    "facility_totals": activity.facility_totals,
    "utilization_warnings": activity.utilization_warnings,
}
SNAPSHOT_FEEDS = {"alerts": activity.alerts_feed}

CONDITION_RANKING = "condition_ranking"


def start_live_dashboard(
    feed: DataFrame,
    organizations: DataFrame | None,
    snapshot_folder: str | None,
    output_folder: str,
    views: Collection[str] = (*DAILY_VIEWS, *SNAPSHOT_VIEWS, *SNAPSHOT_FEEDS),
    interval: str | None = None,
    may_start_over: bool = False,
) -> StreamingQuery:
    """Publish the named ``views`` after each micro-batch of the activity stream ``feed``.

    ``organizations`` is the staged organizations table, required only by facility-level views. The
    daily views need no snapshot. Events are deduplicated without a watermark, so late events are
    never dropped, but every ``event_id`` stays in the state store. See ``StreamingCounter`` for
    ``may_start_over``.
    """
    spark, snapshot_path, baseline_df = feed.sparkSession, None, None
    daily_views = {name: DAILY_VIEWS[name] for name in views if name in DAILY_VIEWS}
    if len(daily_views) < len(views):
        snapshot = Layer(spark, snapshot_folder).current()
        snapshot_path, baseline_df = snapshot.path(SNAPSHOT), get_baseline_counters(
            snapshot
        )

    def bind_baseline(
        builders: Mapping[str, Callable[..., DataFrame]],
    ) -> dict[str, Transform]:
        return {
            name: partial(builders[name], snapshot=baseline_df)
            for name in views
            if name in builders
        }

    counter = StreamingCounter(
        Layer(spark, output_folder),
        count=partial(activity.event_tallies, organizations=organizations),
        merge=activity.merge_tallies,
        views=daily_views | bind_baseline(SNAPSHOT_VIEWS),
        feeds=bind_baseline(SNAPSHOT_FEEDS),
        with_changes={name: DAILY_KEYS[name] for name in daily_views},
        basis=snapshot_path,
        may_start_over=may_start_over,
    )
    return counter.start(
        activity.select_activity_events(feed).dropDuplicates(["event_id"]), interval
    )


def start_condition_ranking(
    raw_conditions: DataFrame,
    patients: DataFrame,
    output_folder: str,
    k: int = NUM_TOP_CONDITIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the top ``k`` conditions among the model's ``patients`` after each micro-batch.

    Counts are kept for every description, so one that enters the top ``k`` later has its full count.
    """
    patient_ids = patients.select(col("patient_source_id").alias("patient"))

    def count_conditions(batch_df: DataFrame) -> DataFrame:
        is_valid = first_violated_rule(TABLES["conditions"].content_rules).isNull()
        valid_df = EXTRACTS["conditions"].stage(batch_df).filter(is_valid)
        num_records = lit(1).cast("bigint").alias("num_records")
        return keep_matching(valid_df, patient_ids, "patient").select(
            "description", num_records
        )

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("description").agg(
            F.sum("num_records").alias("num_records")
        )

    select_top_k = partial(top, k=k, order=largest_first("num_records", "description"))
    layer = Layer(raw_conditions.sparkSession, output_folder)
    counter = StreamingCounter(
        layer, count_conditions, merge_counts, views={CONDITION_RANKING: select_top_k}
    )
    return counter.start(raw_conditions, interval)
