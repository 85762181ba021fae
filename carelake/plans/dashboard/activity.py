"""Live counters that combine the snapshot with the activity since it was taken.

Events are aggregated to one row per kind, day and facility (the ``tally``), and every counter is
derived from that aggregate. The same transformations serve both batch and streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns
from carelake.operators.joins import lookup, union_all
from carelake.plans.dashboard import alerts
from carelake.plans.dashboard.alerts import AlertThresholds
from carelake.plans.dashboard.snapshot import (
    FACILITY_VISITS,
    HIGH_COST_PATIENTS,
    TOTAL_PATIENTS,
    to_counters,
    metric_total,
)
from carelake.sources.landing import ACTIVITY_KINDS

DAILY_ENCOUNTERS = "daily_encounters"

# Daily encounter counts that a facility must exceed to be rated High or Normal, respectively.
HIGH_ACTIVITY_THRESHOLD = 10
NORMAL_ACTIVITY_THRESHOLD = 5


def select_activity_events(feed_df: DataFrame) -> DataFrame:
    """Select the required columns of registration and encounter events, keeping duplicates."""
    events = feed_df.filter(col("kind").isin(*ACTIVITY_KINDS))
    return events.select("event_id", "kind", "event_time", "organization")


def event_tallies(events: DataFrame, organizations: DataFrame | None) -> DataFrame:
    """Map deduplicated ``events`` to the tally schema, one row per event.

    Facility names come from the staged ``organizations`` table and are null without it.
    """
    if organizations is None:
        events = events.withColumn("facility", lit(None).cast("string"))
    else:
        facilities_df = organizations.select("id", "org_name").distinct()
        events = lookup(
            events, facilities_df.toDF("organization", "facility"), "organization"
        )
    return events.select(
        "kind",
        col("event_time").cast("date").alias("activity_date"),
        "facility",
        lit(1).cast("bigint").alias("num_events"),
        col("event_time").alias("last_event_time"),
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per kind, day and facility."""
    return tallies.groupBy("kind", "activity_date", "facility").agg(
        *alias_columns(
            num_events=F.sum("num_events"), last_event_time=F.max("last_event_time")
        )
    )


def aggregate_feed(
    feed_df: DataFrame, organizations: DataFrame | None = None
) -> DataFrame:
    """Deduplicate a batch feed and count its events by kind, day and facility."""
    return merge_tallies(
        event_tallies(select_activity_events(feed_df).distinct(), organizations)
    )


def patient_total(tally: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return one row with snapshot patients, new registrations, their sum and the last event time."""
    snapshot_patients = metric_total(TOTAL_PATIENTS)
    registrations = _count_events("registration")
    return union_all([tally, snapshot]).agg(
        *alias_columns(
            snapshot_patients=snapshot_patients,
            registrations=registrations,
            total_patients=snapshot_patients + registrations,
            last_updated=F.max("last_event_time"),
        )
    )


def daily_encounters(tally: DataFrame) -> DataFrame:
    """Count encounters per day, excluding those with a null event time."""
    grouped_by_date = _filter_dated_encounters(tally).groupBy("activity_date")
    return grouped_by_date.agg(F.sum("num_events").alias("num_encounters"))


def facility_status(tally: DataFrame) -> DataFrame:
    """Return encounter counts per day and facility with a High, Normal or Low status."""
    num_encounters = col("num_events")
    status = (
        when(num_encounters > HIGH_ACTIVITY_THRESHOLD, "High")
        .when(num_encounters > NORMAL_ACTIVITY_THRESHOLD, "Normal")
        .otherwise("Low")
    )
    return _filter_dated_encounters(tally).select(
        "activity_date",
        "facility",
        *alias_columns(num_encounters=num_encounters, status=status)
    )


def facility_totals(tally: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Sum snapshot visits and new encounters for every facility present in either input."""
    snapshot_count = metric_total(FACILITY_VISITS)
    new_count = _count_events("encounter")
    baseline_df = snapshot.filter(col("metric") == FACILITY_VISITS).withColumnRenamed(
        "item", "facility"
    )
    return (
        union_all([tally.filter(col("kind") == "encounter"), baseline_df])
        .groupBy("facility")
        .agg(
            *alias_columns(
                snapshot_encounters=snapshot_count,
                new_encounters=new_count,
                total_encounters=snapshot_count + new_count,
            )
        )
    )


def utilization_warnings(
    tally: DataFrame, snapshot: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return non-null facilities over the visit threshold; ``is_new`` flags post-snapshot breaches."""
    exceeds_threshold = col("total_encounters") > limits.facility_visits
    return (
        facility_totals(tally, snapshot)
        .filter(isnotnull("facility") & exceeds_threshold)
        .select(
            "facility",
            lit("warning").alias("severity"),
            "total_encounters",
            (col("snapshot_encounters") <= limits.facility_visits).alias("is_new"),
        )
    )


def evaluate_live_alerts(
    tally: DataFrame, snapshot: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Evaluate alerts on the snapshot's high-cost share and non-null facilities' running totals."""
    high_cost_count = metric_total(HIGH_COST_PATIENTS)
    patient_count = metric_total(TOTAL_PATIENTS)
    network_alerts_df = alerts.find_threshold_breaches(
        snapshot, alerts.high_cost_share(high_cost_count, patient_count, limits)
    )
    totals_df = facility_totals(tally, snapshot).filter(isnotnull("facility"))
    return network_alerts_df.union(
        alerts.find_threshold_breaches(totals_df, alerts.facility_utilization(limits))
    )


def alerts_feed(tally: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the result of ``evaluate_live_alerts`` as a single document."""
    return alerts.build_alert_feed(evaluate_live_alerts(tally, snapshot))


def live_counters(tally: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the patient total, daily encounters and facility totals as snapshot counter rows."""
    null_item = lit(None).cast("string")
    date_item = col("activity_date").cast("string")
    totals_df = facility_totals(tally, snapshot)
    return union_all(
        [
            to_counters(
                patient_total(tally, snapshot),
                TOTAL_PATIENTS,
                null_item,
                "total_patients",
            ),
            to_counters(
                daily_encounters(tally), DAILY_ENCOUNTERS, date_item, "num_encounters"
            ),
            to_counters(totals_df, FACILITY_VISITS, "facility", "total_encounters"),
        ]
    )


def _count_events(kind: str) -> Column:
    return total(when(col("kind") == kind, col("num_events")))


def _filter_dated_encounters(tally: DataFrame) -> DataFrame:
    return tally.filter((col("kind") == "encounter") & isnotnull("activity_date"))
