"""Threshold-based alert rules for hospital management."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    struct,
)

from carelake.functions.numbers import percentage, ratio
from carelake.functions.records import record
from carelake.operators.literals import single_row_df
from carelake.operators.summaries import collect_as_array
from carelake.plans.population.facilities import (
    FREQUENT_VISITOR_THRESHOLD,
    compute_facility_utilization,
)
from carelake.plans.population.patients import is_high_cost
from carelake.plans.population.views import Population

# Maps each rule name to its severity and dashboard message template.
ALERT_RULES = {
    "high_cost_share": (
        "critical",
        "🚨 CRITICAL: %s%% of patients are high-cost (>$50K) - Review cost management strategies",
    ),
    "facility_utilization": (
        "warning",
        "⚠️ WARNING: %s has extreme utilization (%s encounters) - Consider resource allocation",
    ),
    "frequent_visitors": ("alert", "%s has %s frequent visitors"),
}


class AlertThresholds(NamedTuple):
    """Alert thresholds. An alert fires when its value is strictly greater than the threshold."""

    high_cost_percent: float = 80
    facility_visits: int = 250
    frequent_visitors: int = 50
    visits_of_a_frequent_visitor: int = FREQUENT_VISITOR_THRESHOLD


def evaluate_alerts(
    population: Population, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Evaluate all three alert rules on the stored population, without live activity."""
    high_cost_rule = high_cost_share(count_if(is_high_cost()), count("*"), thresholds)
    utilization_df = compute_facility_utilization(
        population, thresholds.visits_of_a_frequent_visitor
    )
    network_alerts_df = find_threshold_breaches(
        population.patients("total_expenses"), high_cost_rule
    )
    return network_alerts_df.union(
        find_threshold_breaches(
            utilization_df,
            facility_utilization(thresholds),
            frequent_visitors(thresholds),
        )
    )


def find_threshold_breaches(df: DataFrame, *rules: Column) -> DataFrame:
    """Return one row per breach with the rule name, facility (if any), severity, value and message."""
    evaluated_df = df.select(array(*rules).alias("rules")).select(inline("rules"))
    return evaluated_df.filter(col("value") > col("limit")).drop("limit")


def high_cost_share(
    high_cost_count: Column, patient_count: Column, thresholds: AlertThresholds
) -> Column:
    """Build the rule that checks the network-wide percentage of high-cost patients."""
    percent = ratio(high_cost_count * 100, patient_count)
    display_percent = percentage(high_cost_count, patient_count)
    return _build_rule(
        "high_cost_share",
        lit(None),
        percent,
        thresholds.high_cost_percent,
        display_percent,
    )


def facility_utilization(thresholds: AlertThresholds) -> Column:
    """Build the rule that checks ``total_encounters`` for each ``facility``."""
    facility = col("facility")
    visits = col("total_encounters")
    return _build_rule(
        "facility_utilization",
        facility,
        visits,
        thresholds.facility_visits,
        facility,
        visits,
    )


def frequent_visitors(thresholds: AlertThresholds) -> Column:
    """Build the rule that checks ``frequent_visitors`` for each ``facility``."""
    facility = col("facility")
    visitors = col("frequent_visitors")
    return _build_rule(
        "frequent_visitors",
        facility,
        visitors,
        thresholds.frequent_visitors,
        facility,
        visitors,
    )


def build_alert_feed(alerts_df: DataFrame) -> DataFrame:
    """Collect alerts into a single document, sorted critical first and then by descending value."""
    sort_key = struct(col("severity") != "critical", -col("value"))
    return single_row_df(
        alerts_df.sparkSession,
        alerts=collect_as_array(alerts_df, *alerts_df.columns, order=sort_key),
    )


def _build_rule(
    name: str, subject: Column, value: Column, threshold: float, *message_args: Column
) -> Column:
    severity, template = ALERT_RULES[name]
    return record(
        rule_name=lit(name),
        subject=subject.cast("string"),
        severity=lit(severity),
        value=value.cast("double"),
        message=format_string(template, *(arg.cast("string") for arg in message_args)),
        limit=lit(float(threshold)),
    )
