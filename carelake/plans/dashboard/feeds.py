"""Dashboard JSON feeds. Each feed is one small document that a web page can fetch directly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    sort_array,
)

from carelake.functions.numbers import null_to_zero, percentage, rounded_ratio, total
from carelake.functions.records import alias_columns, record
from carelake.operators.joins import union_all
from carelake.operators.literals import single_row_df
from carelake.operators.ranking import largest_first, top
from carelake.operators.summaries import collect_as_array, row_count_subquery
from carelake.plans.dashboard import activity, alerts
from carelake.plans.dashboard.snapshot import (
    FACILITY_VISITS,
    HIGH_COST_PATIENTS,
    SNAPSHOT,
    TOTAL_PATIENTS,
    get_baseline_counters,
    metric_total,
)
from carelake.plans.population import conditions, facilities, patients
from carelake.plans.population.views import (
    PATIENT_KEY,
    Population,
    read_stored_population,
)
from carelake.sources.layers import Layer, Release

DEFAULT_SEARCH_PATTERN = "Hypertension"


def publish_staff_feeds(
    spark: SparkSession,
    document_folder: str,
    feed_folder: str,
    search_pattern: str = DEFAULT_SEARCH_PATTERN,
    watched_facility: str | None = None,
) -> Release:
    """Overwrite the four staff dashboard feeds. ``watched_facility`` defaults to the busiest one."""
    population = read_stored_population(spark, document_folder)
    feed_builders = {
        "metrics": lambda: headline_metrics(population, watched_facility),
        "search": lambda: single_row_df(
            spark, **_search_patients(population, search_pattern)
        ),
        "departments": lambda: single_row_df(
            spark, departments=_busiest_facilities(population)
        ),
        "cost_analysis": lambda: single_row_df(
            spark, cost_brackets=_cost_brackets(population)
        ),
    }
    return Layer(spark, feed_folder).publish(feed_builders, "json")


def publish_executive_feeds(
    spark: SparkSession,
    document_folder: str,
    snapshot_folder: str,
    tally: DataFrame,
    feed_folder: str,
) -> Release:
    """Overwrite the seven executive dashboard feeds. ``tally`` holds the live activity counts."""
    population = read_stored_population(spark, document_folder)
    snapshot_release = Layer(spark, snapshot_folder).current()
    snapshot = snapshot_release[SNAPSHOT]
    feed_builders = {
        "executive_summary": lambda: executive_summary(population, snapshot),
        "alerts": lambda: _build_alert_feed(
            population, tally, get_baseline_counters(snapshot_release)
        ),
        "patient_analytics": lambda: single_row_df(
            spark,
            demographics=_demographics(population),
            top_conditions=_top_conditions(population),
        ),
        "department_stats": lambda: single_row_df(
            spark, departments=_facility_statistics(population)
        ),
        "financial_analysis": lambda: single_row_df(
            spark,
            cost_distribution=_cost_brackets(population),
            top_high_cost_patients=_highest_cost_patients(population),
        ),
        "clinical_insights": lambda: single_row_df(
            spark, condition_patterns=_comorbidity_patterns(population)
        ),
        "realtime_operations": lambda: single_row_df(
            spark, **_latest_day_metrics(tally, snapshot)
        ),
    }
    return Layer(spark, feed_folder).publish(feed_builders, "json")


def headline_metrics(
    population: Population, watched_facility: str | None = None
) -> DataFrame:
    """Return one row of total, high-cost and hypertensive patients and a facility's frequent visitors."""
    utilization_df = facilities.compute_facility_utilization(population)
    if watched_facility is not None:
        utilization_df = utilization_df.filter(facilities.is_facility(watched_facility))
    busiest_df = utilization_df.orderBy(
        *largest_first("total_encounters", "facility")
    ).limit(1)

    patient_count = count("*")
    high_cost_count = count_if(patients.is_high_cost())
    counts_df = population.patients(
        "total_expenses", hits=conditions.make_regex_predicate("Hypertension")
    ).agg(
        *alias_columns(
            total_patients=patient_count,
            high_cost_patients=high_cost_count,
            high_cost_percentage=percentage(high_cost_count, patient_count),
            hypertension_count=count_if(col("hits") > 0),
        )
    )
    return union_all([counts_df, busiest_df]).agg(
        *(F.max(name).alias(name) for name in counts_df.columns),
        coalesce(F.max("facility"), lit(watched_facility)).alias("watched_facility"),
        total("frequent_visitors").alias("frequent_visitors"),
    )


def executive_summary(population: Population, snapshot: DataFrame) -> DataFrame:
    """Return a single summary row.

    Patient and facility counts come from the snapshot; visits and costs come from the documents.
    """
    patient_count = metric_total(TOTAL_PATIENTS)
    return union_all([patients.compute_population_totals(population), snapshot]).agg(
        *alias_columns(
            total_patients=patient_count,
            high_cost_percentage=percentage(
                metric_total(HIGH_COST_PATIENTS), patient_count
            ),
            total_encounters=total("total_encounters"),
            avg_cost_per_patient=rounded_ratio(
                total("total_expenses"), patient_count, 14, 2
            ),
            departments_count=count_if(col("metric") == FACILITY_VISITS),
            last_updated=F.max("updated_at"),
        )
    )


def _search_patients(
    population: Population, pattern: str, sample_size: int = 5
) -> dict[str, Column]:
    matches_df = conditions.search(population, pattern)
    fields = alias_columns(
        name="name", encounters="total_encounters", costs="total_expenses"
    )
    return {
        "pattern": lit(pattern),
        "count": row_count_subquery(matches_df),
        "sample_patients": collect_as_array(
            top(matches_df, sample_size, [asc(PATIENT_KEY)]), *fields
        ),
    }


def _busiest_facilities(population: Population) -> Column:
    fields = alias_columns(
        name="facility", encounters="total_encounters", revenue="total_revenue"
    )
    return collect_as_array(facilities.facility_costs(population, k=5), *fields)


def _cost_brackets(population: Population) -> Column:
    fields = alias_columns(
        range="caption", count="num_patients", percentage="percentage"
    )
    return collect_as_array(
        patients.cost_distribution(population), *fields, order="min_cost"
    )


def _build_alert_feed(
    population: Population, tally: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    rule = alerts.frequent_visitors(alerts.AlertThresholds())
    visitor_alerts_df = alerts.find_threshold_breaches(
        facilities.compute_facility_utilization(population), rule
    )
    return alerts.build_alert_feed(
        activity.evaluate_live_alerts(tally, baseline_df).union(visitor_alerts_df)
    )


def _demographics(population: Population) -> Column:
    # JSON keys cannot be null, so patients with a null gender are reported as Unknown.
    by_gender_df = (
        patients.demographic_summary(population)
        .groupBy(coalesce("gender", lit("Unknown")).alias("gender"))
        .agg(
            *alias_columns(patients=F.sum("num_patients"), age=F.max("overall_avg_age"))
        )
    )
    distribution = map_from_entries(
        sort_array(collect_list(record("gender", "patients")))
    )
    summary = record(
        avg_age=null_to_zero(F.max("age")), gender_distribution=distribution
    )
    return by_gender_df.agg(summary).scalar()


def _top_conditions(population: Population) -> Column:
    fields = alias_columns(
        name="description", count="num_records", percentage="per_100_patients"
    )
    return collect_as_array(conditions.top_conditions(population), *fields)


def _facility_statistics(population: Population) -> Column:
    busiest_df = facilities.facility_performance(population).filter(
        col("ranked_by") == "visits"
    )
    encounter_count = col("total_encounters")
    patient_count = col("unique_patients")
    fields = alias_columns(
        name="facility",
        encounters=encounter_count,
        unique_patients=patient_count,
        encounters_per_patient=rounded_ratio(encounter_count, patient_count, 18, 1),
        revenue="total_revenue",
    )
    return collect_as_array(busiest_df, *fields)


def _highest_cost_patients(population: Population) -> Column:
    fields = alias_columns(
        name="name", costs="total_expenses", encounters="total_encounters"
    )
    return collect_as_array(
        patients.extreme_cost_patients(population), *fields, "chronic_conditions"
    )


def _comorbidity_patterns(population: Population) -> Column:
    ranked_conditions = sort_array(collect_list(record("rank", "co_condition")))[
        "co_condition"
    ]
    patterns_df = (
        conditions.cooccurrence(population)
        .groupBy(
            *alias_columns(
                primary="primary_condition", patient_count="primary_patients"
            )
        )
        .agg(ranked_conditions.alias("co_conditions"))
    )
    sort_key = -col("patient_count")
    return collect_as_array(
        patterns_df, "primary", "co_conditions", "patient_count", order=sort_key
    )


def _latest_day_metrics(tally: DataFrame, snapshot: DataFrame) -> dict[str, Column]:
    daily_status_df = activity.facility_status(tally)
    latest_date = tally.agg(F.max("activity_date")).scalar()
    latest_status_df = daily_status_df.filter(col("activity_date") == latest_date)
    fields = alias_columns(
        name="facility", today_encounters="num_encounters", status="status"
    )
    return {
        "activity_date": latest_date,
        "today_encounters": latest_status_df.agg(total("num_encounters")).scalar(),
        "active_patients": activity.patient_total(tally, snapshot)
        .select(TOTAL_PATIENTS)
        .scalar(),
        "department_activity": collect_as_array(
            latest_status_df, *fields, order=-col("num_encounters")
        ),
    }
