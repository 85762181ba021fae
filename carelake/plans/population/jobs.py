"""Publish the clinical and population reports from the stored documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carelake.functions.numbers import null_to_zero
from carelake.functions.times import utc_now
from carelake.operators.joins import union_all
from carelake.plans.population import conditions, facilities, patients
from carelake.plans.population.views import PATIENT_KEY, read_stored_population
from carelake.sources.layers import Layer, Release

SUMMARIES = "summaries"
SUMMARY_ID = "analytics_summary"


def publish_clinical_reports(
    spark: SparkSession, document_folder: str, report_folder: str
) -> Release:
    """Overwrite the five standard clinical reports."""
    population = read_stored_population(spark, document_folder)
    return Layer(spark, report_folder).publish(
        {
            "active_condition_patients": lambda: conditions.patients_with_active(
                population
            ),
            "top_conditions": lambda: conditions.top_conditions(population),
            "facility_costs": lambda: facilities.facility_costs(population),
            "high_cost_patients": lambda: patients.high_cost_patients(population),
            "risk_scores": lambda: patients.risk_scores(population),
        }
    )


def summarize_clinical_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the clinical reports' ranked rows and two patient counts into a single summary."""

    def select_ranking(report: str, subject_col: str, score_col: str) -> DataFrame:
        return reports[report].select(
            lit(report), "rank", subject_col, col(score_col).cast("double")
        )

    def build_count_row(label: str, report: str, count_expr: Column) -> DataFrame:
        null_subject = lit(None).cast("string")
        return reports[report].agg(
            lit(label), lit(1), null_subject, count_expr.cast("double")
        )

    summary_dfs = (
        select_ranking("top_conditions", "description", "num_records"),
        select_ranking("facility_costs", "facility", "total_encounters"),
        select_ranking("high_cost_patients", PATIENT_KEY, "total_expenses"),
        select_ranking("risk_scores", PATIENT_KEY, "risk_score"),
        build_count_row(
            "high_cost_count",
            "high_cost_patients",
            null_to_zero(F.max("high_cost_count")),
        ),
        build_count_row(
            "active_condition_count", "active_condition_patients", count("*")
        ),
    )
    return union_all(
        df.toDF("report", "rank", "subject", "score") for df in summary_dfs
    )


def publish_population_analytics(
    spark: SparkSession,
    document_folder: str,
    report_folder: str,
    summary_id: str = SUMMARY_ID,
) -> Release:
    """Overwrite the population reports and upsert their summary, preserving other summary IDs."""
    population = read_stored_population(spark, document_folder)
    draft = Layer(spark, report_folder).draft()

    def upsert_summary() -> DataFrame:
        summary = patients.population_summary(population).select(
            lit(summary_id).alias("summary_id"), "*", utc_now().alias("generated_at")
        )
        if draft.base is None:
            return summary
        return (
            draft.base[SUMMARIES]
            .filter(col("summary_id") != summary_id)
            .unionByName(summary)
        )

    draft.write_all(
        {
            "condition_prevalence": lambda: conditions.prevalence(population),
            "cost_distribution": lambda: patients.cost_distribution(population),
            "facility_performance": lambda: facilities.facility_performance(population),
            "chronic_burden": lambda: patients.chronic_burden(population),
            "monthly_trend": lambda: facilities.monthly_trend(population),
            SUMMARIES: upsert_summary,
        }
    )
    return draft.publish()
