"""Entry points that run the population reports on a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelake.operators.summaries import row_count_subquery
from carelake.plans.population import conditions, facilities, jobs, patients
from carelake.plans.population.views import (
    PATIENT_KEY,
    open_population,
    write_population_documents,
)
from carelake.session import checkpoint, new_scratch_path, scratch_table

SEARCH_PATTERN = "diabet|heart (disease|failure)"


def run_clinical_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents, publish the five clinical reports from them, and return a summary."""
    document_folder = write_population_documents(spark, folder)
    reports = jobs.publish_clinical_reports(
        spark, document_folder, new_scratch_path(spark, "reports")
    )
    return jobs.summarize_clinical_reports(reports)


def run_population_analytics(
    spark: SparkSession, folder: str, num_runs: int = 2
) -> DataFrame:
    """Publish the population reports ``num_runs`` times and return the single upserted summary."""
    document_folder = write_population_documents(spark, folder)
    report_folder = new_scratch_path(spark, "reports")
    for _ in range(num_runs):
        reports = jobs.publish_population_analytics(
            spark, document_folder, report_folder
        )
    summary = reports[jobs.SUMMARIES].filter(col("summary_id") == jobs.SUMMARY_ID)
    return summary.drop("generated_at")


def active_condition_patients(
    spark: SparkSession, folder: str, condition: str = conditions.WATCHED_CONDITION
) -> DataFrame:
    """Return patients who currently have ``condition``, with all their active conditions."""
    population = open_population(spark, folder)
    matches = scratch_table(conditions.patients_with_active(population, condition))
    return conditions.with_active_conditions(matches, population).select(
        PATIENT_KEY,
        "name",
        "active_conditions",
        "total_encounters",
        row_count_subquery(matches).alias("total_matches"),
    )


def search_conditions(
    spark: SparkSession, folder: str, pattern: str = SEARCH_PATTERN
) -> DataFrame:
    """Return patients with a past or active diagnosis matching ``pattern``, plus the match count."""
    matches = checkpoint(conditions.search(open_population(spark, folder), pattern))
    return matches.withColumn("total_matches", row_count_subquery(matches))


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients with each tracked cardiovascular condition."""
    return conditions.prevalence(open_population(spark, folder))


def top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent lifetime conditions with their rate per 100 patients."""
    return conditions.top_conditions(open_population(spark, folder))


def comorbidity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients with diabetes, grouped by whether they also have hypertension."""
    overlap = conditions.count_condition_overlap(
        open_population(spark, folder), "Diabetes", "Hypertension"
    )
    return overlap.withColumnRenamed("has_other", "has_hypertension")


def condition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three co-occurring diagnoses for each of hypertension, diabetes and COPD."""
    return conditions.cooccurrence(open_population(spark, folder))


def chronic_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten patients with the most chronic diagnoses, for care coordination."""
    return patients.chronic_burden(open_population(spark, folder))


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-risk patients among those with frequent encounters."""
    return patients.risk_scores(open_population(spark, folder))


def demographic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient count and average age per gender, plus the overall average age."""
    return patients.demographic_summary(open_population(spark, folder))


def high_cost_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five high-cost patients by expenses, plus the total high-cost patient count."""
    return patients.high_cost_patients(open_population(spark, folder))


def extreme_cost_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five costliest patients with lifetime expenses above $1M."""
    return patients.extreme_cost_patients(open_population(spark, folder))


def cost_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients per lifetime expense bracket."""
    return patients.cost_distribution(open_population(spark, folder)).drop("caption")


def multimorbidity_cost_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the average expenses of multimorbid patients with those of all other patients."""
    return patients.multimorbidity_cost_ratio(open_population(spark, folder))


def facility_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounter count, average claim cost and revenue for the eight busiest facilities."""
    return facilities.facility_costs(open_population(spark, folder))


def facility_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten facilities by revenue and by encounters, with encounters per patient."""
    return facilities.facility_performance(open_population(spark, folder))


def frequent_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with more than 50 encounters at a single facility."""
    return facilities.frequent_visitors(open_population(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounter counts and claim costs per calendar month."""
    return facilities.monthly_trend(open_population(spark, folder))


def approx_facility_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patients per facility, by month and for the whole study window."""
    return facilities.estimate_distinct_patients(open_population(spark, folder))
