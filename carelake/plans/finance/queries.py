"""Financial report queries that run against a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.finance import coverage, spending
from carelake.plans.model.study import open_study
from carelake.plans.population.views import open_population


def payer_coverage_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate claims and covered amounts by payer and year, including uninsured visits."""
    study = open_study(spark, folder)
    return spending.payer_coverage_mix(study, study.window)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's runs of consecutive uninsured years."""
    return coverage.coverage_gaps(open_study(spark, folder))


def diagnosis_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate visit, procedure and medication costs by recorded reason."""
    study = open_study(spark, folder).with_stored_encounters(
        "reasoncode", "total_claim_cost"
    )
    return spending.cost_by_reason(study)


def cost_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lifetime expenses by age decade and gender, with subtotals."""
    return spending.cost_by_segment(open_population(spark, folder))


def approx_claim_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim cost per department group."""
    return spending.estimate_claim_percentiles(open_study(spark, folder))
