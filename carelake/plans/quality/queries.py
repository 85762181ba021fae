"""Entry points that run the data quality audits on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.clinical import DEPARTMENT_GROUPS
from carelake.operators.checks import find_domain_violations
from carelake.plans.quality import audits
from carelake.sources.extracts import MODEL_EXTRACTS
from carelake.sources.landing import ACTIVITY_KINDS, LandingZone


def audit_unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw timestamps and numbers that staging would silently cast to null."""
    landing = LandingZone(spark, folder)
    return audits.find_unparseable_values(
        {name: landing.raw(name) for name in MODEL_EXTRACTS}
    )


def check_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounters that end before they start, with one row per violated rule."""
    return audits.find_negative_duration_encounters(
        LandingZone(spark, folder).timed_encounters()
    )


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged rows with a null in a column that the model requires."""
    return audits.missing_values(LandingZone(spark, folder).staged)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate source ids."""
    return audits.find_duplicate_ids(LandingZone(spark, folder).staged)


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounter classes and activity kinds that later steps would misclassify or ignore."""
    landing = LandingZone(spark, folder)
    class_violations = find_domain_violations(
        landing.raw("encounters"), "encounterclass", DEPARTMENT_GROUPS, ignore_case=True
    )
    return class_violations.union(
        find_domain_violations(landing.activity(), "kind", ACTIVITY_KINDS)
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys in the extracts that have no matching parent row."""
    return audits.find_orphaned_foreign_keys(LandingZone(spark, folder).staged)
