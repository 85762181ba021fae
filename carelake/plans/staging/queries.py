"""Entry points that run staging on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.staging import jobs
from carelake.session import new_scratch_path
from carelake.sources.csv_files import split_lines
from carelake.sources.extracts import SUPPLEMENTARY_EXTRACTS
from carelake.sources.landing import LandingZone


def load_staging_area(spark: SparkSession, folder: str) -> DataFrame:
    """Export all extracts as CSV files, stage them, and return row and null counts per column."""
    work_folder = new_scratch_path(spark, "staging")
    jobs.export_extracts(spark, folder, f"{work_folder}/extracts")
    staging = jobs.load_staging(
        spark, f"{work_folder}/extracts", f"{work_folder}/staging"
    )
    return jobs.profile_nulls(staging)


def read_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed CSV lines and flag those with too few or too many fields."""
    field_counts = {
        name: len(extract.fields) for name, extract in SUPPLEMENTARY_EXTRACTS.items()
    }
    return split_lines(
        LandingZone(spark, folder).data_lines(*field_counts), field_counts
    )


def stage_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with typed dates and amounts, and numeric suffixes stripped from names."""
    return LandingZone(spark, folder).staged["patients"]


def stage_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Return organizations with normalized names, addresses and phone numbers."""
    return LandingZone(spark, folder).staged["organizations"]


def stage_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return providers with normalized names, specialities and addresses."""
    return LandingZone(spark, folder).staged["providers"]


def stage_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return payers with display names and typed numeric columns."""
    return LandingZone(spark, folder).staged["payers"]


def stage_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounters with typed timestamps and costs."""
    return LandingZone(spark, folder).staged["encounters"]


def stage_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return conditions with typed timestamps."""
    return LandingZone(spark, folder).staged["conditions"]


def stage_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Return medications with typed timestamps, costs and dispense counts."""
    return LandingZone(spark, folder).staged["medications"]


def stage_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return procedures with typed timestamps and costs."""
    return LandingZone(spark, folder).staged["procedures"]


def stage_payer_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return insurance coverage periods with typed years."""
    return LandingZone(spark, folder).staged["payer_transitions"]


def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations with typed timestamps; measured values remain strings."""
    return (
        LandingZone(spark, folder)
        .staged["observations"]
        .withColumnRenamed("date", "observed_at")
    )


def stage_allergies(spark: SparkSession, folder: str) -> DataFrame:
    """Return allergies with timestamps truncated to dates."""
    allergies = LandingZone(spark, folder).staged["allergies"]
    return allergies.withColumnsRenamed({"start": "start_date", "stop": "stop_date"})


def stage_immunizations(spark: SparkSession, folder: str) -> DataFrame:
    """Return immunizations with typed timestamps and costs."""
    return LandingZone(spark, folder).staged["immunizations"]


def stage_careplans(spark: SparkSession, folder: str) -> DataFrame:
    """Return care plans with typed timestamps."""
    return LandingZone(spark, folder).staged["careplans"]


def stage_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with typed timestamps; the device identifier remains an opaque string."""
    return LandingZone(spark, folder).staged["devices"]


def stage_imaging_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Return imaging studies with typed timestamps."""
    return LandingZone(spark, folder).staged["imaging_studies"]
