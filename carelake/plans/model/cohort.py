"""Select the study cohort from the staged encounters."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, isnotnull, lit, md5

from carelake.operators.joins import keep_matching
from carelake.session import checkpoint
from carelake.window import StudyWindow


class Sample(NamedTuple):
    """Parameters for a reproducible sample of at most ``size`` patients."""

    size: int = 1000
    seed: int = 7

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a string of the form ``SIZE`` or ``SIZE:SEED``."""
        return cls(*map(int, text.split(":")))


def filter_encounters_to_window(
    encounters: DataFrame, window: StudyWindow
) -> DataFrame:
    """Keep encounters that have an ID and a patient and start in the window, ignoring stop time."""
    has_required_ids = expr("id IS NOT NULL AND patient IS NOT NULL")
    return encounters.filter(has_required_ids & window.covers("start_time"))


def get_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Return the distinct ``patient`` IDs referenced by the encounters."""
    return encounters.select("patient").distinct()


def sample_patients(patient_ids: DataFrame, sample: Sample) -> DataFrame:
    """Select the patients with the lowest seeded hashes, so row order cannot affect the sample."""
    seeded_hash = md5(concat(lit(f"{sample.seed}:"), "patient"))
    return patient_ids.orderBy(seeded_hash, "patient").limit(sample.size)


def get_cohort_encounters(
    encounters: DataFrame, window: StudyWindow, sample: Sample | None = None
) -> DataFrame:
    """Return the encounters in the study window, optionally limited to a sample of patients."""
    window_encounters = filter_encounters_to_window(encounters, window)
    if sample is None:
        return window_encounters
    sampled_patients = checkpoint(
        sample_patients(get_distinct_patients(window_encounters), sample)
    )
    return keep_matching(window_encounters, sampled_patients, "patient")


def get_cohort_members(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Count distinct encounters per patient and flag whether the patient record exists."""
    encounter_counts = (
        encounters.select("id", "patient")
        .distinct()
        .groupBy("patient")
        .agg(count("*").alias("num_encounters"))
    )
    patient_ids = patients.select("id").distinct()
    return encounter_counts.join(
        patient_ids, col("patient") == col("id"), "left"
    ).select(
        col("patient").alias("patient_source_id"),
        "num_encounters",
        isnotnull("id").alias("has_record"),
    )
