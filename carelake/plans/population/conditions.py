"""Condition search, prevalence and co-occurrence reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    lit,
    sort_array,
)

from carelake.functions.numbers import rounded_ratio
from carelake.operators.joins import keep_matching, lookup
from carelake.operators.nesting import PAGE_SIZE, merge_pages, nest, nest_paginated
from carelake.operators.ranking import (
    largest_first,
    top_k_by_frequency,
    top_k_per_group,
)
from carelake.operators.sequences import find_skewed_keys
from carelake.operators.summaries import count_cases, row_count_subquery
from carelake.plans.population.views import (
    PATIENT_KEY,
    DescriptionPredicate,
    Population,
)
from carelake.session import checkpoint

# The cardiovascular conditions whose prevalence is tracked.
TRACKED_CONDITIONS = (
    "Hypertension",
    "Heart Disease",
    "Myocardial Infarction",
    "Atrial Fibrillation",
    "Congestive heart failure",
)

# The conditions whose comorbidities are shown on the clinical dashboard.
PRIMARY_CONDITIONS = ("Hypertension", "Diabetes", "COPD")

WATCHED_CONDITION = "Hypertensive disorder"


def make_regex_predicate(pattern: str) -> DescriptionPredicate:
    """Build a case-insensitive, accent-sensitive predicate that searches a description for a regex."""
    return lambda description: description.rlike(f"(?iu){pattern}")


def search(population: Population, pattern: str) -> DataFrame:
    """Return patients with a diagnosis matching ``pattern``; an empty pattern matches any diagnosis."""
    patients = population.patients(
        "name", "total_encounters", "total_expenses", hits=make_regex_predicate(pattern)
    )
    return patients.filter(col("hits") > 0).drop("hits")


def patients_with_active(
    population: Population, condition: str = WATCHED_CONDITION
) -> DataFrame:
    """Return patients with an active diagnosis whose description equals ``condition``."""
    matching_keys = (
        _get_active_diagnoses(population)
        .filter(col("description") == condition)
        .select(PATIENT_KEY)
    )
    patients = population.patients("name", "total_encounters")
    return patients.join(matching_keys.distinct(), PATIENT_KEY, "left_semi")


def with_active_conditions(
    patients: DataFrame, population: Population, newest: int | None = None
) -> DataFrame:
    """Add each patient's ``active_conditions``, latest first, optionally limited to ``newest`` items.

    Lists for skewed keys are sorted across tasks; only the sorted pages are merged in one task.
    """
    active_diagnoses = _get_active_diagnoses(population).selectExpr(
        PATIENT_KEY, "start_time AS at", "description AS entry"
    )
    active_diagnoses = keep_matching(active_diagnoses, patients, PATIENT_KEY)
    if newest is not None:
        latest_diagnoses = top_k_per_group(
            active_diagnoses, PATIENT_KEY, newest, [desc("at"), desc("entry")]
        )
        return nest(
            patients, {"active_conditions": latest_diagnoses.drop("rank")}, PATIENT_KEY
        )
    skewed_keys = find_skewed_keys(active_diagnoses, PATIENT_KEY, PAGE_SIZE)
    pages = nest_paginated(
        patients, {"active_conditions": active_diagnoses}, PATIENT_KEY, skewed_keys
    )
    return merge_pages(pages, lists=["active_conditions"])


def prevalence(
    population: Population, patterns: Sequence[str] = TRACKED_CONDITIONS
) -> DataFrame:
    """Compute the count and percentage of patients matching each pattern in a single pass."""
    patterns_by_col = {
        f"hits_{index}": pattern for index, pattern in enumerate(patterns)
    }
    patients = population.patients(
        **{
            name: make_regex_predicate(pattern)
            for name, pattern in patterns_by_col.items()
        }
    )
    cases = [
        ({"pattern": lit(pattern)}, col(name) > 0)
        for name, pattern in patterns_by_col.items()
    ]
    return count_cases(patients, cases, "num_patients")


def get_top_conditions(population: Population, k: int) -> DataFrame:
    """Return the top ``k`` descriptions, ranked by diagnosis record count."""
    return top_k_by_frequency(population.diagnoses("description"), k, "num_records")


def top_conditions(population: Population, k: int = 10) -> DataFrame:
    """Return ``get_top_conditions`` with a rate of records per 100 patients, which can exceed 100."""
    total_patients = row_count_subquery(population.patients())
    rate = rounded_ratio(col("num_records") * 100, total_patients, 18, 1)
    return get_top_conditions(population, k).withColumn("per_100_patients", rate)


def count_condition_overlap(
    population: Population, condition: str, other_condition: str
) -> DataFrame:
    """Count patients with ``condition`` by whether they also have ``other_condition`` (exact matches)."""
    patients = population.patients(
        first=lambda description: description == condition,
        second=lambda description: description == other_condition,
    )
    return (
        patients.filter(col("first") > 0)
        .groupBy((col("second") > 0).alias("has_other"))
        .agg(count("*").alias("num_patients"))
    )


def cooccurrence(
    population: Population, primaries: Sequence[str] = PRIMARY_CONDITIONS, k: int = 3
) -> DataFrame:
    """Return the top ``k`` co-occurring diagnoses for each primary condition, by patient count.

    Diagnoses are joined only to the patient's primary conditions, avoiding a full self-join.
    """
    patient_primaries = (
        population.diagnoses(PATIENT_KEY, "description")
        .filter(col("description").isin(*primaries))
        .groupBy(PATIENT_KEY)
        .agg(sort_array(collect_set("description")).alias("primaries"))
    )
    diagnoses = population.diagnoses(PATIENT_KEY, "description", any_patient=True)
    pair_counts = checkpoint(
        lookup(diagnoses, patient_primaries, PATIENT_KEY, how="inner")
        .distinct()
        .withColumn("primary_condition", explode("primaries"))
        .groupBy("primary_condition", col("description").alias("co_condition"))
        .agg(count("*").alias("shared_patients"))
    )
    is_self_pair = col("primary_condition") == col("co_condition")
    cohort_sizes = pair_counts.filter(is_self_pair).select(
        "primary_condition", col("shared_patients").alias("primary_patients")
    )
    sort_order = largest_first("shared_patients", "co_condition")
    top_comorbidities = top_k_per_group(
        pair_counts.filter(~is_self_pair), "primary_condition", k, sort_order
    )
    return top_comorbidities.join(cohort_sizes, "primary_condition").select(
        "primary_condition",
        "rank",
        "co_condition",
        "shared_patients",
        "primary_patients",
    )


def _get_active_diagnoses(population: Population) -> DataFrame:
    columns = (PATIENT_KEY, "description", "start_time", "stop_time")
    return population.diagnoses(*columns, any_patient=True).filter(isnull("stop_time"))
