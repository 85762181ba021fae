"""Patient risk, lifetime cost and demographic reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, desc, lit, when

from carelake.functions.clinical import is_chronic_for_care, is_chronic_for_finance
from carelake.functions.numbers import null_to_zero, ratio, total
from carelake.functions.records import alias_columns
from carelake.operators.ranking import largest_first, top
from carelake.operators.summaries import Case, count_cases, row_count_subquery
from carelake.plans.population.conditions import (
    TRACKED_CONDITIONS,
    with_active_conditions,
)
from carelake.plans.population.views import PATIENT_KEY, Population
from carelake.session import checkpoint

# Lifetime expenses above which a patient is classified as high-cost or extreme-cost.
HIGH_COST_THRESHOLD = 50_000
EXTREME_COST_THRESHOLD = 1_000_000


class CostBracket(NamedTuple):
    """A lifetime expense range from ``min_cost`` (inclusive) to ``max_cost`` (exclusive)."""

    name: str
    caption: str
    min_cost: int
    max_cost: int

    def holds(self) -> Column:
        """Check whether a patient's ``total_expenses`` fall within the bracket."""
        expenses = col("total_expenses")
        return (expenses >= self.min_cost) & (expenses < self.max_cost)


# Lifetime expense brackets and their dashboard captions.
COST_BRACKETS = (
    CostBracket("Low", "Under $10K", 0, 10_000),
    CostBracket("Medium", "$10K-$50K", 10_000, 50_000),
    CostBracket("High", "$50K-$100K", 50_000, 100_000),
    CostBracket("Very High", "$100K-$1M", 100_000, 1_000_000),
    CostBracket("Extreme", "Over $1M", 1_000_000, 5_000_000),
)


def is_high_cost(threshold: int = HIGH_COST_THRESHOLD) -> Column:
    """Check whether a patient's ``total_expenses`` are strictly above the threshold."""
    return col("total_expenses") > threshold


def risk_scores(population: Population, visits_above: int = 5, k: int = 5) -> DataFrame:
    """Return the top ``k`` patients by risk score among those with over ``visits_above`` encounters.

    The score adds 2 points per encounter, 5 per diagnosis and 1 per 1,000 of lifetime expenses.
    """
    patients = population.patients(
        "name", "total_encounters", "total_conditions", "total_expenses"
    )
    encounter_count = col("total_encounters")
    score = (
        2 * encounter_count + 5 * col("total_conditions") + col("total_expenses") / 1000
    )
    scored_patients = patients.filter(encounter_count > visits_above).withColumn(
        "risk_score", score
    )
    top_patients = top(scored_patients, k, largest_first("risk_score", PATIENT_KEY))
    return top_patients.withColumn("risk_score", col("risk_score").cast("double"))


def find_multimorbid_patients(population: Population, at_least: int = 2) -> DataFrame:
    """Return all patients with ``at_least`` or more chronic diagnoses."""
    total_cols = ("total_encounters", "total_expenses")
    return (
        population.patients("name", *total_cols, chronic_conditions=is_chronic_for_care)
        .filter(col("chronic_conditions") >= at_least)
        .select(PATIENT_KEY, "name", "chronic_conditions", *total_cols)
    )


def chronic_burden(population: Population, at_least: int = 2, k: int = 10) -> DataFrame:
    """Return the top ``k`` patients by chronic diagnosis count, breaking ties by higher expenses."""
    sort_order = [
        desc("chronic_conditions"),
        *largest_first("total_expenses", PATIENT_KEY),
    ]
    return top(find_multimorbid_patients(population, at_least), k, sort_order)


def high_cost_patients(
    population: Population, threshold: int = HIGH_COST_THRESHOLD, k: int = 5
) -> DataFrame:
    """Return the ``k`` costliest patients above ``threshold`` and their three latest active conditions."""
    patients = population.patients("name", "total_expenses")
    high_cost_cohort = patients.filter(is_high_cost(threshold))
    top_patients = top(
        high_cost_cohort, k, largest_first("total_expenses", PATIENT_KEY)
    )
    top_with_count = checkpoint(
        top_patients.withColumn("high_cost_count", row_count_subquery(high_cost_cohort))
    )
    return with_active_conditions(top_with_count, population, newest=3).select(
        "rank",
        PATIENT_KEY,
        "name",
        "total_expenses",
        array_join("active_conditions", ", ").alias("active_conditions"),
        "high_cost_count",
    )


def extreme_cost_patients(
    population: Population, threshold: int = EXTREME_COST_THRESHOLD, k: int = 5
) -> DataFrame:
    """Return encounter and chronic diagnosis counts for the ``k`` costliest patients above ``threshold``."""
    patients = population.patients(
        "name",
        "total_expenses",
        "total_encounters",
        chronic_conditions=is_chronic_for_finance,
    )
    sort_order = largest_first("total_expenses", PATIENT_KEY)
    return top(patients.filter(is_high_cost(threshold)), k, sort_order)


def cost_distribution(
    population: Population, brackets: Sequence[CostBracket] = COST_BRACKETS
) -> DataFrame:
    """Count patients per bracket, including empty brackets; unmatched patients count toward the total."""

    def build_case(bracket: CostBracket) -> Case:
        min_cost = lit(bracket.min_cost).cast("bigint")
        max_cost = lit(bracket.max_cost).cast("bigint")
        labels = {"bracket": lit(bracket.name), "caption": lit(bracket.caption)}
        return labels | {"min_cost": min_cost, "max_cost": max_cost}, bracket.holds()

    return count_cases(
        population.patients("total_expenses"), map(build_case, brackets), "num_patients"
    )


def multimorbidity_cost_ratio(population: Population, at_least: int = 2) -> DataFrame:
    """Compare the average expenses of multimorbid patients with those of all other patients."""
    is_multimorbid = col("chronic") >= at_least

    def avg_expenses(predicate: Column) -> Column:
        return ratio(F.sum(when(predicate, col("total_expenses"))), count_if(predicate))

    return population.patients("total_expenses", chronic=is_chronic_for_care).agg(
        *alias_columns(
            multi_patients=count_if(is_multimorbid),
            other_patients=count_if(~is_multimorbid),
            multi_avg_expenses=avg_expenses(is_multimorbid),
            other_avg_expenses=avg_expenses(~is_multimorbid),
            cost_ratio=ratio(
                avg_expenses(is_multimorbid), avg_expenses(~is_multimorbid)
            ),
        )
    )


def demographic_summary(population: Population) -> DataFrame:
    """Return the patient count and average age per gender, plus the overall average age.

    The overall average weights each gender by patient count, in effect imputing null ages with
    that gender's average.
    """
    gender_stats = checkpoint(
        population.patients("gender", "age")
        .groupBy("gender")
        .agg(
            *alias_columns(
                num_patients=count("*"), years=F.sum("age"), aged=count("age")
            )
        )
    )
    patient_count = col("num_patients")
    age_sum = col("years")
    age_count = col("aged")
    weighted_age = (age_sum.cast("decimal(14,0)") * patient_count).cast(
        "decimal(25,0)"
    ) / age_count
    overall_avg_age = null_to_zero(F.sum(weighted_age) / F.sum(patient_count)).cast(
        "decimal(5,1)"
    )
    return gender_stats.select(
        "gender",
        "num_patients",
        ratio(age_sum, age_count).alias("avg_age"),
        gender_stats.filter(age_count > 0)
        .agg(overall_avg_age)
        .scalar()
        .alias("overall_avg_age"),
    )


def compute_population_totals(population: Population) -> DataFrame:
    """Return one row of totals: patients, high-cost patients, encounters and lifetime expenses."""
    return population.patients("total_encounters", "total_expenses").agg(
        *alias_columns(
            total_patients=count("*"),
            high_cost_patients=count_if(is_high_cost()),
            total_encounters=total("total_encounters"),
            total_expenses=total("total_expenses"),
        )
    )


def population_summary(population: Population) -> DataFrame:
    """Return a single-row summary of population size, encounters per patient and expenses."""
    return compute_population_totals(population).select(
        "total_patients",
        *alias_columns(
            avg_encounters_per_patient=ratio(
                col("total_encounters"), col("total_patients")
            ),
            total_healthcare_costs="total_expenses",
            high_cost_patients_count="high_cost_patients",
            tracked_conditions=lit(list(TRACKED_CONDITIONS)),
        ),
    )
