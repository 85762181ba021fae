"""Claim and expense aggregations. Null amounts are treated as zero, except in quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    percentile_approx,
    when,
)

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns, record
from carelake.operators.joins import keep_matching, lookup, union_all
from carelake.operators.sequences import exact_median
from carelake.plans.model.schema import Model
from carelake.plans.population.patients import is_high_cost
from carelake.plans.population.views import PATIENT_KEY, Population
from carelake.session import checkpoint
from carelake.window import StudyWindow

CLAIM_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000

# Expenses are whole cents, so a bucket of this width holds at most ten million distinct values.
EXPENSE_BUCKET_WIDTH = 100_000


def payer_coverage_mix(model: Model, window: StudyWindow) -> DataFrame:
    """Aggregate claims by payer and year, and count encounters with no matching coverage period.

    Coverage periods are exploded to the study window's years and deduplicated, so overlapping
    periods cannot cause join fan-out.
    """
    year = col("visit_year")
    payer_columns = ("payer_source_id", "payer_name")
    covers_year = (col("start_year") <= year) & (year <= coalesce("end_year", year))
    join_keys = ("patient_id", "payer_id", "visit_year")
    coverage_years = (
        model.select("payer_transitions", any_patient=True)
        .withColumn("visit_year", explode(lit(list(window.years))))
        .filter(covers_year)
        .select(*join_keys, lit(True).alias("backed"))
        .distinct()
    )
    claims = (
        model.select(
            "encounters",
            "patient_id",
            "payer_id",
            "start_time",
            "total_claim_cost",
            "payer_coverage",
        )
        .withColumn("visit_year", F.year("start_time"))
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                visits=count("*"),
                claims=F.sum("total_claim_cost"),
                covered=F.sum("payer_coverage"),
            )
        )
        .join(coverage_years, list(join_keys), "left")
    )
    return (
        lookup(claims, model.select("payers", "payer_id", *payer_columns), "payer_id")
        .groupBy("payer_source_id", "visit_year", "payer_name")
        .agg(
            *alias_columns(
                num_encounters=total("visits"),
                total_claims=total("claims").cast("decimal(24,2)"),
                total_covered=total("covered").cast("decimal(24,2)"),
                unbacked_encounters=total(when(isnull("backed"), col("visits"))),
            )
        )
    )


def cost_by_reason(model: Model) -> DataFrame:
    """Sum the costs of encounters and their linked procedures and medications by reason code."""
    common_columns = ("encounter_id", "patient_id", "reason_code")

    def select_costs(table_name: str, amount_column: str, alias: str) -> DataFrame:
        return model.select(
            table_name, *common_columns, amount_column
        ).withColumnRenamed(amount_column, alias)

    encounter_costs = select_costs("encounters", "total_claim_cost", "encounter_cost")
    treatment_costs = union_all(
        [
            select_costs("procedures", "base_cost", "procedure_cost"),
            select_costs("medications", "total_cost", "medication_cost"),
        ]
    )
    encounter_ids = model.select("encounters", "encounter_id")
    cost_totals = {
        name: total(name)
        for name in ("encounter_cost", "procedure_cost", "medication_cost")
    }
    return (
        union_all(
            [
                encounter_costs,
                keep_matching(treatment_costs, encounter_ids, "encounter_id"),
            ]
        )
        .groupBy("reason_code")
        .agg(
            *alias_columns(
                **cost_totals,
                total_cost=sum(cost_totals.values()).cast("decimal(24,2)"),
                num_patients=count_distinct("patient_id"),
            )
        )
    )


def cost_by_segment(population: Population) -> DataFrame:
    """Roll up total and exact median lifetime expenses by age decade and gender.

    The result has three levels: by decade and gender, by decade, and overall.
    """
    decade = (floor(col("age") / 10) * 10).cast("int")
    null_decade = lit(None).cast("int")
    null_gender = lit(None).cast("string")
    segments = array(
        record(segment_level=lit("decade_gender"), age_decade=decade, gender="gender"),
        record(segment_level=lit("decade"), age_decade=decade, gender=null_gender),
        record(segment_level=lit("all"), age_decade=null_decade, gender=null_gender),
    )
    patients = checkpoint(
        population.patients("age", "gender", "total_expenses").drop(PATIENT_KEY)
    )
    segment_expenses = patients.select(
        explode(segments).alias("segment"), "total_expenses"
    )
    totals = segment_expenses.groupBy("segment").agg(
        *alias_columns(
            num_patients=count("*"),
            total_expenses=F.sum("total_expenses"),
            high_cost_patients=count_if(is_high_cost()),
        )
    )
    medians = exact_median(
        segment_expenses, ["segment"], "total_expenses", EXPENSE_BUCKET_WIDTH
    )
    return totals.join(medians, "segment").select(
        "segment.*",
        "num_patients",
        "total_expenses",
        col("median").alias("median_expenses"),
        "high_cost_patients",
    )


def estimate_claim_percentiles(model: Model) -> DataFrame:
    """Estimate quantiles of non-null claim costs per department group using mergeable sketches."""
    quantiles = percentile_approx(
        "total_claim_cost", list(CLAIM_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        model.select("encounters", "dept_group", "total_claim_cost")
        .groupBy(col("dept_group").alias("department"))
        .agg(
            count("total_claim_cost").alias("num_claims"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(CLAIM_QUANTILES)
            ),
        )
        .filter(col("num_claims") > 0)
    )
