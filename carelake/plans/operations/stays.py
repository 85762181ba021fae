"""Length of stay, diagnosis and utilization reports by facility and department group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from carelake.functions.numbers import ratio, rounded_ratio, total
from carelake.functions.records import alias_columns
from carelake.functions.times import hours_between, minutes_between
from carelake.operators.joins import keep_matching
from carelake.operators.ranking import top_k_by_frequency
from carelake.plans.model.appointments import is_appointment
from carelake.plans.model.schema import Model

UTILIZATION_VIEW = "department_utilization"


def length_of_stay(model: Model) -> DataFrame:
    """Count completed encounters and average their whole hours by facility and department group."""
    return _aggregate_closed_visit_hours(model, "dept_group").select(
        *alias_columns(
            organization_name="facility",
            department="dept_group",
            num_encounters="visits",
            avg_stay_hours=rounded_ratio(col("hours"), col("visits"), 18, 1),
        )
    )


def facility_stays(model: Model) -> DataFrame:
    """Count completed encounters and average their whole hours (unrounded) by non-null facility."""
    facility_totals = _aggregate_closed_visit_hours(model).filter(isnotnull("facility"))
    avg_hours = ratio(col("hours"), col("visits"))
    return facility_totals.select(
        "facility", *alias_columns(encounter_count="visits", avg_stay_hours=avg_hours)
    )


def top_diagnoses(model: Model, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent diagnoses for encounters in the study window."""
    diagnoses = model.select("conditions", "encounter_id", "code", "description")
    matched_diagnoses = keep_matching(
        diagnoses, model.select("encounters", "encounter_id"), "encounter_id"
    )
    return top_k_by_frequency(matched_diagnoses.drop("encounter_id"), k, "num_cases")


def department_utilization(model: Model) -> DataFrame:
    """Aggregate encounters, appointments and hours per department group; open encounters add no hours.

    Each appointment derives from one encounter, so counting with ``is_appointment`` avoids a join.
    """
    encounters = model.select(
        "encounters", "dept_group", "encounterclass", "start_time", "stop_time"
    )
    total_minutes = total("minutes")
    completed_count = count("minutes")
    return (
        encounters.withColumn(
            "minutes", minutes_between(col("start_time"), col("stop_time"))
        )
        .groupBy(col("dept_group").alias("department"))
        .agg(
            count("*").alias("num_encounters"),
            count_if(is_appointment()).alias("num_appointments"),
            rounded_ratio(total_minutes, lit(60), 18, 1).alias("total_encounter_hours"),
            rounded_ratio(total_minutes, completed_count * 60, 18, 2).alias(
                "avg_stay_hours"
            ),
        )
    )


def department_volume(model: Model) -> DataFrame:
    """Return the encounter count and hours of care per department group."""
    utilization = department_utilization(model).drop("num_appointments")
    return utilization.withColumnRenamed("total_encounter_hours", "total_hours")


def _aggregate_closed_visit_hours(model: Model, *group_cols: str) -> DataFrame:
    """Count completed ``visits`` and sum their whole ``hours`` by facility and ``group_cols``."""
    return (
        model.facility_visits("start_time", "stop_time", *group_cols)
        .withColumn("stay", hours_between(col("start_time"), col("stop_time")))
        .groupBy("facility", *group_cols)
        .agg(*alias_columns(visits=count("stay"), hours=F.sum("stay")))
        .filter(col("visits") > 0)
    )
