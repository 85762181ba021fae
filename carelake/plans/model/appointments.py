"""Derive appointments from short encounters in the scheduled encounter classes."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from carelake.functions.clinical import is_appointment_class
from carelake.functions.records import alias_columns
from carelake.functions.times import hours_between, minutes_between

MAX_WHOLE_HOURS = 24


@cache
def is_appointment(max_hours: int = MAX_WHOLE_HOURS) -> Column:
    """Return whether an encounter qualifies as an appointment.

    It must have an appointment class and either be open or last at most ``max_hours`` whole hours.
    """
    start = col("start_time")
    stop = col("stop_time")
    is_open_or_short = stop.isNull() | (hours_between(start, stop) <= max_hours)
    return is_appointment_class(col("encounterclass")) & is_open_or_short


def derive_appointments(
    encounters: DataFrame, max_hours: int = MAX_WHOLE_HOURS
) -> DataFrame:
    """Return one completed appointment per qualifying encounter, keeping its foreign keys."""
    duration_minutes = minutes_between(col("start_time"), col("stop_time"))
    return encounters.filter(is_appointment(max_hours)).select(
        "encounter_id",
        "patient_id",
        "org_id",
        "provider_id",
        *alias_columns(
            appointment_datetime="start_time",
            duration_minutes=duration_minutes.cast("int"),
            appointment_class="encounterclass",
        ),
        "code",
        "description",
        "reason_code",
        "reason_description",
        lit("completed").alias("status"),
    )
