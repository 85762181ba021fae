"""Facility occupancy by hour of the week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from carelake.functions.numbers import null_to_zero, integer_divide
from carelake.functions.records import alias_columns, record
from carelake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from carelake.plans.model.schema import Model
from carelake.window import StudyWindow

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def occupancy_heatmap(model: Model, window: StudyWindow) -> DataFrame:
    """Compute arrivals and mean occupancy for all 168 hours of the week per non-null facility.

    Only visits with a stop time count toward occupancy.

    Visits are never exploded into hourly rows. The cumulative time spent in an hourly slot up to a
    timestamp can be derived from the timestamp's week, hour and second. Each visit adds that value
    for its stop and subtracts it for its start, so occupancy needs only three sums to be shuffled.
    """

    def build_boundary_event(time_col: str, sign: int) -> Column:
        # The event's offset is in seconds since the Monday on or before the window start.
        elapsed = seconds_between(
            timestamp_literal(window.start),
            least(time_col, timestamp_literal(window.end)),
        )
        weight = when(isnotnull("stop_time"), sign).otherwise(0)
        return record(
            at=elapsed + window.start.weekday() * SECONDS_PER_DAY,
            sign=weight,
            arrives=lit(sign < 0),
        )

    offset, sign = col("at"), col("sign")
    visits_df = model.facility_visits("start_time", "stop_time").filter(
        isnotnull("facility")
    )
    slot_sums = record(
        arrivals=count_if("arrives"),
        weeks=F.sum(sign * integer_divide(offset, SECONDS_PER_WEEK)),
        marks=F.sum(sign),
        seconds=F.sum(sign * (offset % SECONDS_PER_HOUR)),
    )
    hourly_df = (
        visits_df.select(
            "facility",
            inline(
                array(
                    build_boundary_event("start_time", -1),
                    build_boundary_event("stop_time", 1),
                )
            ),
        )
        .groupBy(
            "facility",
            integer_divide(offset % SECONDS_PER_WEEK, SECONDS_PER_HOUR)
            .cast("int")
            .alias("slot"),
        )
        .agg(slot_sums.alias("sums"))
        .groupBy("facility")
        .agg(map_from_entries(collect_list(record("slot", "sums"))).alias("slots"))
        .withColumn(
            "slot",
            explode(sequence(lit(0), lit(SECONDS_PER_WEEK // SECONDS_PER_HOUR - 1))),
        )
        .select("facility", "slot", try_element_at("slots", "slot").alias("sums"))
    )

    facility_window = Window.partitionBy("facility")
    later_slots_window = facility_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_hours = F.sum("sums.weeks").over(facility_window) + null_to_zero(
        F.sum("sums.marks").over(later_slots_window)
    )
    occupied_seconds = full_hours * SECONDS_PER_HOUR + null_to_zero("sums.seconds")
    weekday = integer_divide(col("slot"), 24).cast("int")
    available_seconds = lit(window.days_by_weekday)[weekday] * SECONDS_PER_HOUR
    return hourly_df.select(
        "facility",
        *alias_columns(
            weekday=weekday + 1,
            hour_of_day=col("slot") % 24,
            num_arrivals=null_to_zero("sums.arrivals"),
            avg_in_progress=null_to_zero(
                try_divide(occupied_seconds, available_seconds)
            ),
        ),
    )
