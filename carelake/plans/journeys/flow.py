"""Patient transitions between departments and peak concurrent encounters per facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
)

from carelake.functions.numbers import ratio
from carelake.functions.records import alias_columns, record
from carelake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from carelake.operators.sequences import (
    MAX_ROWS_PER_WINDOW,
    find_skewed_keys,
    running_totals,
    with_previous_row,
)
from carelake.plans.model.schema import Model


def patient_flow(model: Model, window_limit: int = MAX_ROWS_PER_WINDOW) -> DataFrame:
    """Count department group transitions between each patient's consecutive encounters.

    The average gap is measured in hours between the encounters' start times.
    """
    order_by = ["start_time", "encounter_source_id"]
    transitions = with_previous_row(
        model.select("encounters", "patient_id", *order_by, "dept_group"),
        "patient_id",
        order_by,
        columns=["start_time", "dept_group"],
        large=find_skewed_keys(model.owners("encounters"), "patient_id", window_limit),
    ).filter(isnotnull("previous"))
    gap_seconds = seconds_between(col("previous.start_time"), col("start_time"))
    group_keys = alias_columns(
        from_department="previous.dept_group", to_department="dept_group"
    )
    return transitions.groupBy(*group_keys).agg(
        *alias_columns(
            num_moves=count("*"),
            num_patients=count_distinct("patient_id"),
            avg_gap_hours=ratio(F.sum(gap_seconds), count("*") * SECONDS_PER_HOUR),
        )
    )


def peak_load(model: Model) -> DataFrame:
    """Return each facility's peak number of concurrent encounters and when it was first reached.

    Uses a sweep line: each encounter emits +1 at its start and -1 at its stop, and the load is the
    running total. An encounter that ends exactly when another starts does not overlap it.
    """
    start = col("start_time")
    stop = col("stop_time")
    deltas = array(
        record(second=to_epoch_seconds(start), change=lit(1)),
        record(second=to_epoch_seconds(stop), change=lit(-1)),
    )
    events = (
        model.facility_visits("start_time", "stop_time")
        .filter(isnotnull("facility") & (stop > start))
        .select("facility", inline(deltas))
    )
    running_load = running_totals(
        events, ["facility"], "second", 30 * SECONDS_PER_DAY, visits=col("change")
    )
    earliest_peak = max_by("second", struct("visits.so_far", -col("second")))
    return running_load.groupBy("facility").agg(
        *alias_columns(
            peak_visits=F.max("visits.so_far"),
            peak_at=from_epoch_seconds(earliest_peak),
        )
    )
