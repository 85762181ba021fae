"""30-day inpatient readmission labels and rates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    lower,
)

from carelake.functions.numbers import ratio
from carelake.functions.records import alias_columns, record
from carelake.functions.times import to_epoch_seconds, timestamp_literal
from carelake.operators.joins import lookup
from carelake.plans.model.schema import Model
from carelake.session import checkpoint
from carelake.window import StudyWindow

READMISSION_WINDOW = timedelta(days=30)


def label_readmissions(model: Model, *extra_columns: str) -> DataFrame:
    """Return inpatient stays with their patient ID, times, ``extra_columns`` and ``readmitted``.

    A stay is labeled readmitted if the same patient is admitted again after discharge and within
    ``READMISSION_WINDOW``. To avoid a pairwise self-join, time is split into buckets as long as
    that window. Only the last admission in the discharge's bucket and the first admission in the
    next bucket then need to be checked.
    """
    stay_columns = ("patient_id", "start_time", "stop_time", *extra_columns)
    encounters = model.select("encounters", "encounterclass", *stay_columns)
    stays = checkpoint(
        encounters.filter(lower("encounterclass") == "inpatient").select(*stay_columns)
    )

    window_seconds = int(READMISSION_WINDOW.total_seconds())
    start = to_epoch_seconds(col("start_time"))
    stop = to_epoch_seconds(col("stop_time"))
    bucket = floor(start / window_seconds)
    null_bigint = lit(None).cast("bigint")
    bucket_entries = array(
        record(period=bucket, own=start, next=null_bigint),
        record(period=bucket - 1, own=null_bigint, next=start),
    )
    admission_bounds = (
        stays.select("patient_id", inline(bucket_entries))
        .groupBy("patient_id", "period")
        .agg(*alias_columns(last_own=F.max("own"), first_next=F.min("next")))
    )
    is_readmitted = (col("last_own") > stop) | (
        col("first_next") <= stop + window_seconds
    )
    discharges = stays.withColumn("period", floor(stop / window_seconds))
    return lookup(discharges, admission_bounds, "patient_id", "period").select(
        *stay_columns, coalesce(is_readmitted, lit(False)).alias("readmitted")
    )


def is_follow_up_complete(as_of_date: date) -> Column:
    """Return whether a stay's follow-up ended before ``as_of_date``, so its outcome is known."""
    return col("stop_time") < timestamp_literal(as_of_date - READMISSION_WINDOW)


def readmission_rates(model: Model, window: StudyWindow) -> DataFrame:
    """Compute per-facility readmission rates for stays whose follow-up ends in the study window."""
    eligible_stays = label_readmissions(model, "org_id").filter(
        is_follow_up_complete(window.end)
    )
    num_stays = count("*")
    num_readmitted = count_if("readmitted")
    return (
        lookup(eligible_stays, model.facilities(), "org_id")
        .groupBy("facility")
        .agg(
            *alias_columns(
                num_stays=num_stays,
                num_readmitted=num_readmitted,
                readmission_rate=ratio(num_readmitted, num_stays),
            )
        )
    )
