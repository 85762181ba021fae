"""Aggregate a DataFrame into summary counts or a scalar subquery."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    sort_array,
    struct,
)

from carelake.functions.numbers import percentage
from carelake.functions.records import record

# A case's literal label columns and the predicate that selects its rows.
Case = tuple[Mapping[str, Column], Column]


def count_cases(df: DataFrame, cases: Iterable[Case], count_col: str) -> DataFrame:
    """Return one row per case with its labels, ``count_col`` and ``percentage`` of all rows.

    Cases may overlap, be empty or leave rows unmatched. All are counted in a single pass.
    """
    case_counts = (
        record(**labels, **{count_col: count_if(condition)})
        for labels, condition in cases
    )
    return (
        df.agg(array(*case_counts).alias("_cases"), count("*").alias("_all"))
        .select(inline("_cases"), "_all")
        .withColumn("percentage", percentage(col(count_col), col("_all")))
        .drop("_all")
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(count("*")).scalar()


def collect_as_array(
    df: DataFrame, *fields: Column | str, order: Column | str = "rank"
) -> Column:
    """Collect ``df`` into an array of structs, sorted ascending by ``order`` and then ``fields``.

    All rows end up in a single value, so the input must be bounded, such as a top-k result or a
    reference table.
    """
    entries_df = df.select(
        struct(order, struct(*fields).alias("entry")).alias("ordered")
    )
    return entries_df.agg(sort_array(collect_list("ordered"))["entry"]).scalar()
