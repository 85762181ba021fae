"""Top-k ranking operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number


def largest_first(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the report sort order: ``measure`` descending, then tie-breakers ascending, nulls last."""
    return [desc(measure), *map(asc_nulls_last, tie_breakers)]


def top(rows: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Return the top ``k`` rows with a ``rank`` column.

    Each task emits only its local top ``k``. The result is sorted in a single partition, where
    ``monotonically_increasing_id`` is consecutive from 0.
    """
    top_k_df = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_k_df.selectExpr("int(monotonically_increasing_id() + 1) AS rank", "*")


def top_k_by_frequency(rows: DataFrame, k: int, count_col: str) -> DataFrame:
    """Return the ``k`` most frequent distinct rows with their ``rank`` and ``count_col``."""
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias(count_col))
    return top(counts_df, k, largest_first(count_col, *rows.columns))


def top_k_per_group(
    rows: DataFrame, group_col: str, k: int, order: list[Column]
) -> DataFrame:
    """Return the top ``k`` rows of each group with a ``rank`` column.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows
    per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)
