"""Surrogate keys and global row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from carelake.operators.literals import nested_literal
from carelake.session import checkpoint


def with_unique_key(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a unique 64-bit key without a shuffle. Materialize the result before joining on it."""
    return df.drop(output_col).select(
        monotonically_increasing_id().alias(output_col), "*"
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 by ``order``, which must be unique per row.

    Each task numbers one range partition, offset by the row counts of the preceding partitions.
    Range boundaries are sampled, so the data is checkpointed to ensure that the counts and the
    output use the same partitioning.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Collects at most one row per shuffle partition, regardless of the input size.
    partition_stats = (
        partitioned_df.groupBy("_range").agg(count("*"), F.max("_place")).collect()
    )
    offsets, cumulative_count = [], 0
    for partition_id, row_count, max_row_id in sorted(partition_stats):
        cumulative_count += row_count
        # Empty partitions have no stats row, so pad the list to keep it indexed by partition ID.
        offsets += [cumulative_count - max_row_id] * (partition_id + 1 - len(offsets))

    row_number = col("_place") + get(nested_literal(offsets, "array<bigint>"), "_range")
    return partitioned_df.select(
        row_number.alias(output_col),
        *(column for column in df.columns if column != output_col)
    )
