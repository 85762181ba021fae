"""Skew-tolerant window operations for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
)

from carelake.functions.numbers import null_to_zero, integer_divide
from carelake.functions.records import alias_columns, record
from carelake.operators.joins import drop_matching, keep_matching, lookup, union_all
from carelake.operators.numbering import number_rows, with_unique_key
from carelake.session import scratch_table

# Groups of up to this many rows are cheap to sort in a single task.
MAX_ROWS_PER_WINDOW = 20_000


class KeySet:
    """A set of key values used to split a DataFrame into matching and non-matching rows.

    Up to ``max_inline_keys`` values are inlined as an IN filter, which Spark pushes down to the
    scans so that neither side processes the other's rows. Larger sets are materialized and joined.
    """

    def __init__(self, keys_df: DataFrame, max_inline_keys: int = 1000) -> None:
        (self.key,) = keys_df.columns
        key_rows = keys_df.orderBy(self.key).take(max_inline_keys + 1)
        self._listed = [value for (value,) in key_rows]
        self._stored = (
            scratch_table(keys_df) if len(key_rows) > max_inline_keys else None
        )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._stored is not None:
            return keep_matching(df, self._stored, self.key)
        return df.filter(col(self.key).isin(self._listed))

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        if self._stored is not None:
            return drop_matching(df, self._stored, self.key)
        return df.filter(isnull(self.key) | ~col(self.key).isin(self._listed))


def find_skewed_keys(df: DataFrame, key: str, limit: int) -> KeySet:
    """Return the non-null keys that have more than ``limit`` rows."""
    key_counts_df = df.filter(isnotnull(key)).groupBy(key).count()
    return KeySet(key_counts_df.filter(col("count") > limit).select(key))


def with_group_position(
    df: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A large group is sorted across multiple tasks, even if all of its rows are identical.
    """
    keyed_df = scratch_table(with_unique_key(df, "_row"))
    numbered_df = number_rows(keyed_df, [key, *order, "_row"], "_number")

    def block_id(row_number: Column) -> Column:
        return integer_divide(row_number, MAX_ROWS_PER_WINDOW)

    # Salt the join: replicate each group's stats per block of row numbers to spread it across tasks.
    row_number = col("_number")
    group_start = col("_first")
    group_size = col("group_size")
    group_stats_df = (
        numbered_df.groupBy(key)
        .agg(*alias_columns(_first=F.min(row_number), group_size=count("*")))
        .withColumn(
            "_block",
            explode(
                sequence(block_id(group_start), block_id(group_start + group_size - 1))
            ),
        )
    )
    return lookup(
        numbered_df.withColumn("_block", block_id(row_number)),
        group_stats_df,
        key,
        "_block",
    ).select(*df.columns, (row_number - group_start).alias("position"), "group_size")


def join_by_occurrence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join that pairs the n-th row of each non-null key with the other side's n-th row.

    Both sides share one shuffle. Only skewed keys, which have too many rows for a window, are
    numbered across tasks.
    """
    value_cols = [column for column in (*left.columns, *right.columns) if column != key]
    tagged_dfs = (df.withColumn("_side", lit(i)) for i, df in enumerate((left, right)))
    combined_df = union_all(tagged_dfs).withColumn("_hash", F.hash(key))
    skewed_keys = find_skewed_keys(combined_df, "_hash", MAX_ROWS_PER_WINDOW)

    position = F.row_number().over(
        Window.partitionBy(key, "_side").orderBy(*value_cols)
    )
    numbered_dfs = [
        skewed_keys.drop(combined_df)
        .drop("_hash")
        .repartition(key)
        .withColumn("position", position)
    ]
    if skewed_keys:
        skewed_df = skewed_keys.keep(combined_df).withColumn(
            "_group", struct(key, "_side")
        )
        numbered_dfs.append(with_group_position(skewed_df, "_group", value_cols))
    agg_exprs = [F.max(column).alias(column) for column in value_cols]
    return union_all(
        df.groupBy(key, "position").agg(*agg_exprs).drop("position")
        for df in numbered_dfs
    )


def with_previous_row(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], large: KeySet
) -> DataFrame:
    """Add a ``previous`` struct with the ``columns`` of the group's preceding row, or null.

    Most groups use a ``lag`` window. The keys in ``large``, as returned by ``find_skewed_keys``,
    are instead numbered across tasks and self-joined on the preceding position.
    """
    values = struct(*columns)
    lagged = lag(values).over(Window.partitionBy(key).orderBy(*order))
    if not large:
        return df.withColumn("previous", lagged)

    numbered_df = with_group_position(large.keep(df), key, order)
    previous_df = numbered_df.select(
        key, (col("position") + 1).alias("position"), values.alias("previous")
    )
    joined_df = numbered_df.join(previous_df, [key, "position"], "left").drop(
        "position", "group_size"
    )
    return large.drop(df).withColumn("previous", lagged).unionByName(joined_df)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: float,
    **measures: Column,
) -> DataFrame:
    """Return one row per group and distinct ``order_col`` value, with a struct per measure.

    Each struct holds the sum at the current value (``here``), the inclusive cumulative sum
    (``so_far``) and the group total (``overall``).

    Rows are pre-aggregated by ``order_col``, then split into buckets of ``bucket_width``. One
    window runs within each bucket and another over the bucket totals. Both are bounded by the
    range of ``order_col``, regardless of group size. Null keys form their own groups.
    """
    # Structs with null fields still compare equal, which makes the join below null-safe.
    bucket_key = record(*keys, _number=floor(col(order_col) / bucket_width))
    aggregated_df = (
        df.groupBy(*keys, order_col)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("_slice", bucket_key)
    )

    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    preceding_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals_df = (
        aggregated_df.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_slice",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in measures)
            ).alias("_before"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in measures)
            ).alias("_all"),
        )
    )

    def build_totals(name: str) -> Column:
        bucket_running_sum = F.sum(name).over(
            Window.partitionBy("_slice").orderBy(order_col)
        )
        running_sum = null_to_zero(f"_before.{name}") + bucket_running_sum
        return record(here=name, so_far=running_sum, overall=f"_all.{name}").alias(name)

    return aggregated_df.join(bucket_totals_df, "_slice").select(
        *keys, order_col, *map(build_totals, measures)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, bucket_width: int
) -> DataFrame:
    """Compute the exact ``median`` of a non-null ``value`` per group without collecting its values."""
    counts_df = running_totals(df, keys, value, bucket_width, _rows=lit(1))
    cumulative_count = col("_rows.so_far")
    group_size = col("_rows.overall")
    count_below = cumulative_count - col("_rows.here")
    middle_df = counts_df.filter(
        (count_below * 2 <= group_size) & (cumulative_count * 2 >= group_size)
    )
    median = (F.min(value) + F.max(value)).cast("double") / 2
    return middle_df.groupBy(*keys).agg(median.alias("median"))
