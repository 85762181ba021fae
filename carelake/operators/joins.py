"""Many-to-one joins that stay parallel when the join key is skewed.

None of these force a broadcast: Spark broadcasts the parent side if it is small enough, and
otherwise shuffles both sides and lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, spark_partition_id, when


def lookup(
    rows: DataFrame, parents: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``parents``, which must be unique on the join keys."""
    return rows.join(
        _prepare_for_skew_join(parents, parents.columns, keys), list(keys), how
    )


def lookup_optional(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup`` on a key that is often null, salting the null keys to avoid skew."""
    salt = when(isnull(key), F.hash("*", spark_partition_id())).otherwise(0)
    # Always 0, but not a literal, which the optimizer would remove from the join keys.
    zero_salt = F.hash(key) % 1
    salted_df = rows.withColumn("_spread", salt)
    return lookup(
        salted_df, parents.withColumn("_spread", zero_salt), key, "_spread"
    ).drop("_spread")


def keep_matching(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``parents``, which must be unique on ``key``."""
    return rows.join(_prepare_for_skew_join(parents, [key], [key]), key, "left_semi")


def drop_matching(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` to ``parents``, which must be unique on ``key``. Null keys are kept."""
    return rows.join(_prepare_for_skew_join(parents, [key], [key]), key, "left_anti")


def disable_broadcast(parents: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``parents`` that grow with the data, to avoid a broadcast.

    Spark estimates a projection of a wide table from its share of the compressed file size. A
    million ids are estimated at a few megabytes, but their hash table needs hundreds of megabytes
    in a single process.
    """
    return parents.hint("merge")


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Replace all target rows for each key in ``updates_df``, insert new keys and keep the rest."""
    return updates_df.unionByName(
        drop_matching(target_df, updates_df.select(key).distinct(), key)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _prepare_for_skew_join(
    parents: DataFrame, columns: Iterable[str], keys: Collection[str]
) -> DataFrame:
    """Select ``columns`` from ``parents`` in a form that lets AQE optimize a skewed join.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A parent side
    that was just grouped by the key would skip its shuffle, leaving the hot key in one task.
    ``greatest(key, key)`` preserves the value but hides that partitioning from the planner.
    """
    return parents.selectExpr(
        *(
            f"greatest(`{c}`, `{c}`) AS `{c}`" if c in keys else f"`{c}`"
            for c in columns
        )
    )
