"""Deduplicate and materialize a DataFrame with minimal shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from carelake.operators.joins import drop_matching, keep_matching
from carelake.session import scratch_table

# This many hashes take 2 MB on disk, which is below Spark's default broadcast threshold.
MAX_DUPLICATE_KEYS = 250_000


def deduplicate_and_materialize(
    df: DataFrame, key: str, max_duplicate_keys: int = MAX_DUPLICATE_KEYS
) -> DataFrame:
    """Materialize and return the distinct rows of ``df``, evaluating it only once.

    Duplicate rows must share a ``key``, so key hashes are counted first and only rows with a
    duplicate hash are compared in full. Falls back to a full ``distinct`` if more than
    ``max_duplicate_keys`` hashes are duplicated.
    """
    hashed_df = scratch_table(df).withColumn("_hash", xxhash64(key))
    duplicate_hashes_df = scratch_table(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    num_duplicate_hashes = duplicate_hashes_df.count()
    if not num_duplicate_hashes:
        return hashed_df.drop("_hash")
    if num_duplicate_hashes > max_duplicate_keys:
        return scratch_table(hashed_df.drop("_hash").distinct())
    deduplicated_df = scratch_table(
        keep_matching(hashed_df, duplicate_hashes_df, "_hash").drop("_hash").distinct()
    )
    return (
        drop_matching(hashed_df, duplicate_hashes_df, "_hash")
        .drop("_hash")
        .unionByName(deduplicated_df)
    )
