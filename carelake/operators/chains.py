"""Resolve pointer chains to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from carelake.functions.numbers import null_to_zero
from carelake.operators.joins import lookup, union_all
from carelake.session import checkpoint


def resolve_chains(pointers_df: DataFrame) -> DataFrame:
    """Return the terminal ``target`` of each ``source`` and the number of ``hops`` to reach it.

    ``pointers_df`` must have one non-null ``target`` per ``source``. If a chain leads into a cycle,
    its ``target`` and ``hops`` are null and ``loops`` is true.

    Uses pointer jumping: each iteration advances every unresolved row to its target's current
    target, doubling the distance covered, so a chain of n pointers takes about log2(n) iterations.
    A terminating chain contains chains of every shorter length, so if an iteration resolves no
    rows, all remaining rows lead into cycles.
    """
    unresolved_df = checkpoint(
        pointers_df.select(
            "source",
            "target",
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    num_unresolved = unresolved_df.count()
    while num_unresolved:
        advanced_df = checkpoint(
            _jump_pointers(unresolved_df, union_all([unresolved_df, *resolved_dfs]))
        )
        resolved_dfs.append(advanced_df.filter("ended"))
        unresolved_df = advanced_df.filter(~col("ended"))
        prev_num_unresolved = num_unresolved
        num_unresolved = unresolved_df.count()
        if num_unresolved == prev_num_unresolved:
            break

    is_resolved = col("ended")
    return union_all([unresolved_df, *resolved_dfs]).select(
        "source",
        when(is_resolved, col("target")).alias("target"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("loops"),
    )


def _jump_pointers(unresolved_df: DataFrame, all_pointers_df: DataFrame) -> DataFrame:
    next_hop_df = all_pointers_df.select(
        col("source").alias("target"), struct("target", "hops", "ended").alias("onward")
    )
    return lookup(unresolved_df, next_hop_df, "target").select(
        "source",
        coalesce("onward.target", "target").alias("target"),
        (col("hops") + null_to_zero("onward.hops")).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )
