"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from carelake.functions.records import alias_columns
from carelake.operators.joins import lookup
from carelake.session import scratch_table


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, other)`` pairs where ``other`` is the smallest node in ``node``'s component.

    ``input_edges_df`` has the same two columns; edges are undirected and may be duplicated. The
    smallest node of each component has no output row.

    Implements Liu and Tarjan's connect, shortcut and alter steps: in each iteration a node takes
    its smallest neighbour as its parent, that edge is redirected to the grandparent, and all other
    edges are redirected to the parents of their endpoints. A path of n nodes converges in about
    log2(n) iterations, the edge count never grows, and no task collects a node's adjacency list.
    """
    edges_df = _stored(input_edges_df, col("node"), col("other"), moved=lit(True))
    while edges_df.filter("moved").count():
        parents_df = edges_df.groupBy("node").agg(F.min("other").alias("parent"))
        joined_df = lookup(
            lookup(edges_df, parents_df, "node"),
            parents_df.toDF("other", "onward"),
            "other",
        )
        is_parent_edge = col("other") == col("parent")
        edges_df = _stored(
            joined_df,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("onward", "other"),
            moved=~is_parent_edge | isnotnull("onward"),
        )
    return edges_df.select("node", "other")


def _stored(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    return scratch_table(
        df.filter(src != dst)
        .groupBy(*alias_columns(node=greatest(src, dst), other=least(src, dst)))
        .agg(F.max(moved).alias("moved"))
    )
