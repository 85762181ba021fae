"""Maximum inner product search using one-bit quantization, based on RaBitQ (Gao and Long).

Each vector is mean-centred, randomly rotated and encoded as its sign bits. Together with two
scalars, the code gives an unbiased inner product estimate and an error bound. Exact scores are
computed only for vectors whose upper bound could place them in the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
)

from carelake.llm.workers import to_byte_buffer, from_byte_buffer, ship_library
from carelake.session import scratch_table

INDEX_SCHEMA = (
    "vec_id bigint, vector array<double>, code binary, scale double, error double"
)
HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Low-dimensional vectors are zero-padded before rotation, since longer codes reduce the error.
MIN_CODE_BITS = 256
BLOCK_BYTES = 16 << 20
QUERY_BATCH_SIZE = 128

# The corpus centroid and the random rotation matrix.
QuantizerTransform = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """Materialized index ``rows``, with the centroid and rotation used to encode them."""

    rows: DataFrame
    size: int
    dimension: int
    bits: int
    frame: Broadcast[QuantizerTransform]


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Build an index by quantizing every valid ``embedding``.

    Skips rows with a null ``vec_id`` and vectors that are null, all zero, contain a null or
    non-finite component, or do not have the most common dimension. If several vectors share an id,
    the lexicographically smallest is kept.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, size = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _deduplicate_vectors(valid_vectors, dimension)

    means = (
        valid_vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col"))
        .collect()
    )
    # Round to float32 so that summation order does not affect the codes.
    centroid = np.array([mean for _, mean in sorted(means)], np.float32).astype(
        np.float64
    )
    bits = max(MIN_CODE_BITS, 64 * ceil(dimension / 64))
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimension))
    ).Q.T

    ship_library(spark)
    transform_bc = spark.sparkContext.broadcast((centroid, rotation))
    index_rows = scratch_table(
        valid_vectors.mapInArrow(partial(_encode_batches, transform_bc), INDEX_SCHEMA)
    )
    return VectorIndex(index_rows, size, dimension, bits, transform_bc)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    standard_errors: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by inner product.

    The output columns are ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.
    Queries are validated like indexed vectors and never match their own id. Ties go to the smaller
    id. A neighbour is missed only if its score is underestimated by more than ``standard_errors``
    standard errors. Each pair of query block and index block is searched independently, so neither
    side is broadcast and both can be arbitrarily large.
    """
    block_rows = block_rows or BLOCK_BYTES // (8 * index.dimension + 4 * index.bits)
    valid_queries = scratch_table(
        _deduplicate_vectors(_filter_valid_vectors(queries), index.dimension)
    )
    query_blocks, index_blocks = (
        max(1, ceil(n / block_rows)) for n in (valid_queries.count(), index.size)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, tile_row: Column, tile_column: Column):
        return df.select(
            "*", tile_row.alias("row"), tile_column.alias("column")
        ).groupBy("row", "column")

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_tile(
            transform_bc.value, k, standard_errors, query_block, index_block
        )

    transform_bc = index.frame
    hits = (
        group_by_tile(
            valid_queries, hash_to_block(query_blocks), explode_blocks(index_blocks)
        )
        .cogroup(
            group_by_tile(
                index.rows, explode_blocks(query_blocks), hash_to_block(index_blocks)
            )
        )
        .applyInArrow(search_tile, HITS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _deduplicate_vectors(valid_vectors: DataFrame, dimension: int) -> DataFrame:
    same_dimension = valid_vectors.filter(F.size("vector") == dimension)
    return same_dimension.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _encode_batches(
    frame: Broadcast[QuantizerTransform], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroid, rotation = frame.value
    bits = rotation.shape[1]
    for batch in filter(len, batches):
        rotated = (_to_matrix(batch["vector"]) - centroid) @ rotation
        norm = np.linalg.norm(rotated, axis=1)
        # Cosine similarity between each vector and its code, typically about 0.8.
        cosine = np.divide(
            np.abs(rotated).sum(axis=1),
            norm * bits**0.5,
            np.ones_like(norm),
            where=norm > 0,
        )
        codes = from_byte_buffer(
            np.packbits(rotated > 0), np.arange(len(batch) + 1) * (bits // 8)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "code": codes.cast(pa.binary()),
                "scale": norm / (cosine * bits**0.5),
                "error": norm
                * np.sqrt(np.maximum(1 - cosine**2, 0) / (bits - 1))
                / cosine,
            }
        )


def _search_tile(
    frame: QuantizerTransform,
    k: int,
    standard_errors: float,
    query_block: pa.Table,
    index_block: pa.Table,
) -> pa.Table:
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(index_block):
        ids = index_block["vec_id"].to_numpy()
        vectors = _to_matrix(index_block["vector"].combine_chunks())
        queries = _to_matrix(query_block["vector"].combine_chunks())
        bounds_per_query = _estimate_upper_bounds(
            frame, standard_errors, queries, index_block
        )
        for query_id, query, upper_bounds in zip(
            query_block["vec_id"].to_numpy(), queries, bounds_per_query
        ):
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > k:
                top_k_by_bound = candidates[
                    np.argpartition(upper_bounds[candidates], -k)[-k:]
                ]
                prune_threshold = min(
                    (vectors[top_k_by_bound] @ query).min(),
                    upper_bounds[top_k_by_bound].min(),
                )
                candidates = candidates[~(upper_bounds[candidates] < prune_threshold)]
            # Unlike matmul, this gives identical vectors identical scores regardless of row position.
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            hits.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _estimate_upper_bounds(
    frame: QuantizerTransform,
    standard_errors: float,
    queries: np.ndarray,
    index_block: pa.Table,
) -> Iterator[np.ndarray]:
    """Yield upper bounds on each query's inner products, estimated from the quantized codes."""
    centroid, rotation = frame
    packed_codes, _ = to_byte_buffer(index_block["code"].combine_chunks())
    signs = (
        np.unpackbits(packed_codes).reshape(len(index_block), -1).astype(np.float32) * 2
        - 1
    )
    scale = index_block["scale"].to_numpy()
    error_margin = standard_errors * index_block["error"].to_numpy()
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = queries[start : start + QUERY_BATCH_SIZE]
        norms = np.linalg.norm(query_batch, axis=1, keepdims=True)
        estimates = (
            (query_batch / norms @ rotation).astype(np.float32) @ signs.T * scale
        )
        yield from (estimates + error_margin) * norms + (query_batch @ centroid)[
            :, None
        ]
