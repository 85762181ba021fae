"""Test the one-bit quantized vector index against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import queries
from carelake.llm.neighbours import _estimate_upper_bounds, build_index, search
from tests.comparison import collect_tuples
from tests.llm.corpus import read_parquet_rows, table, with_conflicting_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_vector_df(spark, pairs):
    return table(spark, [dict(zip(SCHEMA.names, pair)) for pair in pairs], SCHEMA)


def brute_force_knn(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id in sorted(ids[ids % 20 == 0]):
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def assert_recall(
    actual: list[tuple], expected: list[tuple], min_recall: float
) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in scores
    }
    assert len(hits) >= min_recall * len(scores)
    assert hits == pytest.approx({pair: scores[pair] for pair in hits}, rel=1e-12)


def test_recall_on_uncentred_unnormalized_vectors_across_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(0.5, 1, (1500, 40)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    vectors_df = make_vector_df(spark, enumerate(matrix))
    neighbours_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        k=10,
        block_rows=60,
    )
    assert_recall(
        collect_tuples(neighbours_df),
        brute_force_knn(dict(enumerate(matrix)), 10),
        0.99,
    )


def test_upper_bounds_hold_and_prune_most_candidates(spark):
    matrix = np.random.default_rng(1).normal(size=(4000, 64)).astype(np.float32)
    index = build_index(make_vector_df(spark, enumerate(matrix)))
    index_table = index.rows.orderBy("vec_id").toArrow()
    query_vectors = matrix[:50].astype(np.float64)
    assert len(index_table) == 4000 and len(index_table["code"][0].as_py()) == 32
    upper_bounds = np.array(
        list(_estimate_upper_bounds(index.frame.value, 3, query_vectors, index_table))
    )
    exact_scores = query_vectors @ matrix.T
    assert (upper_bounds >= exact_scores).mean() > 0.995
    assert (upper_bounds >= np.sort(exact_scores)[:, [-20]]).mean() < 0.15


def test_breaks_ties_by_smaller_id_and_excludes_invalid_vectors(spark):
    valid_vectors = {n: [1.0, 2.0, float(n % 2)] for n in range(-20, 61)}
    invalid_vectors = [
        None,
        [],
        [0, 0, -0.0],
        [9, None, 9],
        [9, np.nan, 9],
        [9, np.inf, 9],
        [9, 9],
    ]
    rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        (None, [9, 9, 9]),
        *zip(range(80, 999, 20), invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(make_vector_df(spark, rows))
    neighbours_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        k=5,
        block_rows=30,
    )
    assert collect_tuples(neighbours_df) == brute_force_knn(valid_vectors, 5)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, size):
    vectors = {n: [1.0, 2.0] for n in range(size)}
    vectors_df = make_vector_df(spark, vectors.items())
    assert collect_tuples(
        search(build_index(vectors_df), vectors_df.filter("vec_id = 0"))
    ) == brute_force_knn(vectors, 20)


def test_nearest_neighbours_query_recall(spark, data_dir):
    folder = data_dir / "sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(folder, "embeddings")
    }
    assert_recall(
        collect_tuples(queries.nearest_neighbours(spark, str(folder))),
        brute_force_knn(vectors, 20),
        0.99,
    )
