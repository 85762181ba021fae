"""Tests comparing the generic operators with plain Python reference implementations.

The skewed inputs have one hot key that accounts for a third of the rows.
"""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carelake.operators import checks, joins, nesting, ranking, sequences
from carelake.operators.chains import resolve_chains
from carelake.operators.checks import TableColumn
from carelake.operators.copies import deduplicate_and_materialize
from carelake.operators.numbering import number_rows
from tests.comparison import collect_rows, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_skewed_keys(rng: random.Random, count: int) -> list[str]:
    return ["hot" if n % 3 == 0 else f"key{rng.randrange(25)}" for n in range(count)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_rows_are_numbered_in_code_point_order_for_any_partitioning(spark, partitions):
    ids = [f"shared-prefix-{n}" for n in range(500)] + [
        "",
        "Z",
        "a",
        "é",
        "\U0001f600",
        "\uffff",
    ]
    random.Random(partitions).shuffle(ids)
    df = spark.createDataFrame([(id,) for id in ids], "id string").repartition(
        partitions
    )
    assert collect_tuples(number_rows(df, ["id"], "number")) == list(
        enumerate(sorted(ids), 1)
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = number_rows(
        spark.range(5000).selectExpr("md5(string(id)) AS id"), ["id"], "number"
    )
    expected = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == expected


@pytest.mark.parametrize("max_listed", [1, 2])
def test_key_set_splits_table_without_losing_rows(spark, max_listed):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "key int")
    key_set = sequences.KeySet(
        spark.createDataFrame([(1,), (3,)], "key int"), max_listed
    )
    assert collect_tuples(key_set.keep(df)) == [(1,), (1,), (3,)]
    assert collect_tuples(key_set.drop(df)) == [(2,), (None,)]


@pytest.mark.parametrize("max_rows", [3, 50, 1000])
def test_previous_row_is_independent_of_skew_threshold(spark, max_rows):
    rng = random.Random(1)
    data = [
        (key, rng.randrange(5), n)
        for n, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    df = spark.createDataFrame(data, "key string, at int, id int")
    skewed_keys = sequences.find_skewed_keys(df, "key", max_rows)
    result_df = sequences.with_previous_row(
        df, "key", ["at", "id"], ["id"], skewed_keys
    )

    expected = dict.fromkeys(range(300))
    expected |= {b[2]: a[2] for a, b in pairwise(sorted(data)) if a[0] == b[0]}
    assert collect_tuples(result_df.selectExpr("id", "previous.id AS before")) == [
        *expected.items()
    ]


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_running_total_and_median(spark, slice_width):
    rng = random.Random(2)
    keys = [*generate_skewed_keys(rng, 200), None, None, "single"]
    data = [(key, Decimal(rng.randrange(-60, 60)) / 4) for key in keys]
    df = spark.createDataFrame(data, "key string, value decimal(9,2)")
    groups = {key: [value for row_key, value in data if row_key == key] for key in keys}

    totals_df = sequences.running_totals(df, ["key"], "value", slice_width, n=lit(1))
    assert set(collect_tuples(totals_df, "key", "value", "n.so_far", "n.overall")) == {
        (key, value, sum(other <= value for other in groups[key]), len(groups[key]))
        for key, value in data
    }
    medians_df = sequences.exact_median(df, ["key"], "value", slice_width)
    assert dict(medians_df.collect()) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize("page_size", [1, 12, 1000])
def test_pages_respect_page_size_and_merge_into_full_lists(spark, page_size):
    rng = random.Random(3)
    entries = {
        name: [
            (key, rng.choice([None, 1, 2, 3]), rng.choice("ab"))
            for key in generate_skewed_keys(rng, 90)
        ]
        for name in ("left", "right")
    }
    keys = ["hot", "childless", *(f"key{n}" for n in range(20))]
    parents_df = spark.createDataFrame([(key,) for key in keys], "key string")
    schema = "key string, at int, entry string"
    child_dfs = {
        name: spark.createDataFrame(rows, schema) for name, rows in entries.items()
    }
    overcount_df = spark.createDataFrame([("childless",)] * 20, "key string")
    skewed_keys = sequences.find_skewed_keys(
        joins.union_all([*child_dfs.values(), overcount_df]), "key", page_size
    )
    pages_df = nesting.nest_paginated(
        parents_df, child_dfs, "key", skewed_keys, page_size
    )

    for key, rows in groupby(collect_rows(pages_df), lambda page: page["key"]):
        pages = list(rows)
        assert sorted(page["page"] for page in pages) == list(
            range(pages[0]["num_pages"])
        ), key
        assert all(
            len(page["left"]) + len(page["right"]) <= page_size for page in pages
        )

    def get_entries_newest_first(name: str, key: str) -> list[str]:
        key_entries = [
            (ts or 0, entry) for row_key, ts, entry in entries[name] if row_key == key
        ]
        return [entry for _, entry in sorted(key_entries, reverse=True)]

    expected = [
        (key, *(get_entries_newest_first(name, key) for name in child_dfs))
        for key in sorted(keys)
    ]
    assert (
        collect_tuples(nesting.merge_pages(pages_df, lists=["left", "right"]))
        == expected
    )
    assert collect_tuples(nesting.nest(parents_df, child_dfs, "key")) == expected


@pytest.mark.parametrize("seed", range(3))
def test_resolve_chains_matches_sequential_traversal(spark, seed):
    rng = random.Random(seed)
    edges = {n: rng.randrange(70) for n in range(60)}
    edges |= {n: n + 1 for n in range(100, 163 + seed)}
    edges |= dict.fromkeys(range(200, 260), 110) | {
        300: 300,
        301: 302,
        302: 301,
        303: 301,
    }

    def follow_chain(source: int) -> tuple:
        node, hops = source, 0
        while node in edges and hops <= len(edges):
            node, hops = edges[node], hops + 1
        return (
            (source, None, None, True) if node in edges else (source, node, hops, False)
        )

    result_df = resolve_chains(
        spark.createDataFrame([*edges.items()], "source int, target int")
    )
    assert collect_tuples(result_df) == [
        follow_chain(source) for source in sorted(edges)
    ]


@pytest.mark.parametrize("max_repeated", [0, 10])
def test_deduplication_removes_only_exact_duplicates(spark, max_repeated):
    distinct_rows = [("a", 1), ("a", 2), ("b", None), ("c", 3), (None, 4)]
    df = spark.createDataFrame(
        distinct_rows + distinct_rows[::2], "id string, value int"
    )
    assert (
        collect_tuples(deduplicate_and_materialize(df, "id", max_repeated))
        == distinct_rows
    )


def test_prescreen_skips_only_keys_proven_valid(spark):
    rows = [
        (-1, 5, "a", "a", 63, 62),
        (63, 5, "b", "a", None, 63),
        (2**40, 6, "c", "b", -1, 63),
    ]
    schema = (
        "id bigint, twice int, name string, alias string, link bigint, stray bigint"
    )
    tables = dict.fromkeys(("t", "u"), spark.createDataFrame(rows, schema))
    valid_keys = {
        TableColumn("t", "id"): [TableColumn("t", "link")],
        TableColumn("t", "name"): [],
    }
    suspect_keys = {
        TableColumn("t", "twice"): [],
        TableColumn("t", "alias"): [],
        TableColumn("u", "id"): [TableColumn("t", "link"), TableColumn("t", "stray")],
        TableColumn("u", "name"): [TableColumn("t", "alias")],
    }
    assert checks.prescreen_keys(tables, valid_keys | suspect_keys) == suspect_keys


@pytest.mark.parametrize("window_rows", [3, 1000])
def test_join_by_occurrence_matches_duplicate_keys_one_to_one(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(sequences, "MAX_ROWS_PER_WINDOW", window_rows)
    old_keys = [("hot", None)] * 9 + [(None, "hot"), ("gone", "x"), ("kept", "x")]
    new_keys = [("hot", None)] * 7 + [(None, "hot")] * 2 + [("kept", "x"), (None, None)]
    left_df, right_df = (
        spark.createDataFrame(
            [*enumerate(keys)], f"{name} int, key struct<a: string, b: string>"
        )
        for name, keys in (("old", old_keys), ("new", new_keys))
    )
    pairs = sequences.join_by_occurrence(left_df, right_df, "key").collect()
    assert Counter(tuple(pair.key) for pair in pairs) == Counter(old_keys) | Counter(
        new_keys
    )
    for name, keys in (("old", old_keys), ("new", new_keys)):
        actual = [
            (pair[name], tuple(pair.key)) for pair in pairs if pair[name] is not None
        ]
        assert sorted(actual) == [*enumerate(keys)]


def test_finds_duplicate_keys_and_dangling_foreign_keys(spark):
    rng = random.Random(4)
    ids = [rng.choice([None, *range(20)]) for _ in range(25)]
    child_rows = [
        (rng.choice([None, 99, 99, *range(20)]), rng.randrange(20)) for _ in range(100)
    ]
    tables = {
        "parent": spark.createDataFrame([(id,) for id in ids], "id int"),
        "child": spark.createDataFrame(child_rows, "a int, b bigint"),
    }
    keys = {
        TableColumn("parent", "id"): [
            TableColumn("child", "a"),
            TableColumn("child", "b"),
        ]
    }

    expected = [
        ("repeated", "parent", "id", str(id), count)
        for id, count in Counter(ids).items()
        if id is not None and count > 1
    ] + [
        ("dangling", "child", column, str(value), count)
        for column, values in zip("ab", zip(*child_rows))
        for value, count in Counter(values).items()
        if value is not None and value not in ids
    ]
    assert collect_tuples(checks.find_key_violations(tables, keys)) == sorted(expected)


def test_upsert_replaces_all_rows_for_matching_key(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c")], "id int, value string"
    )
    updates_df = spark.createDataFrame([(1, None), (3, "d")], "id int, value string")
    upserted_df = joins.upsert(target_df, updates_df, "id")
    assert collect_tuples(upserted_df) == [(1, None), (2, "c"), (3, "d")]
    assert collect_tuples(
        joins.upsert(upserted_df, updates_df, "id")
    ) == collect_tuples(upserted_df)


def test_ranking_breaks_ties_by_name_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, 2), ("b", 2), ("B", 2), ("c", 3)], "name string, n int"
    )
    ranked_df = ranking.top(df, 3, ranking.largest_first("n", "name"))
    assert collect_tuples(ranked_df, "rank", "name") == [(1, "c"), (2, "B"), (3, "b")]


@pytest.mark.parametrize(
    "join", [joins.lookup, joins.keep_matching, joins.drop_matching]
)
def test_skew_join_optimization_applies_between_two_aggregations(spark, settings, join):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    parents_df = (
        spark.range(20_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    result_df = (
        join(skewed_df, parents_df, "key").groupBy("key").agg(F.max(F.hash("*")))
    )
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
