"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from carelake.llm.mixing import explode_copies, plan_mix, systematic_resample
from carelake.llm.queries import MIX_CONFIG
from tests.comparison import collect_rows, collect_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    doc,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("built_in_functions_only")


@pytest.fixture(scope="module")
def four_sources(spark):
    sizes = {"B": 10, "a": 100, "é": 50, None: 240}
    return table(
        spark,
        [
            doc(n, "w " * size, source=name)
            for n, (name, size) in enumerate(sizes.items())
        ],
    )


def test_redistributes_excess_budget_from_capped_sources(four_sources):
    # Of the 600-word budget, B is capped at 20 and é at 100. The remaining 480 are split 1:3.
    targets = dict(
        collect_tuples(plan_mix(four_sources, **MIX_CONFIG), "source", "target")
    )
    assert targets == pytest.approx({"B": 20, "a": 120, "é": 100, None: 360})


def test_named_weights_with_budget_exceeding_epoch_caps(four_sources):
    mix_df = plan_mix(four_sources, {"a": 1, "B": 5}, budget=1, max_epochs=3)
    assert dict(collect_tuples(mix_df, "source", "target")) == {
        "B": 30,
        "a": 300,
        "é": 0,
        None: 0,
    }
    assert (
        collect_tuples(explode_copies(mix_df), "source") == [("B",)] * 3 + [("a",)] * 3
    )


def test_sampled_sizes_are_within_one_document_of_target_for_any_partitioning(
    spark, settings
):
    rows = [
        doc(n, "w " * (n * 37 % 90), source=f"s{max(0, n % 12 - 3)}")
        for n in range(3000)
    ]
    docs_df = table(
        spark, [*rows, *make_edge_case_documents(), doc(9100, "", source="wordless")]
    )
    mix_df = plan_mix(with_conflicting_columns(docs_df), **MIX_CONFIG)
    actual = collect_rows(mix_df)
    rows_by_source = defaultdict(list)
    assert_columns_preserved(mix_df, actual, "size", "source_size", "target", "copies")
    assert len(actual) == docs_df.count()
    for row in actual:
        assert row["size"] == len(split_words(row["text"]))
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)

    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        1.5 * sum(r["size"] for r in actual)
    )
    for (_, size, target), source_rows in rows_by_source.items():
        rate = target / size if size else 0
        assert size == sum(row["size"] for row in source_rows) and rate <= 2
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)

    settings(
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned_mix_df = plan_mix(docs_df.repartition(5), **MIX_CONFIG)
    assert collect_tuples(repartitioned_mix_df, "doc_id", "copies") == collect_tuples(
        mix_df, "doc_id", "copies"
    )


def test_cumulative_sampling_error_is_bounded_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(2000).select(
        "id", lit("all").alias("group"), (col("id") % 17 / 8).alias("expected")
    )
    samples = [
        collect_rows(systematic_resample(df, "group", ["id"], seed))
        for seed in (0, 1, 2)
    ]
    assert len({tuple(row["copies"] for row in sample) for sample in samples}) > 1
    for sample in samples:
        errors = list(accumulate(row["copies"] - row["expected"] for row in sample))
        assert max(errors) - min(errors) < 1


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(table(spark, []), **MIX_CONFIG).isEmpty()
