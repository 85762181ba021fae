"""Test text statistics against plain Python and robust estimates against known distributions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm.quality import COUNT_COLUMNS, score_quality
from carelake.llm.robust_covariance import chi_squared_quantile, fit_mcd
from tests.comparison import collect_rows, collect_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    doc,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("built_in_functions_only")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_squared_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-4)


def test_mcd_is_robust_to_20_percent_outliers(spark, monkeypatch):
    monkeypatch.setattr("carelake.llm.robust_covariance.MAX_BROADCAST_VALUES", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 60, 0], [60, 100, -30], [0, -30, 50]])
    means = {"one": [0, 0, 0], "another": [200, -50, 10]}
    rows = []
    for group, mean in means.items():
        points = rng.multivariate_normal(mean, covariance, 4000)
        points[:800] += [70, -70, 0]
        rows += [
            dict(zip("xyz", point), group=group) for point in np.rint(points * 16) / 16
        ]
    schema = pa.schema({"group": pa.string(), **dict.fromkeys("xyz", pa.float64())})

    models = collect_rows(fit_mcd(table(spark, rows, schema), list("xyz")))
    assert len(models) == 2
    for model in models:
        inverse = [
            [model[f"inverse_{min(i, j)}_{max(i, j)}"] for j in range(3)]
            for i in range(3)
        ]
        assert [model[f"mean_{i}"] for i in range(3)] == pytest.approx(
            means[model["group"]], abs=1
        )
        assert np.linalg.inv(inverse) == pytest.approx(covariance, abs=12)


def test_counts_match_reference_and_outliers_are_detected_per_source(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    inliers = [
        *(doc(n, generate_text(n, 60 + 5 * n)) for n in range(80)),
        *(doc(n, generate_tabular_text(n), source="tables") for n in range(100, 160)),
        *(doc(n, generate_text(n), source=f"rare {n}") for n in range(200, 400)),
    ]
    # Deliberately corrupted texts. Duplicates of one outnumber the other documents in its source.
    outliers = [
        doc(500, generate_tabular_text(500)),
        doc(501, generate_text(501).upper(), source="rare"),
        doc(502, " ".join(str(n * 7919) for n in range(100))),
        *(doc(n, generate_text(0).replace(" ", "$$$ ")) for n in range(600, 800)),
    ]
    base_rule_failures = [
        doc(900, "a b c " * 30),
        doc(901, generate_text(0, 49)),
        doc(902, "a a a a b\n\nx\r\nx\nx\n\n"),
    ]
    rows = [*inliers, *outliers, *base_rule_failures, *make_edge_case_documents()]

    scored_df = score_quality(with_conflicting_columns(table(spark, rows)))
    actual = collect_rows(scored_df)
    assert len(actual) == len(rows)
    assert_columns_preserved(
        scored_df, actual, *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )
    for row in actual:
        counts = compute_reference_counts(row["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    kept_ids = {row["doc_id"] for row in actual if row["kept"]}
    assert kept_ids >= {row["doc_id"] for row in inliers}
    assert kept_ids.isdisjoint(row["doc_id"] for row in outliers)


@pytest.mark.parametrize("size", [0, 2])
def test_small_corpus_falls_back_to_base_rules(spark, size):
    scored_df = score_quality(
        table(spark, [doc(n, generate_text(n)) for n in range(size)])
    )
    assert collect_tuples(scored_df, "distance", "kept") == [(None, True)] * size
