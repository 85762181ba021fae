"""Test near-duplicate detection against an all-pairs comparison of full shingle sets."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from carelake.llm import definitions, near_duplicates, queries
from carelake.llm.components import connected_components
from carelake.llm.corpus import ROW_KEY
from carelake.llm.minhash import MinHash
from carelake.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from tests.comparison import collect_rows, collect_tuples
from tests.llm.corpus import (
    assert_matches,
    assert_columns_preserved,
    doc,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_adversarial_corpus() -> list[dict]:
    """Build documents that are hard to deduplicate.

    Includes transitive chains, clusters near the similarity threshold, a shared passage and
    pairs exactly at the threshold.
    """
    rng = random.Random(3)
    texts = [make_word_sequence("chain", 11 * n, 11 * n + 100) for n in range(30)]
    for _ in range(80):
        words = make_word_sequence("cloud", 0, 150).split()
        for i in rng.sample(range(150), rng.randint(2, 5)):
            words[i] = f"typo{rng.random()}"
        texts.append(" ".join(words))
    texts += [
        f"{make_word_sequence('passage', 0, 100)} {make_word_sequence(f'own{n}x', 0, 12 + n)}"
        for n in range(60)
    ]
    texts += [
        make_word_sequence(f"edge{n}x", 0, num_words)
        for n in range(20)
        for num_words in (34, 44 + n % 2)
    ]
    texts += [
        make_word_sequence("tiny", 0, 7),
        make_word_sequence("tiny", 0, 8),
        "A b\tC",
        " a  B\nc",
        "a c b",
        "É",
        "é",
    ]
    texts += ["one text copied many times over"] * 100
    return list(map(doc, rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(("centres", "crowded_above"), [(0, 0), (0, 1000), (2, 16)])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, centres, crowded_above):
    monkeypatch.setattr(near_duplicates, "CROWDED_ABOVE", crowded_above)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    monkeypatch.setattr("carelake.llm.corpus.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_duplicates, "CENTRES_PER_SET", centres)
    rows = [*make_adversarial_corpus(), *make_edge_case_documents()]
    shingle_sets = [
        (row["doc_id"], shingles(row["text"]))
        for row in rows
        if row["doc_id"] is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a & b and 4 * len(a & b) >= 3 * len(a | b)
    ]
    expected = compute_reference_components(dict(shingle_sets), edges)

    marked_df = mark_near_duplicates(with_conflicting_columns(table(spark, rows)))
    actual = collect_rows(marked_df)
    assert len(actual) == len(rows)
    assert_columns_preserved(marked_df, actual, "n_shingles", "component_id", "kept")
    for row in actual:
        assert row["n_shingles"] == len(shingles(row["text"]))
        assert row["component_id"] == expected.get(row["doc_id"])
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        *[doc(2, "same")] * 3,
        doc(5, "SAME"),
        doc(3, None),
        doc(4, None),
        doc(None, "same"),
    ]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    assert_columns_preserved(deduplicated_df, collect_rows(deduplicated_df))
    assert collect_tuples(deduplicated_df, "doc_id") == [(2,), (3,), (4,), (None,)]
    assert mark_near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(spark, bits):
    minhash = MinHash(bits=bits)

    def compute_signatures(start: int):
        texts = [
            (n, make_word_sequence(f"w{n}x", start, start + 154)) for n in range(200)
        ]
        return minhash.sign(
            spark.createDataFrame(texts, f"{ROW_KEY} bigint, text string").coalesce(1)
        )

    # The sets have 150 shingles each and share 100, so their Jaccard similarity is 0.5.
    pairs_df = (
        compute_signatures(0)
        .alias("a")
        .join(compute_signatures(50).alias("b"), ROW_KEY)
    )
    estimate = minhash.estimate("a.bits", "b.bits")
    mean, stddev = pairs_df.agg(avg(estimate), F.stddev(estimate)).first()
    assert mean == pytest.approx(0.5, abs=0.015)
    assert stddev == pytest.approx(minhash.standard_error(0.5), rel=0.2)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((n, n + 1) for n in range(200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, n) for n in range(2000, 2501)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
    ]
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert collect_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_query_matches_sql_definition(spark, data_dir):
    folder = data_dir / "sf0.01"
    result_df = queries.near_duplicate_groups(spark, str(folder))
    assert_matches(result_df, definitions.NEAR_DUPLICATE_GROUPS_SQL, folder)
