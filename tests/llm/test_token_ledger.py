"""Test the token ledger's incremental totals against a full recount after every change."""

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from carelake.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deletes,
    build_insert_deltas,
    build_update_deltas,
)
from carelake.llm.tokenizing import Vocabulary
from tests.comparison import collect_tuples
from tests.llm.corpus import (
    doc,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import compute_reference_token_ids

OLD = "byte_bpe_50k.json"
NEW = "word_bpe_49k.json"


def test_totals_match_full_recount_after_every_batch(spark, tmp_path):
    vocabularies = {name: Vocabulary.load(spark, name) for name in (OLD, NEW)}
    ledger = TokenLedger(spark, str(tmp_path))

    def build_counts(rows: list[dict], name: str = OLD):
        return count_tokens(
            with_conflicting_columns(table(spark, rows)), vocabularies[name]
        )

    def assert_totals(**corpora: list[dict]) -> None:
        doc_counts, token_counts = Counter(), Counter()
        for name, rows in zip((OLD, NEW), corpora.values()):
            for row in rows:
                group = row["source"], row["lang"], vocabularies[name].version
                doc_counts[group] += 1
                token_counts[group] += len(
                    compute_reference_token_ids(row["text"], name)
                )
        assert set(collect_tuples(ledger.totals())) == {
            (*g, doc_counts[g], token_counts[g]) for g in doc_counts
        }

    edge_cases = make_edge_case_documents()
    original, deleted = (
        [doc(n, generate_text(n), source=name) for n in range(5)]
        for name in ("a", "gone")
    )
    updated = [doc(n, generate_text(n, 7), "south", "b") for n in range(5)]
    assert_totals()
    assert ledger.commit(
        build_insert_deltas(build_counts([*edge_cases, *original, *deleted])), 0
    )
    assert_totals(old=[*edge_cases, *original, *deleted])
    assert ledger.commit(
        deletes(build_counts(deleted)).union(
            build_update_deltas(build_counts(original), build_counts(updated, NEW))
        ),
        1,
    )
    assert ledger.commit(build_insert_deltas(build_counts([])), 2)
    assert_totals(old=edge_cases, new=updated)


def test_batches_commit_exactly_once_despite_failures_and_retries(spark, tmp_path):
    counts_df = spark.sql(
        "SELECT 'a' AS source, 'x' AS lang, 'v1' AS tokenizer, 10 AS n_tokens"
    )
    failing_df = counts_df.withColumn("n_tokens", raise_error("lost"))
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(build_insert_deltas(counts_df), 1)
    with pytest.raises(Exception, match="lost"):
        ledger.commit(build_insert_deltas(failing_df), 2)
    with pytest.raises(ValueError, match="never counted"):
        ledger.commit(deletes(counts_df.union(counts_df)), 2)
    assert collect_tuples(ledger.totals()) == [("a", "x", "v1", 1, 10)]

    restarted = TokenLedger(spark, str(tmp_path))
    assert [
        restarted.commit(build_insert_deltas(counts_df), batch_id)
        for batch_id in (2, 2, 1)
    ] == [True, False, False]
    assert restarted.commit(build_insert_deltas(counts_df), 1, writer="backfill")
    assert collect_tuples(restarted.totals()) == [("a", "x", "v1", 3, 30)]
