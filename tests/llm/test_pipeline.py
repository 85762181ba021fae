"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from carelake.session import scratch_table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    SCHEMA,
    SYLLABLES,
    doc,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous, compute_reference_token_ids


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark):
    footer = "kari tomu senlo vinak"
    languages = list(SYLLABLES)
    clean_texts = {n: generate_text(n, 200, languages[n % 3]) for n in range(60)}
    clean_texts = {n: text.replace("\n", " ") for n, text in clean_texts.items()}
    rows = [
        doc(n, f"{text}\n{footer}", languages[n % 3], f"s{n % 12}")
        for n, text in clean_texts.items()
    ]
    rows += [
        doc(100, "1234 !?"),
        doc(101, footer),
        doc(102, clean_texts[0]),
        doc(103, f"{clean_texts[3]} kari"),
    ]

    docs_df = table(spark, [*rows, *make_edge_case_documents()])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == SCHEMA.names
        docs_df = scratch_table(
            stage(spark, with_conflicting_columns(docs_df), "unused")
        )
        results[name] = collect_rows(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert id_counts["language_id"].keys() & {100, 101, 102, 103, 9001, 9002} == {
        101,
        102,
        103,
    }
    assert id_counts["language_id"] - id_counts["line_dedup"] == {101: 1}
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {
        102: 1,
        103: 1,
        9006: 2,
    }
    deduplicated = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in results["near_dedup"]
    }
    assert all(deduplicated[n] == (text, len(text)) for n, text in clean_texts.items())
    assert (
        id_counts["source_mix"].keys() <= deduplicated.keys()
        and 2 in id_counts["source_mix"].values()
    )

    assert_contiguous(results["packing"], 2048)
    total_tokens = sum(
        len(compute_reference_token_ids(row["text"])) + 1
        for row in results["source_mix"]
    )
    assert sum(chunk["length"] for chunk in results["packing"]) == total_tokens


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
