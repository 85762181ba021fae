"""Test tokenization against the reference tokenizer and packing against naive algorithms."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm import queries
from carelake.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    fix_dominant_bins,
    plan_bins,
)
from carelake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from carelake.llm.tokenizing import Vocabulary
from tests.comparison import collect_rows
from tests.llm.corpus import (
    doc,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

CAPACITY = 30
ITEM_SIZES_STRATEGY = st.lists(
    st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10
)
TEXT_FRAGMENTS = (
    *" \n\t 　\x1c\x85,.!'aZé中1😀@[`{",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
)
HYPOTHESIS_SETTINGS = settings(max_examples=500, deadline=None, database=None)


@cache
def plain_tokenizer(file_name: str = queries.VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def compute_reference_token_ids(
    text: str | None, file_name: str = queries.VOCABULARY_FILE
) -> list[int]:
    return plain_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


@cache
def fewest_bins(items: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not items:
        return len(rooms)
    return min(
        fewest_bins(
            items[1:],
            tuple(sorted((*rooms[:i], free_space - items[0], *rooms[i + 1 :]))),
        )
        for i, free_space in enumerate((*rooms, CAPACITY))
        if free_space >= items[0]
    )


def expand_bin_patterns(patterns: list[BinPattern]) -> list[list[int]]:
    return [
        [size for size, num_items in runs for _ in range(num_items)]
        for runs, num_bins in patterns
        for _ in range(num_bins)
    ]


def assert_contiguous(chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.fixture(scope="module")
def vocabularies(spark):
    return cache(
        lambda file_name=queries.VOCABULARY_FILE: Vocabulary.load(spark, file_name)
    )


@pytest.mark.parametrize("file_name", [queries.VOCABULARY_FILE, "word_bpe_49k.json"])
@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
@example(["ends in blank lines\n\n", "a", "", "é é.\n\n\nÉ\n\n<|endoftext|>"])
def test_token_ids_match_reference_tokenizer(vocabularies, file_name, texts):
    ids, offsets = vocabularies(file_name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [compute_reference_token_ids(text, file_name) for text in texts]


@HYPOTHESIS_SETTINGS
@given(ITEM_SIZES_STRATEGY)
def test_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = fix_dominant_bins(Counter(items), CAPACITY)
    assert len(expand_bin_patterns(fixed_bins)) + fewest_bins(
        tuple(Counter(remaining).elements())
    ) == fewest_bins(tuple(items))
    bins = expand_bin_patterns(plan_bins(Counter(items), CAPACITY))
    assert sorted(sum(bins, [])) == sorted(items) and all(
        sum(bin_items) <= CAPACITY for bin_items in bins
    )


@HYPOTHESIS_SETTINGS
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 12)))
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    loads: list[int] = []
    for size in sorted(Counter(histogram).elements(), reverse=True):
        if candidates := [load for load in loads if load + size <= CAPACITY]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(histogram, CAPACITY)))
    ) == sorted(loads)


def test_reduction_fixes_bins_of_up_to_three_items():
    fixed_bins, remaining = fix_dominant_bins(Counter([99, 70, 30, 45, 27, 26]), 100)
    assert (expand_bin_patterns(fixed_bins), remaining) == (
        [[99], [70, 30], [45, 27, 26]],
        {},
    )


def test_bin_plan_stays_compact_for_trillions_of_chunks():
    histogram = {size: 10**13 // (size + 50) for size in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    total_tokens = sum(size * num_items for size, num_items in histogram.items())
    assert sum(len(pattern.runs) for pattern in patterns) < 20_000
    assert sum(pattern.bins for pattern in patterns) * 2048 < 1.001 * total_tokens


def test_documents_round_trip_through_packed_sequences(spark, vocabularies):
    boundary_docs = [doc(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    rows = [
        *(doc(n, generate_text(n, n)) for n in range(60)),
        *boundary_docs,
        *make_edge_case_documents(),
    ]
    chunks_df = chunk_documents(
        with_conflicting_columns(table(spark, rows)), vocabularies(), 64, end_id=7
    )
    packed_df = pack_chunks(chunks_df, 64)
    packed_chunks = collect_rows(packed_df)
    assert_contiguous(packed_chunks, 64)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for row in rows:
        ids = [*compute_reference_token_ids(row["text"]), 7]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[row["doc_id"], chunk_index, start, *ids[start:end]] += 1
    assert expected == Counter(
        (
            chunk["doc_id"],
            chunk["piece"],
            chunk["start"],
            *sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]],
        )
        for chunk in packed_chunks
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark, vocabularies):
    assert pack_chunks(
        chunk_documents(table(spark, []), vocabularies(), 8, 0), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(spark.range(10).toDF("length"), 8)


def test_packed_sequences_query_needs_minimal_padding(spark, data_dir):
    folder = data_dir / "sf0.01"
    chunks = collect_rows(queries.packed_sequences(spark, str(folder)))
    ids_by_doc = {
        row["doc_id"]: np.array([*compute_reference_token_ids(row["text"]), 0], "<u4")
        for row in read_parquet_rows(folder, "documents")
    }
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert assert_contiguous(chunks, 2048) <= 1.01 * total_tokens / 2048
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
