"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from carelake.functions.records import alias_columns
from carelake.llm.bin_patterns import BinPattern, plan_bins
from carelake.llm.corpus import (
    ROW_KEY,
    unique_column_name,
    text_or_empty,
    with_annotation_columns,
)
from carelake.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from carelake.llm.workers import from_byte_buffer, lengths_to_offsets, split_batches
from carelake.operators.literals import nested_literal, single_row_df
from carelake.operators.numbering import number_rows, with_unique_key
from carelake.session import scratch_table

CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_FIELDS = (
    "size",
    "items",
    "first_offset",
    "first_sequence",
    "first_rank",
    "last_rank",
)


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in
    the document, its ``length`` and its ``ids`` as little-endian 32-bit integers. Only a document's
    first chunk can be shorter than ``capacity``. Null or empty text yields just ``end_id``.
    Duplicate input rows each produce their own chunks.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_chunk_batches, vocabulary, capacity, end_id), CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and a contiguous ``offset`` by its ``length``.

    Bin packing runs over the whole corpus, so no space is wasted at partition boundaries. Spark
    computes a histogram of chunk lengths (at most ``capacity`` rows), ``bin_patterns`` turns the
    histogram into slots, and each chunk is matched to a slot by its global rank. Chunks of equal
    length are interchangeable and are assigned to slots in input order.
    """
    row_id = unique_column_name(chunks, "row")
    keyed_chunks = scratch_table(with_unique_key(chunks, row_id))
    chunk_sizes = keyed_chunks.select(
        *alias_columns(**{ROW_KEY: row_id, "size": "length"})
    )

    valid_size = when(col("size").between(1, capacity), col("size"))
    histogram = dict(chunk_sizes.groupBy(valid_size).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    slots = _build_slots(chunks.sparkSession, plan_bins(histogram, capacity))

    rank, items = col("rank"), col("items")
    index_in_slot = rank - col("first_rank")
    assignments = (
        number_rows(chunk_sizes, ["size", ROW_KEY], "rank")
        .join(broadcast(slots), "size")
        .filter(rank.between(col("first_rank"), col("last_rank")))
        .select(
            ROW_KEY,
            (col("first_sequence") + call_function("div", index_in_slot, items)).alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_slot % items * col("size")).alias("offset"),
        )
    )
    return with_annotation_columns(keyed_chunks, col(row_id), assignments).drop(row_id)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequence_tokens = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            *alias_columns(
                ids=sequence_tokens, doc_ids="pieces.doc_id", lengths="pieces.length"
            ),
        )
    )


def _chunk_batches(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, offsets = vocabulary.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1

        n_chunks = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_index = (
            np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
        )
        end = (
            doc_lengths[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
        )
        length = np.minimum(end, capacity)
        chunk_tokens = from_byte_buffer(
            ids, lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": chunk_tokens.cast(pa.binary()),
            }
        )


def _build_slots(spark: SparkSession, patterns: Sequence[BinPattern]) -> DataFrame:
    """Return one row per pattern run, with the range of chunk ranks (by size) assigned to it.

    Each pattern exhausts or splits off one size, so the pattern count is bounded by the capacity.
    """
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for size, items in pattern.runs:
            runs.append((size, items, offset, sequence_id, items * pattern.bins))
            offset += size * items
        sequence_id += pattern.bins

    slots, n_assigned = [], 0
    for *run, n_chunks in sorted(runs):
        slots.append([*run, n_assigned + 1, n_assigned + n_chunks])
        n_assigned += n_chunks
    slots_df = single_row_df(
        spark, slot=explode(nested_literal(slots, "array<array<bigint>>"))
    )
    return slots_df.select(
        *(col("slot")[i].alias(name) for i, name in enumerate(SLOT_FIELDS))
    )
