"""Shared helpers for corpus operators: word pattern, row keys and annotation joins."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from carelake.functions.records import record
from carelake.operators.joins import lookup
from carelake.session import apply_defaults, scratch_table

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key column that links annotations to their documents; see ``row_key``.
ROW_KEY = "row_key"

# At this limit the broadcast hash table is roughly 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key(*content_cols: str, identifier: str = "doc_id") -> Column:
    """Build a non-null join key from a row's ID and a hash of its ``content_cols``.

    Annotations are computed on narrow rows and joined back on this key. Unlike the ID alone, it
    matches rows with a null ID and distinguishes different rows that share an ID.
    """
    hash_inputs = (
        expr
        for name in content_cols
        for expr in (isnull(name), col(name).cast("string"))
    )
    return record(id=col(identifier).cast("bigint"), content=xxhash64(*hash_inputs))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def join_annotations(
    docs_df: DataFrame, key: Column, annotations_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join annotations to ``docs_df`` as a struct; return the result and that column's name.

    ``annotations_df`` must be unique on ``ROW_KEY``. Unmatched documents get a null struct.
    """
    key_col = unique_column_name(docs_df, "key")
    annotations_col = unique_column_name(docs_df, "found")
    nested_df = annotations_df.select(
        col(ROW_KEY).alias(key_col),
        struct(*annotations_df.drop(ROW_KEY).columns).alias(annotations_col),
    )
    return (
        lookup(docs_df.withColumn(key_col, key), nested_df, key_col).drop(key_col),
        annotations_col,
    )


def with_annotation_columns(
    docs_df: DataFrame, key: Column, annotations_df: DataFrame
) -> DataFrame:
    """Like ``join_annotations``, but add each annotation as a top-level column.

    ``annotations_df`` has a row for every document, so use a sort-merge join, never a broadcast.
    """
    joined_df, annotations_col = join_annotations(
        docs_df, key, annotations_df.hint("merge")
    )
    new_columns = {
        name: col(annotations_col)[name]
        for name in annotations_df.drop(ROW_KEY).columns
    }
    return joined_df.withColumns(new_columns).drop(annotations_col)


def materialize_for_join(keys_df: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows before joining them to full documents.

    The result is broadcast if it has at most ``MAX_BROADCAST_KEYS`` rows, which avoids shuffling
    the document text.
    """
    materialized_df = scratch_table(keys_df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_KEYS
        else materialized_df
    )
