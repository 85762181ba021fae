"""Queries that run each corpus operator with production settings on a full table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from carelake.functions.records import alias_columns
from carelake.llm.boilerplate import remove_boilerplate
from carelake.llm.corpus import read_table
from carelake.llm.language import identify_language, train_dictionaries
from carelake.llm.mixing import plan_mix
from carelake.llm.near_duplicates import mark_near_duplicates
from carelake.llm.neighbours import build_index, search
from carelake.llm.packing import chunk_documents, pack_chunks
from carelake.llm.quality import COUNT_COLUMNS, score_quality
from carelake.llm.secret_scan import DEFAULT_SECRET_RULES, RANDOM_KIND, scan_secrets
from carelake.llm.tokenizing import Vocabulary
from carelake.llm.warc import extract_pages, read_archives, write_archives
from carelake.session import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0

# Weights are assigned to sources round-robin. The budget is 1.5 times the corpus size, with at most
# two epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2.0}


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its rule matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    rule_kinds = [rule.kind for rule in DEFAULT_SECRET_RULES]
    return scan_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*rule_kinds)), 256),
            spans=format_spans(col("secrets")),
            n_random=size(filter_by_kind(RANDOM_KIND)).cast("bigint"),
        ),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20)


def cross_site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return build_sequence_layout(read_table(spark, folder, "documents"))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.load(docs.sparkSession, VOCABULARY_FILE)
    chunks = chunk_documents(docs, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read their metadata back."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return extract_pages(read_archives(spark, archive_path)).drop("payload")


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is typical of its language and source."""
    scored = score_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"), **MIX_CONFIG)
    sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions = identify_language(
        docs, train_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    marked = mark_near_duplicates(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")
