"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return only ``DOCUMENT_COLUMNS``. See each operator for how it handles nulls, very
long texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from carelake.llm.boilerplate import remove_boilerplate
from carelake.llm.corpus import WORD_PATTERN, read_table
from carelake.llm.language import identify_language, train_dictionaries
from carelake.llm.mixing import explode_copies, plan_mix
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.queries import MIX_CONFIG, build_sequence_layout
from carelake.session import apply_defaults, scratch_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified.

    The language dictionaries are trained on the labelled rows. If there are none, all documents
    are dropped.
    """
    docs = _select_document_columns(spark, docs)
    return (
        identify_language(docs, train_dictionaries(docs))
        .filter("accepted")
        .select(docs.columns)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate, update ``n_chars`` and drop boilerplate-only documents."""
    cleaned_df = remove_boilerplate(_select_document_columns(spark, docs))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(_select_document_columns(spark, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Repeated documents keep their original id."""
    return explode_copies(
        plan_mix(_select_document_columns(spark, docs), **MIX_CONFIG)
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including repeated rows, a position in a training sequence."""
    return build_sequence_layout(_select_document_columns(spark, docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_defaults(spark)
    return docs.select(*DOCUMENT_COLUMNS)
