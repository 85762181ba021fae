"""Maintain token totals incrementally as the corpus changes, without a full recount.

Every change is a signed delta: an insert adds a document's count, a delete subtracts it, and an
update does both. Deltas are commutative, so a batch only processes its own rows and the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from carelake.functions.numbers import total
from carelake.llm.corpus import text_or_empty
from carelake.llm.tokenizing import Vocabulary
from carelake.operators.literals import empty_df
from carelake.sources.layers import Layer, Release

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` for each full text (0 if null) and the ``tokenizer`` version."""
    return docs.withColumns(
        {
            "tokenizer": lit(vocabulary.version),
            "n_tokens": vocabulary.count(text_or_empty()),
        }
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for new documents. Rows are not deduplicated, and a null count adds 0 tokens."""
    return _to_signed_deltas(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from their last recorded counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose count, source, language or tokenizer has changed."""
    return deletes(before).unionByName(build_insert_deltas(after))


class TokenLedger:
    """Document and token totals by source, language and tokenizer version, stored in a layer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._layer = Layer(spark, folder)

    def totals(self) -> DataFrame:
        """Return the totals as of the last commit, omitting groups with no remaining documents."""
        return self._totals_of(self._layer.latest())

    def commit(self, deltas: DataFrame, batch_id: int, writer: str = "default") -> bool:
        """Apply a batch exactly once and return whether this call applied it.

        Suitable for ``foreachBatch``. Each ``writer`` must use increasing batch ids; a batch at or
        below its last committed id is skipped without being read. The totals and the batch id are
        published atomically, so a failed commit is safe to retry. If two commits run concurrently,
        one fails. A batch that deletes documents or tokens that were never counted also fails.
        """
        draft = self._layer.draft()
        last_batch_ids = draft.base.properties["batches"] if draft.base else {}
        if writer in last_batch_ids and batch_id <= last_batch_ids[writer]:
            return False

        n_documents, n_tokens = map(col, MEASURE_COLUMNS)
        draft.write(
            "totals",
            self._totals_of(draft.base)
            .unionByName(deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS))
            .groupBy(*GROUP_COLUMNS)
            .agg(*(total(name).alias(name) for name in MEASURE_COLUMNS))
            .filter((n_documents != 0) | (n_tokens != 0)),
        )
        if (
            invalid_row := draft["totals"]
            .filter((n_documents <= 0) | (n_tokens < 0))
            .first()
        ):
            raise ValueError(
                f"Batch {batch_id} deletes what was never counted and leaves {invalid_row}."
            )
        draft.publish(batches=last_batch_ids | {writer: batch_id})
        return True

    def _totals_of(self, release: Release | None) -> DataFrame:
        if release is None:
            return empty_df(self._layer.spark, StructType.fromDDL(TOTALS_SCHEMA))
        return release["totals"]


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        lit(sign).cast("bigint").alias("n_documents"),
        (sign * col("n_tokens").cast("bigint")).alias("n_tokens"),
    )
