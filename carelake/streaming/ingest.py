"""Incrementally ingest encounter files into a visits table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.times import format_year_month
from carelake.operators.joins import drop_matching, keep_matching
from carelake.operators.literals import empty_df
from carelake.plans.model.study import Study
from carelake.session import run_concurrently
from carelake.sources.extracts import EXTRACTS
from carelake.sources.files import AtomicFileStore
from carelake.sources.landing import prevent_filter_pushdown
from carelake.streaming.arrivals import start_foreach_batch
from carelake.window import STUDY_WINDOW, StudyWindow

KEY_COLUMN = "encounter_source_id"
PARTITION_COLUMN = "start_month"

# Incoming rows have no surrogate keys, so their foreign keys hold source ids and are named to match.
FOREIGN_KEY_RENAMES = {
    "patient_id": "patient_source_id",
    "org_id": "org_source_id",
    "provider_id": "provider_source_id",
    "payer_id": "payer_source_id",
}


class EncounterIngest:
    """Ingests a stream of raw encounters into visits and quarantine tables under ``folder``.

    Rows are validated against the staged ``patients`` using the relational model's rules. Each
    batch inserts only ids that are not already stored, which handles duplicates, late rows and
    replayed batches without any streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame,
        window: StudyWindow = STUDY_WINDOW,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.patients = patients
        self.window = window
        self._schema = self._screen(
            empty_df(spark, EXTRACTS["encounters"].raw_schema)
        ).schema

    def start(
        self, raw_encounters: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingestion; see ``start_foreach_batch``."""
        return start_foreach_batch(
            raw_encounters,
            lambda batch_df, _: self.merge(batch_df),
            self.folder,
            interval,
        )

    def merge(self, raw_encounters: DataFrame) -> None:
        """Validate a batch of raw encounters and insert its new rows into visits or quarantine."""
        validated_df = self._screen(raw_encounters).persist()
        try:
            # Safe to collect: at most one row per month of the study window.
            months = [
                month
                for (month,) in validated_df.select(PARTITION_COLUMN)
                .distinct()
                .collect()
            ]
            is_valid = isnull("broken_rule")
            insert = partial(self._insert_new, months=months)
            outputs = {
                "visits": validated_df.filter(is_valid),
                "quarantine": validated_df.filter(~is_valid),
            }
            run_concurrently(
                self.spark,
                {name: partial(insert, name, outputs[name]) for name in outputs},
            )
        finally:
            validated_df.unpersist()

    def visits(self) -> DataFrame:
        """Return the valid encounters ingested so far."""
        return self._read("visits").drop("broken_rule")

    def quarantine(self) -> DataFrame:
        """Return the encounters rejected so far, each with its ``broken_rule``."""
        return self._read("quarantine")

    def _screen(self, raw_encounters: DataFrame) -> DataFrame:
        staged_df = prevent_filter_pushdown(
            EXTRACTS["encounters"].stage(raw_encounters), "start_time"
        )
        study = Study({"encounters": staged_df, "patients": self.patients}, self.window)
        validated_df = (
            study.screened("encounters")
            .drop("encounter_id")
            .withColumnsRenamed(FOREIGN_KEY_RENAMES)
        )
        return validated_df.withColumn(
            PARTITION_COLUMN, format_year_month(col("start_time"))
        )

    def _insert_new(
        self, table_name: str, batch_df: DataFrame, months: list[str]
    ) -> None:
        # Duplicates share a start time, so prune to the batch's month partitions. Semi-joining the
        # existing keys to the batch first lets a small batch be broadcast without shuffling the table.
        existing_keys = (
            self._read(table_name)
            .filter(col(PARTITION_COLUMN).isin(months))
            .select(KEY_COLUMN)
        )
        new_df = drop_matching(
            batch_df, keep_matching(existing_keys, batch_df, KEY_COLUMN), KEY_COLUMN
        )
        writer = (
            new_df.hint("rebalance", PARTITION_COLUMN)
            .write.mode("append")
            .partitionBy(PARTITION_COLUMN)
        )
        writer.parquet(f"{self.folder}/{table_name}")

    def _read(self, table_name: str) -> DataFrame:
        path = f"{self.folder}/{table_name}"
        if not AtomicFileStore(self.spark, path).exists():
            return empty_df(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(path)
