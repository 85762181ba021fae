"""Publish, update and export the collection of patient documents."""

from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.times import utc_now
from carelake.operators.joins import upsert
from carelake.plans.documents.assembly import build_document_pages, merge_document_pages
from carelake.plans.documents.metrics import (
    compute_collection_metrics,
    build_metrics_document,
)
from carelake.plans.documents.sections import (
    LIST_BUILDERS,
    VISIT_FIELDS,
    required_staging_columns,
)
from carelake.plans.model.schema import StoredModel
from carelake.plans.model.study import open_study
from carelake.session import scratch_table
from carelake.sources.layers import DraftRelease, Layer, Release
from carelake.window import AS_OF, STUDY_WINDOW, StudyWindow

DOCUMENTS_TABLE = "patient_documents"
UPDATES_TABLE = "updated_documents"
METRICS_TABLE = "operational_metrics"

# Updates are stored in a separate table until they exceed this fraction of the base table's pages.
MAX_UPDATE_SHARE = 0.1

# Schema of an exported document. Dates and timestamps are ISO 8601 strings without a time zone.
EXPORT_SCHEMA = """
    _id string,
    metadata struct<patient_id string, built_at string, data_timeframe string, data_version string>,
    demographics struct<
        name struct<first string, last string, prefix string, suffix string>,
        birthdate string, age int, gender string, race string, ethnicity string,
        marital_status string,
        location struct<
            address string, city string, state string, zip string,
            coordinates struct<lat decimal(9,6), lon decimal(9,6)>>>,
    clinical_summary struct<
        total_encounters bigint, total_conditions bigint, total_procedures bigint,
        total_medications bigint, active_conditions array<string>,
        healthcare_metrics struct<
            total_expenses decimal(14,2), total_coverage decimal(14,2),
            calculated_costs decimal(24,2)>>,
    encounters array<struct<
        encounter_id string, date struct<start string, end string>, type string, class string,
        clinical struct<reason_code string, reason_description string>,
        providers struct<organization string, provider string, specialty string>,
        financial struct<
            base_cost decimal(14,2), total_claim_cost decimal(14,2), payer_coverage decimal(14,2),
            payer string>>>,
    conditions array<struct<
        description string, code string,
        timeline struct<start string, end string, is_active boolean>>>,
    procedures array<struct<description string, code string, date string, cost decimal(14,2)>>,
    medications array<struct<
        description string, timeline struct<start string, end string>,
        cost struct<base decimal(14,2), total decimal(14,2)>>>
"""


def migrate_documents(
    spark: SparkSession,
    model_folder: str,
    document_folder: str,
    as_of: date = AS_OF,
    **properties: Any,
) -> Release:
    """Rebuild the collection from the stored model and publish it with a metrics document."""
    model_release = Layer(spark, model_folder).current()
    model = StoredModel(model_release)
    window = StudyWindow.parse(model_release.properties["window"])
    draft = Layer(spark, document_folder).draft()
    _write_pages(draft, build_document_pages(model, window, as_of))
    metrics = build_metrics_document(model, window, draft[DOCUMENTS_TABLE])
    draft.write(METRICS_TABLE, metrics.withColumn("migrated_at", utc_now()))
    return draft.publish(**properties)


def build_documents_from_landing(
    spark: SparkSession,
    landing_folder: str,
    lists: Collection[str] = LIST_BUILDERS,
    window: StudyWindow = STUDY_WINDOW,
    visit_fields: Collection[str] = VISIT_FIELDS,
) -> str:
    """Build a scratch collection directly from a landing folder and return its path.

    The documents include only the requested ``lists`` and ``visit_fields``.
    """
    study = open_study(spark, landing_folder, window)
    if "encounters" in lists:
        study = study.with_stored_encounters(*required_staging_columns(visit_fields))
    pages = build_document_pages(study, window, lists=lists, visit_fields=visit_fields)
    draft = Layer.scratch(spark, "documents").draft()
    _write_pages(draft, pages)
    return draft.publish().layer.folder


def read_documents(spark: SparkSession, document_folder: str) -> DataFrame:
    """Read the document pages of the current release, with pending updates applied."""
    return _read_merged_pages(Layer(spark, document_folder).current())


def upsert_documents(
    spark: SparkSession, document_folder: str, updates: DataFrame
) -> Release:
    """Upsert ``updates`` into the collection by ``_id`` and publish a new release.

    A small change rewrites only the updates table, which is merged with the base table on read.
    Once pending updates exceed ``MAX_UPDATE_SHARE``, they are compacted into the base table.
    In both cases the metrics document is recomputed if one exists.
    """
    draft = Layer(spark, document_folder).revise()
    base = draft.base
    pending = (
        upsert(base[UPDATES_TABLE], updates, "_id")
        if UPDATES_TABLE in base
        else updates
    )
    pending = scratch_table(pending)
    if pending.count() <= MAX_UPDATE_SHARE * base[DOCUMENTS_TABLE].count():
        draft.carry_over([DOCUMENTS_TABLE])
        _write_pages(draft, pending, UPDATES_TABLE)
    else:
        _write_pages(draft, upsert(base[DOCUMENTS_TABLE], pending, "_id"))
    if METRICS_TABLE in base:
        metrics = compute_collection_metrics(_read_merged_pages(draft))
        draft.write(METRICS_TABLE, metrics.withColumn("migrated_at", utc_now()))
    return draft.publish()


def export_documents(
    pages: DataFrame, export_folder: str, keep_pages: bool = False
) -> Release:
    """Overwrite the export with one JSON line per patient, including nulls and empty arrays.

    ``keep_pages`` writes one line per page instead, for stores with a document size limit.
    """
    documents = pages if keep_pages else merge_document_pages(pages)
    return Layer(pages.sparkSession, export_folder).publish(
        {DOCUMENTS_TABLE: documents}, "json"
    )


def read_export(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the exported documents using ``EXPORT_SCHEMA``."""
    return Layer(spark, export_folder).current().read(DOCUMENTS_TABLE, EXPORT_SCHEMA)


def _read_merged_pages(release: Release) -> DataFrame:
    pages = release[DOCUMENTS_TABLE]
    return (
        upsert(pages, release[UPDATES_TABLE], "_id")
        if UPDATES_TABLE in release
        else pages
    )


def _write_pages(
    draft: DraftRelease, pages: DataFrame, name: str = DOCUMENTS_TABLE
) -> None:
    # Files are not clustered by _id, so point lookups need a Bloom filter to skip row groups.
    bloom_filter_options = {
        "parquet.bloom.filter.enabled#_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    draft.write(name, pages, **bloom_filter_options)
