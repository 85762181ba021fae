"""Build patient documents and look up individual patients.

Patient histories can be skewed: a placeholder ID for unidentified patients may account for a large
share of all records, too many for one row. Such documents are split into pages with the same
schema. Every page repeats the ID, metadata, demographics and patient-level totals. Only the array
columns, including ``active_conditions``, are paginated. All other documents have a single page.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from carelake.functions.numbers import null_to_zero
from carelake.functions.records import alias_columns, record
from carelake.functions.text import full_name
from carelake.functions.times import utc_now
from carelake.operators.joins import keep_matching, lookup, union_all
from carelake.operators.nesting import (
    PAGE_COLUMNS,
    PAGE_SIZE,
    merge_pages,
    nest_paginated,
)
from carelake.operators.sequences import KeySet, find_skewed_keys
from carelake.plans.documents.sections import (
    DEMOGRAPHIC_COLUMNS,
    LIST_BUILDERS,
    VISIT_FIELDS,
    clinical_summary,
    demographics,
    encounter_entries,
    history_totals,
)
from carelake.plans.model.schema import TABLES, Model
from carelake.window import AS_OF, StudyWindow

DATA_VERSION = "1.0"
LIFETIME_METRICS_PATH = "clinical_summary.healthcare_metrics"


def build_document_pages(
    model: Model,
    window: StudyWindow,
    as_of: date = AS_OF,
    lists: Collection[str] = LIST_BUILDERS,
    page_size: int = PAGE_SIZE,
    visit_fields: Collection[str] = VISIT_FIELDS,
) -> DataFrame:
    """Build each patient's document with the given ``lists``, in pages of ``page_size`` entries."""
    metadata = record(
        patient_id=col("patient_id").cast("string"),
        built_at=utc_now(),
        data_timeframe=lit(window.label),
        data_version=lit(DATA_VERSION),
    )
    id_cols = TABLES["patients"].identifiers
    amount_cols = ("healthcare_expenses", "healthcare_coverage")
    patients = model.select(
        "patients", *id_cols, *DEMOGRAPHIC_COLUMNS, *amount_cols
    ).select(
        "patient_id",
        *alias_columns(
            _id="patient_source_id",
            metadata=metadata,
            demographics=demographics(as_of),
            total_expenses=null_to_zero("healthcare_expenses"),
            total_coverage=null_to_zero("healthcare_coverage"),
        ),
    )
    pages = with_history(
        patients, model, lists, page_size, visit_fields, **history_totals(lists)
    )
    return pages.select(*_document_columns(lists), *PAGE_COLUMNS)


def with_history(
    patients: DataFrame,
    model: Model,
    lists: Collection[str],
    page_size: int = PAGE_SIZE,
    visit_fields: Collection[str] = VISIT_FIELDS,
    **totals: Column,
) -> DataFrame:
    """Add the given ``lists`` to the model's patient rows as arrays, paginating as needed."""
    skewed_keys = None
    if lists:
        skewed_keys = find_skewed_keys(
            union_all(map(model.owners, lists)), "patient_id", page_size
        )
    builders = LIST_BUILDERS | {
        "encounters": partial(encounter_entries, fields=visit_fields)
    }
    entries = {name: builders[name](model) for name in lists}
    return nest_paginated(
        patients, entries, "patient_id", skewed_keys, page_size, **totals
    )


def merge_document_pages(pages: DataFrame) -> DataFrame:
    """Merge pages into one row per patient, for consumers that do not support pagination."""
    lists = [name for name in LIST_BUILDERS if name in pages.columns]
    flattened = pages.select(
        "_id",
        "metadata",
        "demographics",
        *(f"clinical_summary.total_{name}" for name in lists),
        f"{LIFETIME_METRICS_PATH}.*",
        *lists,
        *PAGE_COLUMNS,
    )
    return merge_pages(flattened, lists=lists).select(*_document_columns(lists))


def extract_clinical_summaries(pages: DataFrame) -> DataFrame:
    """Flatten each patient's clinical summary without reading the four history arrays."""
    count_cols = [f"total_{name}" for name in LIST_BUILDERS]
    summaries = pages.select(
        col("_id").alias("patient_source_id"),
        *(f"clinical_summary.{name}" for name in (*count_cols, "active_conditions")),
        f"{LIFETIME_METRICS_PATH}.*",
        "metadata.data_version",
        *PAGE_COLUMNS,
    )
    return merge_pages(summaries, lists=["active_conditions"])


def find_documents(pages: DataFrame, ids: DataFrame | Collection[str]) -> DataFrame:
    """Filter pages to the patients in ``ids``, a single-column DataFrame or a short list.

    A list is pushed down to the scan, which skips row groups that contain none of the IDs.
    """
    if isinstance(ids, DataFrame):
        return keep_matching(pages, ids.toDF("_id").distinct(), "_id")
    return pages.filter(col("_id").isin(*ids))


def patient_name() -> Column:
    """Return the patient's full name, or null if the first or last name is missing."""
    return full_name(col("demographics.name.first"), col("demographics.name.last"))


def flat_history(
    model: Model, patient_source_ids: Collection[str] | None = None
) -> DataFrame:
    """Return one denormalized row per diagnosis, inner-joined to its visit and patient.

    If ``patient_source_ids`` is given, the join keys are resolved first so that every scan can
    skip other patients' rows.
    """
    patients = model.select(
        "patients",
        "patient_id",
        "patient_source_id",
        "first_name",
        "last_name",
        "birthdate",
        any_patient=True,
    )
    visits = model.select(
        "encounters",
        "encounter_id",
        "patient_id",
        "encounter_source_id",
        "start_time",
        "encounterclass",
        "total_claim_cost",
        any_patient=True,
    ).withColumnRenamed("start_time", "encounter_start")
    diagnoses = model.select(
        "conditions", "encounter_id", "code", "description", "start_time", "stop_time"
    ).withColumnsRenamed(
        {"start_time": "condition_start", "stop_time": "condition_stop"}
    )
    if patient_source_ids is not None:
        patients = patients.filter(col("patient_source_id").isin(*patient_source_ids))
        visits = KeySet(patients.select("patient_id")).keep(visits)
        diagnoses = KeySet(visits.select("encounter_id")).keep(diagnoses)

    patient_visits = lookup(visits, patients, "patient_id", how="inner")
    history = lookup(diagnoses, patient_visits, "encounter_id", how="inner")
    columns = dict.fromkeys([*patients.columns, *visits.columns, *diagnoses.columns])
    return history.select(*columns).drop("patient_id", "encounter_id")


def _document_columns(lists: Collection[str]) -> list[Column | str]:
    summary = clinical_summary(lists).alias("clinical_summary")
    return ["_id", "metadata", "demographics", summary, *lists]
