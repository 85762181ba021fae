"""Patient document queries that run against a landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from carelake.functions.records import alias_columns
from carelake.operators.nesting import PAGE_COLUMNS, merge_pages
from carelake.plans.documents import assembly, jobs
from carelake.plans.documents.jobs import DOCUMENTS_TABLE
from carelake.plans.documents.metrics import build_metrics_document
from carelake.plans.documents.sections import (
    DEMOGRAPHIC_COLUMNS,
    DIMENSION_COLUMNS,
    LIST_BUILDERS,
    demographics,
)
from carelake.plans.model.build import write_model_from_landing
from carelake.plans.model.study import open_study
from carelake.session import new_scratch_path
from carelake.sources.landing import LandingZone
from carelake.window import AS_OF, PREVIOUS_WINDOW


def migrate_patient_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model, rebuild the documents from it and return their clinical summaries."""
    model_folder = write_model_from_landing(
        spark, folder, ("patients", *DIMENSION_COLUMNS, *LIST_BUILDERS)
    )
    release = jobs.migrate_documents(
        spark, model_folder, new_scratch_path(spark, "documents")
    )
    return assembly.extract_clinical_summaries(release[DOCUMENTS_TABLE])


def patient_demographics(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the demographics section of each patient's document."""
    study = open_study(spark, folder)
    patients = study.select(
        "patients", "patient_id", "patient_source_id", *DEMOGRAPHIC_COLUMNS
    )
    sections = patients.select(
        "patient_source_id", demographics(as_of).alias("demographics")
    )
    return sections.select("patient_source_id", "demographics.*")


def patient_document_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's clinical summary and history in pages of bounded size."""
    study = open_study(spark, folder)
    pages = assembly.build_document_pages(study, study.window)
    return pages.select(
        *alias_columns(patient_source_id="_id"),
        *PAGE_COLUMNS,
        "clinical_summary",
        *LIST_BUILDERS,
    )


def nest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's paginated visits, newest first, with facility, provider and payer."""
    return _build_paginated_lists(spark, folder, "encounters")


def nest_clinical_history(spark: SparkSession, folder: str) -> DataFrame:
    """Nest each patient's lifetime conditions, procedures and medications, newest first."""
    lists = ("conditions", "procedures", "medications")
    return merge_pages(_build_paginated_lists(spark, folder, *lists), lists=lists)


def operational_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics document: migration counts, stays per facility and top conditions."""
    study = open_study(spark, folder).with_stored_encounters("organization")
    return build_metrics_document(study, study.window)


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per diagnosis, inner-joined to its visit and patient."""
    return assembly.flat_history(open_study(spark, folder))


def lookup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the stored documents that match the landing folder's patient lookup requests."""
    document_folder = jobs.build_documents_from_landing(
        spark, folder, ("encounters", "conditions"), visit_fields=["encounter_id"]
    )
    is_patient_lookup = (col("request_kind") == "lookup") & (col("entity") == "patient")
    requested_ids = (
        LandingZone(spark, folder)
        .requests()
        .filter(is_patient_lookup)
        .select("source_id")
    )
    matched_pages = assembly.find_documents(
        jobs.read_documents(spark, document_folder), requested_ids
    ).select(
        *alias_columns(
            patient_source_id="_id",
            name=assembly.patient_name(),
            encounter_ids="encounters.encounter_id",
            total_conditions="clinical_summary.total_conditions",
        ),
        *PAGE_COLUMNS,
    )
    return merge_pages(matched_pages, lists=["encounter_ids"])


def upsert_patient_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert this window's documents into the previous window's and summarize each patient."""
    projection = {
        "lists": ["encounters"],
        "visit_fields": ["encounter_id", "date.start", "date.end"],
    }
    document_folder = jobs.build_documents_from_landing(
        spark, folder, window=PREVIOUS_WINDOW, **projection
    )
    study = open_study(spark, folder)
    updates = assembly.build_document_pages(study, study.window, **projection)
    jobs.upsert_documents(spark, document_folder, updates)
    pages = jobs.read_documents(spark, document_folder)
    return pages.groupBy(
        *alias_columns(patient_source_id="_id"),
        "metadata.data_timeframe",
        "clinical_summary.total_encounters",
        f"{assembly.LIFETIME_METRICS_PATH}.calculated_costs",
    ).agg(F.max(array_max("encounters.date.start")).alias("latest_start"))


def export_documents_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full documents as JSON Lines and read back selected fields."""
    study = open_study(spark, folder)
    export_folder = new_scratch_path(spark, "export")
    jobs.export_documents(
        assembly.build_document_pages(study, study.window), export_folder
    )
    return jobs.read_export(spark, export_folder).select(
        *alias_columns(
            patient_source_id="_id",
            birthdate="demographics.birthdate",
            visit_starts="encounters.date.start",
            visit_ends="encounters.date.end",
            condition_descriptions="conditions.description",
        )
    )


def _build_paginated_lists(spark: SparkSession, folder: str, *lists: str) -> DataFrame:
    study = open_study(spark, folder)
    patients = study.select("patients", "patient_id", "patient_source_id")
    return assembly.with_history(patients, study, lists).drop("patient_id")
