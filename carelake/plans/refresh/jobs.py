"""Refresh every layer from a delivery of CSV extracts, and reconcile records across layers."""

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, size

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns
from carelake.operators.joins import union_all
from carelake.plans.dashboard import snapshot
from carelake.plans.documents.jobs import migrate_documents, read_documents
from carelake.plans.model.build import build_model
from carelake.plans.model.cohort import Sample
from carelake.plans.staging.jobs import load_staging
from carelake.sources.csv_files import compute_delivery_fingerprint
from carelake.sources.layers import Layer
from carelake.window import AS_OF, STUDY_WINDOW, StudyWindow


class LayerFolders(NamedTuple):
    """Paths of the four layers, in build order."""

    staging: str
    model: str
    documents: str
    snapshot: str

    @classmethod
    def under(cls, folder: str) -> Self:
        """Return the layer paths as subfolders of ``folder``."""
        return cls(*(f"{folder}/{name}" for name in cls._fields))


def refresh_layers(
    spark: SparkSession,
    extract_folder: str,
    folders: LayerFolders,
    window: StudyWindow = STUDY_WINDOW,
    as_of: date = AS_OF,
    sample: Sample | None = None,
    multiline: Collection[str] = (),
) -> list[str]:
    """Build each layer from its upstream layer, and return the names of those that were built.

    Every layer records a refresh key made of the delivery's fingerprint and the parameters it
    depends on. Layers are skipped until the first one whose key differs, so an interrupted run
    resumes after its last completed layer, and a new ``as_of`` rebuilds only the documents and the
    snapshot.
    """
    parameters = {
        "staging": (
            compute_delivery_fingerprint(spark, extract_folder),
            sorted(multiline),
        ),
        "model": (window, sample),
        "documents": (as_of,),
        "snapshot": (),
    }
    steps = {
        "staging": partial(
            load_staging, spark, extract_folder, folders.staging, multiline
        ),
        "model": partial(
            build_model, spark, folders.staging, folders.model, window, sample
        ),
        "documents": partial(
            migrate_documents, spark, folders.model, folders.documents, as_of
        ),
        "snapshot": partial(
            snapshot.refresh_snapshot, spark, folders.documents, folders.snapshot
        ),
    }
    built_layers, refresh_key = [], ""
    for name, build in steps.items():
        refresh_key = " ".join(map(str, (refresh_key, *parameters[name]))).strip()
        release = Layer(spark, getattr(folders, name)).latest()
        if (
            built_layers
            or release is None
            or release.properties.get("refresh") != refresh_key
        ):
            release = build(refresh=refresh_key)
            built_layers.append(name)
        refresh_key = f"{refresh_key} {name}-{release.number}"
    return built_layers


def count_layer_records(spark: SparkSession, folders: LayerFolders) -> DataFrame:
    """Count the patients, encounters and conditions in each stored layer."""

    def aggregate_counts(layer: str, df: DataFrame, **counts: Column) -> DataFrame:
        return df.agg(*alias_columns(layer=lit(layer), **counts))

    tables = ("patients", "encounters", "conditions")
    flat_releases = {
        name: Layer(spark, getattr(folders, name)).current()
        for name in ("staging", "model")
    }
    count_dfs = [
        *(
            aggregate_counts(layer, release[table], **{table: count("*")})
            for layer, release in flat_releases.items()
            for table in tables
        ),
        aggregate_counts(
            "documents",
            read_documents(spark, folders.documents),
            patients=count_if(col("page") == 0),
            encounters=F.sum(size("encounters.class")),
            conditions=F.sum(size("conditions.code")),
        ),
        aggregate_counts(
            "snapshot",
            snapshot.read_snapshot(spark, folders.snapshot),
            patients=snapshot.metric_total(snapshot.TOTAL_PATIENTS),
            encounters=snapshot.metric_total(snapshot.FACILITY_VISITS),
            conditions=snapshot.metric_total(snapshot.TOP_CONDITIONS),
        ),
    ]
    per_layer = union_all(count_dfs).groupBy("layer")
    return per_layer.agg(*(total(table).alias(f"num_{table}") for table in tables))


def reconcile(patients: DataFrame, pages: DataFrame, counters: DataFrame) -> DataFrame:
    """Return one row that reconciles patients across the model, the documents and the dashboard.

    ``patients`` is the model's table, and ``counters`` are the snapshot or the live counters.
    """
    in_model = isnotnull("patient_source_id")
    in_documents = isnotnull("_id")
    document_ids = pages.filter(col("page") == 0).select("_id")
    dashboard_count = counters.agg(
        snapshot.metric_total(snapshot.TOTAL_PATIENTS)
    ).scalar()
    counts = (
        patients.select("patient_source_id")
        .join(document_ids, col("patient_source_id") == col("_id"), "full")
        .agg(
            *alias_columns(
                model_patients=count_if(in_model),
                document_patients=count_if(in_documents),
                patients_without_document=count_if(~in_documents),
                documents_without_patient=count_if(~in_model),
            )
        )
    )
    return counts.select(
        "model_patients",
        "document_patients",
        dashboard_count.alias("dashboard_patients"),
        "patients_without_document",
        "documents_without_patient",
    )
