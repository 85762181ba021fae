"""Entry points that run the end-to-end pipeline on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.dashboard import activity, snapshot
from carelake.plans.documents.jobs import build_documents_from_landing, read_documents
from carelake.plans.model.build import write_model_from_landing
from carelake.plans.population.views import DocumentPopulation
from carelake.plans.refresh import jobs, live
from carelake.plans.staging.jobs import export_extracts
from carelake.session import run_concurrently, new_scratch_path
from carelake.sources.landing import LandingZone
from carelake.sources.layers import Layer
from carelake.window import PREVIOUS_WINDOW


def refresh_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging, model, documents and snapshot from CSV extracts; return their record counts."""
    work_folder = new_scratch_path(spark, "layers")
    extract_folder = f"{work_folder}/extracts"
    layer_folders = jobs.LayerFolders.under(work_folder)
    export_extracts(spark, folder, extract_folder, gzip=True)
    jobs.refresh_layers(spark, extract_folder, layer_folders)
    return jobs.count_layer_records(spark, layer_folders)


def refresh_into_live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all layers, apply the activity stream to the snapshot; return counters and alerts."""
    work_folder = new_scratch_path(spark, "layers")
    export_extracts(spark, folder, f"{work_folder}/extracts", gzip=True)
    feed_folder = LandingZone(spark, folder).path("activity_feed")
    live.refresh_and_start_streaming(
        spark, f"{work_folder}/extracts", feed_folder, work_folder
    ).awaitTermination()
    return live.read_dashboard_state(spark, work_folder)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the current model with stale documents and a dashboard from the previous window."""

    def build_stale_layers() -> tuple[DataFrame, DataFrame]:
        pages = read_documents(
            spark, build_documents_from_landing(spark, folder, (), PREVIOUS_WINDOW)
        )
        counters = snapshot.patient_counters(DocumentPopulation(pages))
        release = snapshot.publish_snapshot(counters, Layer.scratch(spark, "snapshot"))
        return pages, release[snapshot.SNAPSHOT]

    def build_current_patients() -> DataFrame:
        return Layer(
            spark, write_model_from_landing(spark, folder, ["patients"])
        ).current()["patients"]

    layers = run_concurrently(
        spark, {"stale": build_stale_layers, "patients": build_current_patients}
    )
    landing, (pages, counters) = LandingZone(spark, folder), layers["stale"]
    feed_totals = activity.aggregate_feed(landing.activity())
    return jobs.reconcile(
        layers["patients"], pages, activity.live_counters(feed_totals, counters)
    )
