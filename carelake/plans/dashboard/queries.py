"""Entry points that build the dashboard datasets from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.dashboard import feeds, snapshot
from carelake.plans.dashboard.activity import aggregate_feed
from carelake.plans.dashboard.alerts import evaluate_alerts
from carelake.plans.population.views import open_population, write_population_documents
from carelake.session import checkpoint, new_scratch_path
from carelake.sources.landing import LandingZone


def refresh_dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the population documents, recompute the snapshot from them and return its counters."""
    document_folder = write_population_documents(spark, folder)
    release = snapshot.refresh_snapshot(
        spark, document_folder, new_scratch_path(spark, "snapshot")
    )
    return release[snapshot.SNAPSHOT].drop("updated_at")


def leaderboards(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` facilities and the top ``k`` conditions."""
    population = open_population(spark, folder)
    facility_counts_df = snapshot.facility_counters(population, k)
    return snapshot.build_leaderboards(
        facility_counts_df.union(snapshot.condition_counters(population, k)), k
    )


def dashboard_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for high-cost patient share, facility utilization and frequent visitors."""
    return evaluate_alerts(open_population(spark, folder)).drop("message")


def export_staff_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staff dashboard's JSON feeds and read back its headline metrics."""
    document_folder = write_population_documents(spark, folder)
    return feeds.publish_staff_feeds(
        spark, document_folder, new_scratch_path(spark, "feeds")
    )["metrics"]


def export_executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the executive dashboard's JSON feeds and read back its summary."""
    landing = LandingZone(spark, folder)
    scratch_path = new_scratch_path(spark, "dashboard")
    document_folder = write_population_documents(spark, folder)
    snapshot.refresh_snapshot(spark, document_folder, f"{scratch_path}/snapshot")
    tally = checkpoint(
        aggregate_feed(landing.activity(), landing.staged["organizations"])
    )
    release = feeds.publish_executive_feeds(
        spark,
        document_folder,
        f"{scratch_path}/snapshot",
        tally,
        f"{scratch_path}/feeds",
    )
    return release["executive_summary"].drop("last_updated")
