"""Command-line interface.

A command's required parameters become positional arguments; those with defaults become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from carelake.catalog import all_queries
from carelake.plans.dashboard import feeds
from carelake.plans.dashboard.snapshot import read_snapshot, refresh_snapshot
from carelake.plans.documents import jobs as document_jobs
from carelake.plans.documents.assembly import find_documents
from carelake.plans.exchange.fhir import publish_resources
from carelake.plans.model.build import build_model, build_load_summary
from carelake.plans.model.cohort import Sample
from carelake.plans.model.deletion import DELETION_SUMMARY, delete_records
from carelake.plans.model.rekeying import REKEY_DECISIONS, rekey_records
from carelake.plans.model.rolling import CHANGE_LOG, roll_model
from carelake.plans.model.schema import StoredModel
from carelake.plans.model.study import Study
from carelake.plans.model.supplements import publish_supplements
from carelake.plans.operations.jobs import (
    export_ordered_reports,
    publish_operations_reports,
)
from carelake.plans.population.jobs import (
    publish_clinical_reports,
    publish_population_analytics,
)
from carelake.plans.refresh import jobs as refresh_jobs
from carelake.plans.refresh.live import refresh_and_start_streaming
from carelake.plans.staging import jobs as staging_jobs
from carelake.session import build_session
from carelake.sources.extracts import EXTRACTS
from carelake.sources.landing import ACTIVITY_SCHEMA, REQUESTS_SCHEMA
from carelake.sources.layers import FORMAT_OPTIONS, Layer
from carelake.streaming.arrivals import read_file_stream
from carelake.streaming.dashboard import start_condition_ranking, start_live_dashboard
from carelake.streaming.ingest import EncounterIngest
from carelake.streaming.tallies import COUNTS_TABLE
from carelake.window import AS_OF, STUDY_WINDOW, StudyWindow

CLI_OPTIONS = {
    "window": {
        "type": StudyWindow.parse,
        "help": "START/END of the study; the end is excluded",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day up to which ages are counted",
    },
    "sample": {"type": Sample.parse, "help": "keep only SIZE[:SEED] patients"},
    "multiline": {
        "nargs": "+",
        "choices": EXTRACTS,
        "metavar": "EXTRACT",
        "help": "extracts known to have line breaks in quoted fields; others are examined",
    },
    "dense_keys": {
        "action": "store_true",
        "help": "number rows without gaps, in id order",
    },
    "keep_pages": {
        "action": "store_true",
        "help": "write a long history as several lines",
    },
    "search": {"help": "the regular expression of the search feed"},
    "facility": {"help": "the facility to watch instead of the busiest"},
    "live": {"help": "compare this folder's live counters instead of the snapshot"},
    "interval": {
        "help": "keep running, with a batch every INTERVAL such as '10 seconds'"
    },
    "output": {
        "help": "publish the result in this folder instead of showing its first rows"
    },
    "file_format": {
        "choices": FORMAT_OPTIONS,
        "help": "the format of the published result",
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand named after it."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def refresh(
    spark: SparkSession,
    extracts: str,
    warehouse: str,
    window: StudyWindow = STUDY_WINDOW,
    as_of: date = AS_OF,
    sample: Sample | None = None,
    multiline: Sequence[str] = (),
) -> None:
    """Build staging, model, documents and snapshot from CSV extracts, resuming if interrupted."""
    folders = refresh_jobs.LayerFolders.under(warehouse)
    refresh_jobs.refresh_layers(
        spark, extracts, folders, window, as_of, sample, multiline
    )
    refresh_jobs.count_layer_records(spark, folders).show()


@command
def go_live(
    spark: SparkSession,
    extracts: str,
    feed: str,
    warehouse: str,
    window: StudyWindow = STUDY_WINDOW,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> None:
    """Refresh all layers, then stream updates to the new snapshot's counters and alerts."""
    refresh_and_start_streaming(
        spark, extracts, feed, warehouse, window, as_of, interval
    ).awaitTermination()


@command
def export_extracts(spark: SparkSession, landing: str, extracts: str) -> None:
    """Export the tables in a landing directory as CSV extracts."""
    staging_jobs.export_extracts(spark, landing, extracts)


@command
def stage(
    spark: SparkSession, extracts: str, staging: str, multiline: Sequence[str] = ()
) -> None:
    """Load the fifteen CSV extracts into typed, cleaned staging tables."""
    staging_jobs.load_staging(spark, extracts, staging, multiline)


@command
def normalize(
    spark: SparkSession,
    staging: str,
    model: str,
    window: StudyWindow = STUDY_WINDOW,
    sample: Sample | None = None,
    dense_keys: bool = False,
) -> None:
    """Build and validate the ten-table relational model."""
    build_load_summary(
        build_model(spark, staging, model, window, sample, dense_keys)
    ).show()


@command
def roll(
    spark: SparkSession, staging: str, model: str, window: StudyWindow = STUDY_WINDOW
) -> None:
    """Roll the model to a new study window, preserving the keys of retained rows."""
    change_log_df = roll_model(spark, staging, model, window)[CHANGE_LOG]
    change_log_df.groupBy("table_name", "change").count().orderBy(
        "table_name", "change"
    ).show(40)


@command
def link_supplements(
    spark: SparkSession, staging: str, model: str, target: str
) -> None:
    """Link observations and the other supplementary extracts to the model's patients and visits."""
    staging_release = Layer(spark, staging).current()
    model_release = Layer(spark, model).current()
    publish_supplements(staging_release, model_release, Layer(spark, target))


@command
def export_fhir(
    spark: SparkSession, staging: str, export: str, window: StudyWindow = STUDY_WINDOW
) -> None:
    """Export the study window's patients and their records as FHIR resources in JSON Lines."""
    publish_resources(
        Study(Layer(spark, staging).current(), window), Layer(spark, export)
    )


@command
def delete(spark: SparkSession, model: str, requests: str) -> None:
    """Delete the records listed in a Parquet table of requests, cascading to dependent rows."""
    requests_df = spark.read.schema(REQUESTS_SCHEMA).parquet(requests)
    delete_records(spark, model, requests_df)[DELETION_SUMMARY].show()


@command
def rekey(spark: SparkSession, model: str, requests: str) -> None:
    """Update the source IDs listed in a Parquet table of requests."""
    requests_df = spark.read.schema(REQUESTS_SCHEMA).parquet(requests)
    rekey_records(spark, model, requests_df)[REKEY_DECISIONS].groupBy(
        "entity", "refusal"
    ).count().show()


@command
def migrate(
    spark: SparkSession, model: str, documents: str, as_of: date = AS_OF
) -> None:
    """Rebuild the patient documents from the model."""
    document_jobs.migrate_documents(spark, model, documents, as_of)


@command
def upsert(spark: SparkSession, updates: str, documents: str) -> None:
    """Upsert one collection of patient documents into another, keyed by patient ID."""
    document_jobs.upsert_documents(
        spark, documents, document_jobs.read_documents(spark, updates)
    )


@command
def lookup(spark: SparkSession, documents: str, patient: str) -> None:
    """Print a patient's document as JSON, one page per line."""
    pages_df = find_documents(document_jobs.read_documents(spark, documents), [patient])
    for (line,) in (
        pages_df.orderBy("page").selectExpr("to_json(struct(*))").toLocalIterator()
    ):
        print(line)


@command
def export_json(
    spark: SparkSession, documents: str, export: str, keep_pages: bool = False
) -> None:
    """Export the patient documents as JSON Lines for a document store."""
    pages_df = document_jobs.read_documents(spark, documents)
    document_jobs.export_documents(pages_df, export, keep_pages)


@command
def operations_reports(spark: SparkSession, model: str, reports: str) -> None:
    """Publish the reports on stays, diagnoses, clinicians and departments."""
    publish_operations_reports(spark, model, reports)


@command
def export_reports(spark: SparkSession, model: str, export: str) -> None:
    """Export the unranked operations reports as sorted CSV files."""
    model_release = Layer(spark, model).current()
    window = StudyWindow.parse(model_release.properties["window"])
    export_ordered_reports(StoredModel(model_release), window, Layer(spark, export))


@command
def clinical_reports(spark: SparkSession, documents: str, reports: str) -> None:
    """Publish the reports on active and common conditions, facility use, high cost and risk."""
    publish_clinical_reports(spark, documents, reports)


@command
def population_reports(spark: SparkSession, documents: str, reports: str) -> None:
    """Publish the reports on prevalence, costs, facilities and trends, and their summary."""
    publish_population_analytics(spark, documents, reports)


@command
def take_snapshot(spark: SparkSession, documents: str, snapshot: str) -> None:
    """Recompute the dashboard's counters from the patient documents."""
    refresh_snapshot(spark, documents, snapshot)


@command
def staff_feeds(
    spark: SparkSession,
    documents: str,
    target: str,
    search: str = feeds.DEFAULT_SEARCH_PATTERN,
    facility: str | None = None,
) -> None:
    """Publish the staff dashboard's four JSON feeds."""
    feeds.publish_staff_feeds(spark, documents, target, search, facility)


@command
def executive_feeds(
    spark: SparkSession, documents: str, snapshot: str, live: str, target: str
) -> None:
    """Publish the executive dashboard's seven JSON feeds."""
    counts_df = Layer(spark, live).current()[COUNTS_TABLE]
    feeds.publish_executive_feeds(spark, documents, snapshot, counts_df, target)


@command
def reconcile(spark: SparkSession, warehouse: str, live: str | None = None) -> None:
    """Reconcile patients across the model, the documents and the dashboard."""
    folders = refresh_jobs.LayerFolders.under(warehouse)
    if live is None:
        counters_df = read_snapshot(spark, folders.snapshot)
    else:
        counters_df = Layer(spark, live).current()["counters"]
    refresh_jobs.reconcile(
        Layer(spark, folders.model).current()["patients"],
        document_jobs.read_documents(spark, folders.documents),
        counters_df,
    ).show()


@command
def live_dashboard(
    spark: SparkSession,
    feed: str,
    staging: str,
    snapshot: str,
    live: str,
    interval: str | None = None,
) -> None:
    """Stream Parquet activity files from a directory to update the dashboard's counters."""
    events_df = read_file_stream(spark, feed, ACTIVITY_SCHEMA)
    organizations_df = Layer(spark, staging).current()["organizations"]
    start_live_dashboard(
        events_df, organizations_df, snapshot, live, interval=interval
    ).awaitTermination()


@command
def live_conditions(
    spark: SparkSession,
    arrivals: str,
    model: str,
    ranking: str,
    interval: str | None = None,
) -> None:
    """Stream CSV diagnosis files from a directory to update the condition ranking."""
    diagnoses_df = read_file_stream(
        spark, arrivals, EXTRACTS["conditions"].raw_schema, "csv"
    )
    patients_df = Layer(spark, model).current()["patients"]
    start_condition_ranking(
        diagnoses_df, patients_df, ranking, interval=interval
    ).awaitTermination()


@command
def ingest(
    spark: SparkSession,
    arrivals: str,
    staging: str,
    target: str,
    window: StudyWindow = STUDY_WINDOW,
    interval: str | None = None,
) -> None:
    """Stream CSV encounter files from a directory and merge them into a visit table."""
    encounters_df = read_file_stream(
        spark, arrivals, EXTRACTS["encounters"].raw_schema, "csv"
    )
    patients_df = Layer(spark, staging).current()["patients"]
    EncounterIngest(spark, target, patients_df, window).start(
        encounters_df, interval
    ).awaitTermination()


@command
def superseded(spark: SparkSession, layer: str) -> None:
    """List the paths that a layer's current release no longer needs, without deleting them."""
    for path in Layer(spark, layer).superseded():
        print(path)


@command
def query(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a single query against a landing directory."""
    result_df = all_queries()[name](spark, landing)
    if output is None:
        result_df.show(truncate=60)
    else:
        Layer(spark, output).publish({name: result_df}, file_format)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="carelake", description="Hospital analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe every query.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            if parameter.default is not parameter.empty:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=parameter.default, **CLI_OPTIONS[parameter.name]
                )
            else:
                choices = (
                    all_queries()
                    if (name, parameter.name) == ("query", "name")
                    else None
                )
                metavar = parameter.name.upper()
                subparser.add_argument(parameter.name, metavar=metavar, choices=choices)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    command_name = args.pop("command")
    if command_name == "list":
        for name, function in sorted(all_queries().items()):
            print(f"{name:28}{function.__doc__}")
    else:
        COMMANDS[command_name](build_session(), **args)
