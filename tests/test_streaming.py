"""Test that streams match batch results regardless of batching, ordering, restarts and failures."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carelake.plans.dashboard import snapshot
from carelake.plans.model.study import open_study
from carelake.plans.population.views import open_population, write_population_documents
from carelake.sources.extracts import EXTRACTS
from carelake.sources.files import AtomicFileStore
from carelake.sources.landing import ACTIVITY_SCHEMA, LandingZone
from carelake.sources.layers import DraftRelease, Layer
from carelake.streaming import dashboard
from carelake.streaming.arrivals import read_file_stream
from carelake.streaming.ingest import EncounterIngest
from carelake.streaming.tallies import StreamingCounter
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sql_rows,
    collect_tuples,
)
from tests.hospital import generate_edge_case_hospital, make_event, write_table

QUERY_BY_VIEW = {
    "counters": "run_live_dashboard",
    "patient_total": "live_patient_total",
    "daily_encounters": "live_daily_encounters",
    "facility_totals": "live_facility_totals",
    "facility_status": "live_facility_status",
    "utilization_warnings": "live_utilization_alerts",
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_stream_files(input_dir: Path, table: str, *batches: list[dict]) -> None:
    for rows in batches:
        write_table(input_dir / "_writing", table, rows)
        (input_dir / "_writing").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )


def shuffle_into_three_files(table: str) -> list[list[dict]]:
    """Shuffle the edge-case rows into three batches, spreading duplicates and late rows across them."""
    rows = generate_edge_case_hospital()[table]
    random.Random(0).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


def fail_once(
    monkeypatch, target_class: type, method_name: str, after_the_call: bool
) -> None:
    original = getattr(target_class, method_name)

    def inject_failure(*args, **kwargs):
        monkeypatch.undo()
        if after_the_call:
            original(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target_class, method_name, inject_failure)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_counters_recover_after_restart_and_failure(
    spark, awkward, inbox, tmp_path, monkeypatch, after_publishing
):
    population = open_population(spark, awkward)
    snapshot_layer = Layer(spark, f"{tmp_path}/snapshot")
    counters_df = snapshot.patient_counters(population).union(
        snapshot.facility_counters(population)
    )
    snapshot.publish_snapshot(counters_df, snapshot_layer)
    live_layer = Layer(spark, f"{tmp_path}/live")
    organizations_df = LandingZone(spark, awkward).staged["organizations"]

    def process_available_files() -> None:
        feed_df = read_file_stream(
            spark, str(inbox), ACTIVITY_SCHEMA, files_per_batch=1
        )
        stream = dashboard.start_live_dashboard(
            feed_df, organizations_df, snapshot_layer.folder, live_layer.folder
        )
        stream.awaitTermination()

    first_batch, *later_batches = shuffle_into_three_files("activity_feed")
    write_stream_files(inbox, "activity_feed", first_batch)
    process_available_files()
    write_stream_files(inbox, "activity_feed", *later_batches, first_batch)
    fail_once(monkeypatch, DraftRelease, "publish", after_publishing)
    with pytest.raises(StreamingQueryException):
        process_available_files()
    process_available_files()

    release = live_layer.current()
    assert release.number == 4
    for view, query in QUERY_BY_VIEW.items():
        assert_matches_sql(release[view], query, awkward)


def test_daily_encounters_include_late_events_and_report_changed_days(
    spark, inbox, tmp_path
):
    live_layer = Layer(spark, f"{tmp_path}/live")
    duplicate_event = make_event(2, "2019-03-10T00:00:00")
    for events in (
        [
            make_event(1, "2019-03-01T10:00:00"),
            make_event(5, "2019-03-09T23:59:59"),
            duplicate_event,
        ],
        [
            duplicate_event,
            make_event(3, "2019-03-01T11:00:00"),
            make_event(4, "2019-03-09T00:00:00"),
        ],
    ):
        write_stream_files(inbox, "activity_feed", events)
        feed_df = read_file_stream(spark, str(inbox), ACTIVITY_SCHEMA)
        dashboard.start_live_dashboard(
            feed_df, None, None, live_layer.folder, ["daily_encounters"]
        ).awaitTermination()

    expected_counts = [
        (date(2019, 3, 1), 2),
        (date(2019, 3, 9), 2),
        (date(2019, 3, 10), 1),
    ]
    assert collect_tuples(live_layer.current()["daily_encounters"]) == expected_counts
    expected_changes = [(day, count) for day, count in expected_counts if count == 2]
    assert (
        collect_tuples(live_layer.current()["daily_encounters_changes"])
        == expected_changes
    )


def test_live_dashboard_is_pinned_to_its_initial_snapshot(
    spark, awkward, inbox, tmp_path
):
    snapshot_layer = Layer(spark, f"{tmp_path}/snapshot")
    live_layer = Layer(spark, f"{tmp_path}/live")
    counters_df = snapshot.patient_counters(open_population(spark, awkward))
    snapshot.publish_snapshot(counters_df, snapshot_layer)
    feed_df = read_file_stream(spark, str(inbox), ACTIVITY_SCHEMA)
    organizations_df = LandingZone(spark, awkward).staged["organizations"]
    start_dashboard = partial(
        dashboard.start_live_dashboard,
        feed_df,
        organizations_df,
        snapshot_layer.folder,
        live_layer.folder,
        ["counters"],
    )

    stream = start_dashboard(interval="100 milliseconds")
    try:
        assert collect_tuples(live_layer.current()["counters"]) == [
            ("total_patients", None, 30)
        ]
        write_stream_files(
            inbox, "activity_feed", [make_event(1, None, "registration")] * 2
        )
        while live_layer.current().number == 1:
            stream.processAllAvailable()
        assert collect_tuples(live_layer.current()["counters"]) == [
            ("total_patients", None, 31)
        ]
    finally:
        stream.stop()

    snapshot.publish_snapshot(counters_df, snapshot_layer)
    with pytest.raises(ValueError, match="new folder"):
        start_dashboard()


def test_live_totals_are_seeded_for_facilities_beyond_snapshot_limit(
    spark, awkward, tmp_path
):
    snapshot_folder = f"{tmp_path}/snapshot"
    live_layer = Layer(spark, f"{tmp_path}/live")
    snapshot.refresh_snapshot(
        spark, write_population_documents(spark, awkward), snapshot_folder, facilities=1
    )
    landing = LandingZone(spark, awkward)
    feed_df = read_file_stream(spark, landing.path("activity_feed"), ACTIVITY_SCHEMA)
    dashboard.start_live_dashboard(
        feed_df,
        landing.staged["organizations"],
        snapshot_folder,
        live_layer.folder,
        ["facility_totals"],
    ).awaitTermination()
    assert_matches_sql(
        live_layer.current()["facility_totals"], "live_facility_totals", awkward
    )


def test_micro_batches_do_not_list_previous_releases(spark, tmp_path, monkeypatch):
    counter = StreamingCounter(
        Layer(spark, str(tmp_path)), lambda df: df, lambda df: df, {}
    )
    for batch_id in range(5):
        counter.add_batch(spark.range(1), batch_id)
        if batch_id == 1:
            monkeypatch.delattr(AtomicFileStore, "last_name")
    assert counter.layer.current()["tally"].count() == 5


def test_condition_ranking_is_idempotent_on_batch_replay(
    spark, awkward, inbox, tmp_path, monkeypatch
):
    patients_df = open_study(spark, awkward).select("patients", "patient_source_id")
    ranking_layer = Layer(spark, f"{tmp_path}/ranking")

    def process_available_files() -> None:
        schema = EXTRACTS["conditions"].raw_schema
        conditions_df = read_file_stream(spark, str(inbox), schema, files_per_batch=1)
        dashboard.start_condition_ranking(
            conditions_df, patients_df, ranking_layer.folder
        ).awaitTermination()

    write_stream_files(inbox, "conditions", *shuffle_into_three_files("conditions"))
    fail_once(monkeypatch, DraftRelease, "publish", after_the_call=True)
    with pytest.raises(StreamingQueryException):
        process_available_files()
    process_available_files()
    result_df = ranking_layer.current()[dashboard.CONDITION_RANKING]
    assert_matches_sql(result_df, "live_condition_leaderboard", awkward)


def test_counter_refuses_to_resume_without_checkpoint(spark, inbox, tmp_path):
    counter = StreamingCounter(
        Layer(spark, f"{tmp_path}/live"), lambda df: df, lambda df: df, {}
    )
    counter.add_batch(spark.range(1), 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        counter.start(read_file_stream(spark, str(inbox), "id bigint"))


def test_ingest_stores_each_encounter_exactly_once(
    spark, awkward, inbox, tmp_path, monkeypatch
):
    patients_df = LandingZone(spark, awkward).staged["patients"]
    ingest = EncounterIngest(spark, f"{tmp_path}/tables", patients_df)

    def process_available_files() -> None:
        schema = EXTRACTS["encounters"].raw_schema
        encounters_df = read_file_stream(spark, str(inbox), schema, files_per_batch=1)
        ingest.start(encounters_df).awaitTermination()

    write_stream_files(inbox, "encounters", *shuffle_into_three_files("encounters"))
    fail_once(monkeypatch, EncounterIngest, "merge", after_the_call=True)
    with pytest.raises(StreamingQueryException):
        process_available_files()
    process_available_files()

    accepted_sql = "SELECT id AS encounter_source_id, start_time FROM visits"
    rejected_sql = (
        "SELECT id AS encounter_source_id, 'stop_before_start' AS broken_rule FROM kept_encounters "
        "WHERE stop_time < start_time AND patient IN (SELECT id FROM patients)"
    )
    for actual_df, sql in (
        (ingest.visits(), accepted_sql),
        (ingest.quarantine(), rejected_sql),
    ):
        expected = sql_rows(sql, awkward)
        assert_same_rows(collect_rows(actual_df.select(*expected[0])), expected)
