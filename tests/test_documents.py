"""Test patient document pagination, reports, upserts, lookups and JSON export."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from carelake.plans.dashboard import feeds, snapshot
from carelake.plans.dashboard.activity import aggregate_feed
from carelake.plans.documents import assembly, jobs, queries
from carelake.plans.documents.metrics import build_metrics_document
from carelake.plans.model.study import open_study
from carelake.plans.population import conditions, facilities, patients
from carelake.plans.population.jobs import SUMMARIES, publish_population_analytics
from carelake.plans.population.views import DocumentPopulation, open_population
from carelake.session import scratch_table
from carelake.sources.landing import LandingZone
from carelake.sources.layers import Layer, Release
from carelake.window import STUDY_WINDOW
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sql_rows,
    collect_tuples,
)
from tests.hospital import diagnosis, encounter


@pytest.fixture(scope="module")
def collection(spark, awkward) -> str:
    return jobs.build_documents_from_landing(spark, awkward)


@pytest.fixture(scope="module")
def short_pages(spark, awkward) -> DataFrame:
    """Build the same documents with a small page size to cover single- and multi-page patients."""
    study = open_study(spark, awkward)
    pages_df = scratch_table(
        assembly.build_document_pages(study, STUDY_WINDOW, page_size=20)
    )
    assert collect_tuples(
        pages_df.selectExpr("min(num_pages)", "max(num_pages) > 10")
    ) == [(1, True)]
    return pages_df


def read_json_lines(release: Release, name: str) -> list[dict]:
    files = Path(release.path(name)).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_merged_pages_match_unpaged_documents(spark, awkward, collection, short_pages):
    unpaged_df = jobs.read_documents(spark, collection).drop(
        "metadata", "page", "num_pages"
    )
    assert collect_rows(
        assembly.merge_document_pages(short_pages).drop("metadata")
    ) == collect_rows(unpaged_df)
    summaries_df = assembly.extract_clinical_summaries(short_pages)
    assert_matches_sql(summaries_df, "migrate_patient_documents", awkward)


@pytest.mark.parametrize(
    "report",
    [
        partial(conditions.search, pattern="MÉNI|copd"),
        conditions.patients_with_active,
        conditions.prevalence,
        conditions.top_conditions,
        conditions.cooccurrence,
        patients.risk_scores,
        patients.chronic_burden,
        patients.high_cost_patients,
        patients.extreme_cost_patients,
        patients.cost_distribution,
        patients.demographic_summary,
        patients.population_summary,
        facilities.facility_performance,
        facilities.monthly_trend,
        feeds.headline_metrics,
    ],
)
def test_reports_are_identical_on_paged_documents(spark, awkward, short_pages, report):
    expected = collect_rows(report(open_population(spark, awkward)))
    assert expected
    assert_same_rows(collect_rows(report(DocumentPopulation(short_pages))), expected)


@pytest.mark.parametrize("share", [0, 1])
def test_upsert_replaces_all_pages_of_document(
    spark, collection, short_pages, tmp_path, monkeypatch, share
):
    monkeypatch.setattr(jobs, "MAX_UPDATE_SHARE", share)
    initial = Layer(spark, str(tmp_path)).publish({jobs.DOCUMENTS_TABLE: short_pages})
    updates_df = assembly.find_documents(
        jobs.read_documents(spark, collection), ["pat0", "nobody"]
    )
    expected = collect_rows(updates_df.union(short_pages.filter("_id != 'pat0'")))
    for _ in range(2):
        merged = jobs.upsert_documents(spark, str(tmp_path), updates_df)
        assert collect_rows(jobs.read_documents(spark, str(tmp_path))) == expected
        assert (
            merged.path(jobs.DOCUMENTS_TABLE) == initial.path(jobs.DOCUMENTS_TABLE)
        ) == bool(share)


def test_every_stored_page_has_patient_level_totals(spark, landing):
    folder = landing(
        patients=[{"id": "ann"}],
        encounters=[
            encounter(str(n), "ann", total_claim_cost="2") for n in range(25_000)
        ],
        conditions=[diagnosis("ann", "Flu")] * 25_000,
    )
    pages_df = jobs.read_documents(
        spark, jobs.build_documents_from_landing(spark, folder)
    )
    total_columns = (
        "total_encounters",
        "total_conditions",
        "healthcare_metrics.calculated_costs",
    )
    assert (
        collect_tuples(pages_df.select("clinical_summary.*"), *total_columns)
        == [(25_000, 25_000, 50_000)] * 5
    )
    assert (
        collect_tuples(pages_df.selectExpr("size(encounters) + size(conditions)"))
        == [(10_000,)] * 5
    )


def test_pages_query_matches_stored_pages(spark, awkward, collection):
    pages_df = queries.patient_document_pages(spark, awkward)
    stored_df = jobs.read_documents(spark, collection).withColumnRenamed(
        "_id", "patient_source_id"
    )
    assert collect_rows(pages_df) == collect_rows(stored_df.select(*pages_df.columns))


def test_upsert_refreshes_metrics(spark, awkward, short_pages, tmp_path):
    existing_df = short_pages.filter("_id != 'pat0'")
    Layer(spark, str(tmp_path)).publish(
        {jobs.DOCUMENTS_TABLE: existing_df, jobs.METRICS_TABLE: spark.range(1)}
    )
    merged = jobs.upsert_documents(
        spark, str(tmp_path), short_pages.filter("_id = 'pat0'")
    )
    expected_df = build_metrics_document(open_study(spark, awkward), STUDY_WINDOW).drop(
        "total_errors"
    )
    assert collect_rows(
        merged[jobs.METRICS_TABLE].select(*expected_df.columns)
    ) == collect_rows(expected_df)


def test_missing_patient_document_counts_as_error(spark, awkward, short_pages):
    incomplete_df = short_pages.filter("_id != 'pat1'")
    metrics_df = build_metrics_document(
        open_study(spark, awkward), STUDY_WINDOW, incomplete_df
    )
    assert collect_tuples(metrics_df, "total_patients_migrated", "total_errors") == [
        (29, 1)
    ]


def test_json_export_is_lossless(spark, short_pages, tmp_path):
    export = jobs.export_documents(short_pages, str(tmp_path))
    assert collect_rows(export[jobs.DOCUMENTS_TABLE]) == collect_rows(
        assembly.merge_document_pages(short_pages)
    )

    exported_rows = collect_rows(jobs.read_export(spark, str(tmp_path)))
    expected_json = json.loads(json.dumps(exported_rows, default=float))
    assert (
        sorted(
            read_json_lines(export, jobs.DOCUMENTS_TABLE), key=lambda line: line["_id"]
        )
        == expected_json
    )


def test_publishing_summary_preserves_other_summary_ids(spark, collection, tmp_path):
    for summary_id in ("other", "analytics_summary", "analytics_summary"):
        reports = publish_population_analytics(
            spark, collection, str(tmp_path), summary_id
        )
    assert collect_tuples(reports[SUMMARIES], "summary_id") == [
        ("analytics_summary",),
        ("other",),
    ]


def test_staff_feeds(spark, awkward, collection, tmp_path):
    release = feeds.publish_staff_feeds(spark, collection, str(tmp_path), "copd")
    (search,), (departments,), (costs,) = (
        read_json_lines(release, name)
        for name in ("search", "departments", "cost_analysis")
    )
    sql = partial(sql_rows, folder=awkward)
    matches = sql(
        "SELECT name, total_encounters AS encounters, total_expenses::DOUBLE AS costs "
        "FROM profiles "
        "WHERE list_contains(descriptions, 'COPD') ORDER BY patient_source_id"
    )
    assert search == {
        "pattern": "copd",
        "count": len(matches),
        "sample_patients": matches[:5],
    }
    assert departments["departments"] == sql(
        "SELECT facility AS name, total_encounters AS encounters, total_revenue::DOUBLE AS revenue "
        "FROM facility_ranking ORDER BY rank LIMIT 5"
    )
    assert [{"count": bracket["count"]} for bracket in costs["cost_brackets"]] == sql(
        "SELECT num_patients AS count FROM bracket_counts ORDER BY min_cost"
    )


def test_executive_feeds(spark, awkward, collection, tmp_path):
    landing = LandingZone(spark, awkward)
    activity_totals = aggregate_feed(
        landing.activity(), landing.staged["organizations"]
    )
    snapshot.refresh_snapshot(spark, collection, f"{tmp_path}/snapshot")
    release = feeds.publish_executive_feeds(
        spark, collection, f"{tmp_path}/snapshot", activity_totals, f"{tmp_path}/feeds"
    )
    published = {name: read_json_lines(release, name) for name in release}
    assert [len(lines) for lines in published.values()] == [1] * 7
    feed = {
        key: value
        for (document,) in published.values()
        for key, value in document.items()
    }

    sql = partial(sql_rows, folder=awkward)
    expected_activity = sql(
        "SELECT facility AS name, count(*) AS today_encounters FROM live_events "
        "WHERE kind = 'encounter' AND activity_date = '2019-03-10' GROUP BY 1 ORDER BY 2 DESC"
    )
    assert feed["activity_date"] == "2019-03-10"
    assert feed["today_encounters"] == sum(
        facility["today_encounters"] for facility in expected_activity
    )
    actual_activity = [
        {key: row[key] for key in expected_activity[0]}
        for row in feed["department_activity"]
    ]
    assert_same_rows(actual_activity, expected_activity)
    assert [{"subject": alert["subject"]} for alert in feed["alerts"]] == sql(
        "SELECT facility AS subject FROM running_facility_totals "
        "WHERE facility IS NOT NULL AND total_encounters > 250 ORDER BY total_encounters DESC"
    )
    (busiest,) = sql("SELECT max(total_encounters) AS n FROM running_facility_totals")
    assert f"({busiest['n']} encounters)" in feed["alerts"][0]["message"]
    assert [
        {"count": bracket["count"]} for bracket in feed["cost_distribution"]
    ] == sql("SELECT num_patients AS count FROM bracket_counts ORDER BY min_cost")
    assert feed["top_high_cost_patients"] and feed["top_high_cost_patients"] == sql(
        "SELECT name, total_expenses::DOUBLE AS costs, total_encounters AS encounters, "
        "len([d FOR d IN descriptions "
        "IF regexp_matches(d, 'Hypertension|Diabetes|Heart|Chronic')]) "
        "AS chronic_conditions FROM expense_ranking "
        "WHERE total_expenses > 1000000 ORDER BY rank LIMIT 5"
    )
    assert [{"name": facility["name"]} for facility in feed["departments"]] == sql(
        "SELECT facility AS name FROM facility_ranking ORDER BY rank LIMIT 10"
    )
    assert (
        sum(feed["demographics"]["gender_distribution"].values())
        == feed["total_patients"]
    )
    assert {pattern["primary"] for pattern in feed["condition_patterns"]} == set(
        conditions.PRIMARY_CONDITIONS
    )
