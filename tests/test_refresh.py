"""End-to-end tests of the layer refresh pipeline, through the library and the CLI."""

import json
from datetime import date

import pytest

from carelake import cli
from carelake.plans.refresh import jobs, live
from carelake.plans.staging.jobs import export_extracts
from carelake.sources.csv_files import compute_delivery_fingerprint
from carelake.sources.layers import DraftRelease, Layer
from tests.comparison import assert_matches_sql, collect_tuples
from tests.hospital import encounter, make_event


def test_refresh_resumes_after_each_interruption(spark, awkward, tmp_path, monkeypatch):
    extracts = f"{tmp_path}/extracts"
    folders = jobs.LayerFolders.under(str(tmp_path))
    export_extracts(spark, awkward, extracts)
    original_publish = DraftRelease.publish
    interrupted = {folders.staging}

    def fail_once_per_layer(draft: DraftRelease, **properties):
        if draft.layer.folder not in interrupted:
            interrupted.add(draft.layer.folder)
            raise InterruptedError
        return original_publish(draft, **properties)

    def refresh() -> list[str]:
        return jobs.refresh_layers(spark, extracts, folders)

    monkeypatch.setattr(DraftRelease, "publish", fail_once_per_layer)
    for unpublished_folder in folders[1:]:
        with pytest.raises(InterruptedError):
            refresh()
        assert Layer(spark, unpublished_folder).latest() is None
    assert refresh() == ["snapshot"]
    assert refresh() == []
    assert [Layer(spark, folder).current().number for folder in folders] == [1, 1, 1, 1]
    assert_matches_sql(
        jobs.count_layer_records(spark, folders), "refresh_all_layers", awkward
    )
    refreshed_layers = jobs.refresh_layers(
        spark, extracts, folders, as_of=date(2020, 1, 1)
    )
    assert refreshed_layers == ["documents", "snapshot"]

    old_fingerprint = compute_delivery_fingerprint(spark, extracts)
    (tmp_path / "extracts" / "patients.csv" / "more.csv").write_text("id\nnewcomer\n")
    assert compute_delivery_fingerprint(spark, extracts) != old_fingerprint
    assert refresh() == list(folders._fields)


def test_new_delivery_resets_live_counters_and_alerts(spark, landing, tmp_path):
    folder = landing(
        patients=[{"id": "ann", "healthcare_expenses": "60000"}],
        organizations=[{"id": "north", "org_name": "North"}],
        encounters=[
            encounter(name, name, organization="north") for name in ("ann", "bob")
        ],
        activity_feed=[make_event(n, None, organization="north") for n in range(249)],
    )
    extracts = f"{tmp_path}/extracts"
    output = f"{tmp_path}/lake"
    export_extracts(spark, folder, extracts)

    def refresh_and_read_state() -> list[tuple]:
        feed = f"{folder}/activity_feed.parquet"
        live.refresh_and_start_streaming(
            spark, extracts, feed, output
        ).awaitTermination()
        return collect_tuples(live.read_dashboard_state(spark, output))

    critical_message = "🚨 CRITICAL: 100.0% of patients are high-cost (>$50K) - Review cost management strategies"
    for _ in range(2):
        assert refresh_and_read_state() == [
            ("departments", "North", 1, 250, None, None),
            ("high_cost_patients", None, 1, 1, "critical", critical_message),
            ("total_patients", None, 1, 1, None, None),
        ]

    (tmp_path / "extracts" / "patients.csv" / "more.csv").write_text("id\nbob\n")
    warning_message = "⚠️ WARNING: North has extreme utilization (251 encounters) - Consider resource allocation"
    assert refresh_and_read_state() == [
        ("departments", "North", 2, 251, "warning", warning_message),
        ("high_cost_patients", None, 1, 1, None, None),
        ("total_patients", None, 2, 2, None, None),
    ]


def test_all_cli_commands_run(spark, data_dir, tmp_path, capsys):
    landing = data_dir / "sf0.001"
    script = f"""
        list
        query risk_scores {landing} --output @risk
        export-extracts {landing} @csv
        stage @csv @staging
        normalize @staging @earlier --window 2016-01-01/2018-01-01 --sample 20:1 --dense-keys
        migrate @earlier @collection --as-of 2018-02-28
        refresh @csv @lake
        upsert @lake/documents @collection
        export-json @collection @json --keep-pages
        operations-reports @lake/model @operations
        clinical-reports @lake/documents @clinical
        population-reports @lake/documents @population
        take-snapshot @lake/documents @seed
        live-dashboard {landing}/activity_feed.parquet @lake/staging @seed @live
        live-conditions @csv/conditions.csv @lake/model @ranking
        ingest @csv/encounters.csv @lake/staging @visits
        staff-feeds @lake/documents @staff --search diabet
        executive-feeds @lake/documents @lake/snapshot @live @executive
        reconcile @lake --live @live
        go-live @csv {landing}/activity_feed.parquet @lake
        export-reports @lake/model @ordered
        export-fhir @staging @fhir
        link-supplements @staging @lake/model @supplements
        roll @staging @earlier
        delete @lake/model {landing}/record_requests.parquet
        rekey @lake/model {landing}/record_requests.parquet
        superseded @lake/model
    """
    commands = [
        line.split()
        for line in script.replace(" @", f" {tmp_path}/").strip().splitlines()
    ]
    assert {name for name, *_ in commands} | {"lookup"} == {"list", *cli.COMMANDS}
    for arguments in commands:
        cli.main(arguments)

    for folder, table, query in (
        ("risk", "risk_scores", "risk_scores"),
        ("operations", "provider_daily_workload", "provider_daily_workload"),
        ("clinical", "high_cost_patients", "high_cost_patients"),
        ("population", "facility_performance", "facility_performance"),
        ("live", "counters", "run_live_dashboard"),
        ("ranking", "condition_ranking", "live_condition_leaderboard"),
    ):
        release = Layer(spark, f"{tmp_path}/{folder}").current()
        assert_matches_sql(release[table], query, str(landing))

    patient = Layer(spark, f"{tmp_path}/risk").current()["risk_scores"].first()
    capsys.readouterr()
    cli.main(["lookup", f"{tmp_path}/collection", patient.patient_source_id])
    assert (
        len(json.loads(capsys.readouterr().out)["encounters"])
        == patient.total_encounters
    )
