"""Tests for key assignment, validation and maintenance of the stored relational model."""

import json
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from carelake.plans.documents.assembly import flat_history
from carelake.plans.finance import spending
from carelake.plans.journeys import flow, readmissions
from carelake.plans.model import deletion, rekeying, rolling, supplements
from carelake.plans.model.build import QUARANTINE, publish_model, publish_table
from carelake.plans.model.cohort import Sample
from carelake.plans.model.schema import ENTITY_TO_TABLE, TABLES, StoredModel
from carelake.plans.model.study import Study, open_study
from carelake.plans.model.validation import ModelValidationError, find_model_violations
from carelake.plans.operations import stays, workload
from carelake.sources.landing import LandingZone
from carelake.sources.layers import DraftRelease, Layer, Release
from carelake.window import PREVIOUS_WINDOW, STUDY_WINDOW
from tests.comparison import assert_same_rows, collect_rows, sql_rows, collect_tuples
from tests.hospital import diagnosis, encounter, requests

CLINIC_TABLES = {
    "patients": [{"id": "ann"}, {"id": "bob"}, {"id": "never seen"}],
    "organizations": [
        {"id": "north", "org_name": "North"},
        {"id": "nameless"},
        {"id": "unused"},
    ],
    "providers": [{"id": "doc", "organization": "north"}],
    "payers": [{"id": "fund", "payer_name": "Fund"}],
    "encounters": [
        encounter("a1", "ann", organization="north", provider="doc", payer="fund"),
        encounter("b1", "bob", organization="north", provider="doc", payer="fund"),
        *[encounter("reversed", "bob", minutes=-1, organization="nameless")] * 2,
    ],
    "conditions": [diagnosis("bob", "Flu", encounter="a1"), diagnosis("bob", "")],
    "medications": [
        diagnosis("bob", "Pill", payer=payer) for payer in ("fund", "other")
    ],
    "payer_transitions": [{"patient": "bob", "payer": "fund"}],
}


@pytest.fixture(scope="module")
def awkward_model(spark, awkward) -> Release:
    return publish_model(
        open_study(spark, awkward), Layer.scratch(spark, "model"), dense_keys=True
    )


@pytest.fixture
def clinic(spark, landing) -> Release:
    return publish_model(
        open_study(spark, landing(**CLINIC_TABLES)), Layer.scratch(spark, "model")
    )


@pytest.fixture
def request_table(spark, landing):
    return lambda *rows: LandingZone(
        spark, landing(record_requests=requests(*rows))
    ).requests()


@pytest.mark.parametrize(
    "report",
    [
        stays.length_of_stay,
        stays.top_diagnoses,
        stays.department_utilization,
        workload.provider_workload,
        workload.overloaded_providers,
        workload.workload_concentration,
        flat_history,
        partial(flow.patient_flow, window_limit=30),
        flow.peak_load,
        spending.cost_by_reason,
        partial(spending.payer_coverage_mix, window=STUDY_WINDOW),
        partial(readmissions.readmission_rates, window=STUDY_WINDOW),
    ],
)
def test_reports_match_between_study_and_stored_model(
    spark, awkward, awkward_model, report
):
    expected = collect_rows(report(open_study(spark, awkward)))
    assert expected
    assert_same_rows(collect_rows(report(StoredModel(awkward_model))), expected)


def test_dense_keys_are_assigned_in_source_id_order(awkward_model):
    for name in ENTITY_TO_TABLE.values():
        id_pairs = collect_tuples(awkward_model[name], *TABLES[name].identifiers)
        assert id_pairs == list(
            enumerate(sorted(source_id for _, source_id in id_pairs), 1)
        )


def test_sampled_study_keeps_only_sampled_patients(spark, awkward):
    sample_sql = "SELECT DISTINCT patient FROM kept_encounters ORDER BY md5('3:' || patient) LIMIT 5"
    visits_sql = (
        f"SELECT id AS encounter_id FROM visits WHERE patient IN ({sample_sql})"
    )
    expected = sql_rows(visits_sql, awkward)
    study = Study(LandingZone(spark, awkward).staged, sample=Sample.parse("5:3"))
    assert_same_rows(collect_rows(study.select("encounters", "encounter_id")), expected)


def test_rejected_rows_are_quarantined_with_violated_rule(clinic):
    assert collect_tuples(clinic[QUARANTINE], "table_name", "broken_rule") == [
        ("conditions", "missing_description"),
        ("encounters", "stop_before_start"),
        ("medications", "unknown_payer"),
        ("organizations", "missing_org_name"),
    ]
    prescription = clinic[QUARANTINE].filter("table_name = 'medications'").first()
    assert json.loads(prescription.record)["payer_source_id"] == "other"


def test_single_table_is_published_with_quarantined_rows(spark, landing):
    study = open_study(spark, landing(**CLINIC_TABLES))
    release = publish_table(study, "encounters", Layer.scratch(spark, "visits"))
    assert collect_tuples(release["encounters"], "encounter_source_id") == [
        ("a1",),
        ("b1",),
    ]
    assert collect_tuples(release[QUARANTINE], "broken_rule") == [
        ("stop_before_start",)
    ]


def test_validation_detects_every_violation_type(clinic):
    # The tables are corrupted on purpose.
    corrupted_tables = dict(clinic) | {
        "payers": clinic["payers"].union(clinic["payers"]),
        "encounters": clinic["encounters"].withColumn(
            "stop_time", expr("start_time - INTERVAL 1 SECOND")
        ),
        "appointments": clinic["appointments"].withColumns(
            {"duration_minutes": lit(-1), "status": lit("lost")}
        ),
        "conditions": clinic["conditions"].withColumns(
            {"encounter_id": lit(-5), "code": lit(None).cast("string")}
        ),
    }
    assert collect_tuples(find_model_violations(corrupted_tables)) == [
        ("appointments", "negative_duration", 2),
        ("appointments", "unknown_status", 2),
        ("conditions", "dangling_encounter_id", 1),
        ("conditions", "missing_code", 1),
        ("encounters", "stop_before_start", 2),
        ("payers", "repeated_payer_id", 2),
        ("payers", "repeated_payer_source_id", 2),
    ]


def test_conflicting_rows_with_same_id_abort_publish(spark, landing, clinic):
    conflicting = CLINIC_TABLES | {
        "patients": [{"id": "ann", "city": "A"}, {"id": "ann", "city": "B"}]
    }
    with pytest.raises(ModelValidationError, match="repeated_patient_source_id"):
        publish_model(open_study(spark, landing(**conflicting)), clinic.layer)
    assert clinic.layer.current().number == clinic.number


def test_deletion_cascades_and_is_idempotent(spark, clinic, request_table):
    requests_df = request_table(
        ("delete", "patient", "ann"), ("delete", "payer", "fund")
    )
    model = deletion.delete_records(spark, clinic.layer.folder, requests_df)
    assert collect_tuples(model["encounters"], "encounter_source_id", "payer_id") == [
        ("b1", None)
    ]
    assert collect_tuples(model["conditions"], "description", "encounter_id") == [
        ("Flu", None)
    ]
    assert collect_tuples(model["medications"], "payer_source_id") == [(None,)]
    assert (model["appointments"].count(), model["payer_transitions"].count()) == (1, 0)

    rerun = deletion.delete_records(spark, clinic.layer.folder, requests_df)
    assert all(
        collect_rows(rerun[name]) == collect_rows(model[name]) for name in TABLES
    )
    summary_df = rerun[deletion.DELETION_SUMMARY]
    assert set(collect_tuples(summary_df, "rows_deleted", "links_nulled")) == {(0, 0)}


def test_deletion_preserves_unrelated_tables_and_quarantined_rows(
    spark, clinic, request_table
):
    folder = clinic.layer.folder
    model = deletion.delete_records(
        spark, folder, request_table(("delete", "encounter", "reversed"))
    )
    assert all(model.path(name) == clinic.path(name) for name in TABLES)
    assert collect_rows(model[QUARANTINE]) == collect_rows(
        clinic[QUARANTINE].filter("table_name != 'encounters'")
    )

    requests_df = request_table(
        ("rekey", "patient", "bob", "rob"), ("delete", "patient", "rob")
    )
    rekeying.rekey_records(spark, folder, requests_df)
    model = deletion.delete_records(spark, folder, requests_df)
    unchanged_tables = [
        name for name in TABLES if model.path(name) == clinic.path(name)
    ]
    assert unchanged_tables == ["organizations", "payers", "providers"]
    assert collect_tuples(model[QUARANTINE], "source_id") == [("nameless",)]


def test_rolling_update_preserves_keys_and_logs_every_change(spark, landing):
    folder = landing(
        patients=[{"id": name} for name in ("ann", "gone", "new")],
        organizations=[{"id": "north", "org_name": "North"}],
        providers=[{"id": "doc", "organization": "north"}],
        encounters=[
            encounter("2016", "ann", "2016-06-01T08:00:00", organization="north"),
            encounter("2017", "ann", provider="doc"),
            encounter("2018", "ann", "2018-06-01T08:00:00"),
            encounter("last", "gone", "2016-06-01T08:00:00", -1),
            encounter("first", "new", "2018-06-01T08:00:00", -1),
        ],
        conditions=[
            *(
                diagnosis("ann", "Flu", encounter=visit_id)
                for visit_id in ("2016", "2017", "2018", None, None)
            ),
            *(diagnosis(name, "Flu") for name in ("gone", "new")),
        ],
    )
    layer = Layer.scratch(spark, "model")
    study = open_study(spark, folder)
    previous = publish_model(open_study(spark, folder, PREVIOUS_WINDOW), layer)
    updated = rolling.update_model(layer, study)
    change_log = collect_tuples(updated[rolling.CHANGE_LOG])

    visit_changes = {"2016": "deleted", "2017": "unchanged", "2018": "inserted"}
    patient_changes = {"ann": "unchanged", "gone": "deleted", "new": "inserted"}
    assert Counter(row[:3] for row in change_log) == {
        **{
            (name, *change): 1
            for name in ("encounters", "appointments")
            for change in visit_changes.items()
        },
        **{
            (name, *change): 1
            for name in ("patients", "conditions")
            for change in patient_changes.items()
        },
        ("conditions", "ann", "unchanged"): 3,
        ("conditions", "ann", "updated"): 2,
        ("organizations", "north", "deleted"): 1,
        ("providers", "doc", "updated"): 1,
    }
    for name, table in TABLES.items():
        old_keys, new_keys = (
            {key for (key,) in collect_tuples(m[name], table.key)}
            for m in (previous, updated)
        )
        assert {row[3:] for row in change_log if row[0] == name} == {
            (key if key in old_keys else None, key if key in new_keys else None)
            for key in old_keys | new_keys
        }
        assert all(key > max(old_keys) for key in new_keys - old_keys)

    rerun = rolling.update_model(layer, study)
    assert all(
        collect_rows(rerun[name]) == collect_rows(updated[name]) for name in TABLES
    )


def test_rolling_update_matches_full_rebuild(spark, awkward, awkward_model):
    layer = Layer.scratch(spark, "model")
    publish_model(open_study(spark, awkward, PREVIOUS_WINDOW), layer)
    updated = rolling.update_model(layer, open_study(spark, awkward))

    def collect_with_source_ids(model: Release, name: str) -> list[dict]:
        df = model[name].drop(TABLES[name].key)
        for foreign_key in TABLES[name].links:
            parent = TABLES[foreign_key.parent]
            parent_ids_df = model[foreign_key.parent].select(*parent.identifiers)
            df = df.join(parent_ids_df, foreign_key.column, "left").drop(parent.key)
        return collect_rows(df)

    for name in TABLES:
        assert collect_with_source_ids(updated, name) == collect_with_source_ids(
            awkward_model, name
        ), name


def test_supplements_are_linked_by_key_or_quarantined(spark, landing, clinic):
    lines = [
        "header",
        *[",,bob,a1,7,Nuts"] * 2,
        ",,ann,reversed,7,Bees",
        ",,ann,a1,7",
        ",,eve,a1",
    ]
    allergies = [
        {"line_no": n, "dataset": "allergies", "line_text": line}
        for n, line in enumerate(lines, 1)
    ]
    staged = LandingZone(spark, landing(extract_lines=allergies)).staged
    release = supplements.publish_supplements(
        staged, clinic, Layer.scratch(spark, "supplements")
    )
    records_df = supplements.union_supplement_records(release, clinic)
    assert collect_tuples(records_df, "patient_source_id", "encounter_source_id") == [
        ("ann", None),
        *[("bob", "a1")] * 2,
    ]
    rejected = collect_tuples(release[QUARANTINE], "patient_source_id", "broken_rule")
    assert rejected == [("ann", "missing_description")]


def test_rekeying_propagates_changes_and_reports_rejected_requests(
    spark, clinic, request_table
):
    requests_df = request_table(
        ("rekey", "payer", "fund", "superseded"),
        ("rekey", "payer", "fund", "trust"),
        ("rekey", "patient", "ann", "bob"),
        ("rekey", "patient", "bob", "rob"),
        ("rekey", "encounter", "a1", "same"),
        ("rekey", "encounter", "b1", "same"),
        ("rekey", "patient", "never seen", "rob"),
    )
    model = rekeying.rekey_records(spark, clinic.layer.folder, requests_df)
    assert collect_tuples(model[rekeying.REKEY_DECISIONS], "source_id", "refusal") == [
        ("a1", "contested"),
        ("ann", "id_in_use"),
        ("b1", "contested"),
        ("bob", None),
        ("fund", None),
    ]
    assert collect_tuples(model["medications"], "payer_source_id") == [("trust",)]
    joined_df = model["encounters"].join(model["patients"], "patient_id")
    patient_by_encounter = dict(
        collect_tuples(joined_df, "encounter_source_id", "patient_source_id")
    )
    assert patient_by_encounter == {"a1": "ann", "b1": "rob"}
    assert model.path("encounters") == clinic.path("encounters")


def test_interrupted_update_leaves_model_unchanged(
    spark, clinic, request_table, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(DraftRelease, "publish", raise_interrupted)
    requests_df = request_table(
        ("delete", "patient", "ann"), ("rekey", "patient", "bob", "rob")
    )
    for operation in (deletion.delete_records, rekeying.rekey_records):
        with pytest.raises(InterruptedError):
            operation(spark, clinic.layer.folder, requests_df)
    patients_df = clinic.layer.current()["patients"]
    assert collect_tuples(patients_df, "patient_source_id") == [("ann",), ("bob",)]
