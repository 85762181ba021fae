"""Test the files exported to downstream systems by reading them without Spark."""

import csv
from collections.abc import Iterator
from pathlib import Path

from carelake.plans.exchange.fhir import publish_resources
from carelake.plans.model.study import open_study
from carelake.plans.operations import jobs
from carelake.sources.layers import Layer
from tests.comparison import assert_matches_sql
from tests.test_documents import read_json_lines


def elements(value: object, name: str = "") -> Iterator[tuple[str, object]]:
    yield name, value
    if isinstance(value, dict):
        for key, child in value.items():
            yield from elements(child, key)
    elif isinstance(value, list):
        for child in value:
            yield from elements(child)


def test_fhir_resources_have_no_empty_elements_or_dangling_references(
    spark, awkward, tmp_path
):
    export = publish_resources(open_study(spark, awkward), Layer(spark, str(tmp_path)))
    resources = [
        resource for name in export for resource in read_json_lines(export, name)
    ]
    resource_keys = {
        f"{resource['resourceType']}/{resource['id']}" for resource in resources
    }
    assert len(resource_keys) == len(resources)
    assert not [
        name for name, value in elements(resources) if value in (None, "", [], {})
    ]

    references = {value for name, value in elements(resources) if name == "reference"}
    assert references <= resource_keys
    assert {reference.partition("/")[0] for reference in references} == {
        "Patient",
        "Organization",
        "Practitioner",
        "Encounter",
    }


def test_report_rows_are_globally_sorted_across_part_files(
    spark, awkward, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    study = open_study(spark, awkward)
    export = jobs.export_ordered_reports(
        study, study.window, Layer(spark, str(tmp_path))
    )
    files = sorted(Path(export.path("provider_daily_workload")).glob("*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]
    sort_keys = [(row["provider_source_id"], row["appt_date"]) for row in rows]
    assert (
        len(files) > 1 and sort_keys == sorted(sort_keys) and "avg_minutes" in rows[0]
    )
    assert_matches_sql(
        jobs.read_exported_lines(export), "export_ordered_reports", awkward
    )
