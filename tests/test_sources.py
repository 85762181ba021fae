"""Tests for CSV ingestion and layer publishing. The malformed lines are synthetic."""

import csv
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from carelake.plans.staging import jobs, queries
from carelake.session import get_shared_folder
from carelake.sources.csv_files import read_extract
from carelake.sources.extracts import EXTRACTS
from carelake.sources.landing import LandingZone
from carelake.sources.layers import Layer
from tests.comparison import collect_rows, collect_tuples


def make_allergy_lines(lines: list[str]) -> list[dict]:
    return [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "dataset": "allergies",
            "line_text": line,
        }
        for line_no, line in enumerate(["header", *lines], 1)
    ]


def test_parser_round_trips_csv_writer_output(spark, landing):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\é#\t', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 13))
        ]
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records[:1500])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records[1500:])
    folder = landing(extract_lines=make_allergy_lines(buffer.getvalue().splitlines()))

    result = collect_tuples(
        queries.read_csv_extracts(spark, folder), "line_no", "fields", "shape"
    )
    for (_, fields, shape), record in zip(result, records, strict=True):
        assert fields == [field or None for field in (record + [""] * 6)[:6]]
        assert shape == (
            "ok" if len(record) == 6 else "short" if len(record) < 6 else "long"
        )


def test_malformed_quoting_does_not_drop_rows(spark, landing, tmp_path):
    malformed_lines = [
        '2017-01-01,"open,p',
        'a"b,c',
        '"a"b",c',
        '"',
        "2018-01-01,,p,e,1,fine",
    ]
    folder = landing(extract_lines=make_allergy_lines(malformed_lines))
    jobs.export_extracts(spark, folder, str(tmp_path))
    assert len(queries.stage_allergies(spark, folder).collect()) == len(malformed_lines)
    assert len(read_extract(spark, str(tmp_path), "allergies").collect()) == len(
        malformed_lines
    )


def test_single_file_extract_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "payer_transitions.csv").write_bytes(
        b"A,B\r\np,1,2,y,NULL,extra\r\n\r\n\\N,3\r\n"
    )
    assert collect_tuples(read_extract(spark, str(tmp_path), "payer_transitions")) == [
        ("\\N", "3", None, None, None),
        ("p", "1", "2", "y", "NULL"),
    ]


def test_whitespace_lines_and_multiline_fields_parse_by_default(spark, tmp_path):
    files = dict.fromkeys(EXTRACTS, "header\n") | {
        "payer_transitions": 'header\n   \nann,1,2,fund,"two\n\n""lines"""\n\nbob\n',
        "careplans": 'header\n"a\nb",,,ann\n \n',
        "imaging_studies": "header\n  \n\nscan,,ann\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    staged = jobs.load_staging(spark, str(tmp_path), f"{tmp_path}/staging")
    assert collect_tuples(staged["payer_transitions"], "patient", "ownership") == [
        ("   ", None),
        ("ann", 'two\n\n"lines"'),
        ("bob", None),
    ]
    assert collect_tuples(staged["careplans"], "id", "patient") == [
        (" ", None),
        ("a\nb", "ann"),
    ]
    assert collect_tuples(staged["imaging_studies"], "id", "patient") == [
        ("  ", None),
        ("scan", "ann"),
    ]

    (tmp_path / "patients.csv").write_text('header\n"two\nlines"\nstray"quote\n')
    with pytest.raises(ValueError, match="multiline"):
        read_extract(spark, str(tmp_path), "patients")


def test_staging_from_csv_matches_staging_from_landing_tables(spark, awkward, tmp_path):
    jobs.export_extracts(spark, awkward, f"{tmp_path}/csv")
    for _ in range(2):
        jobs.load_staging(spark, f"{tmp_path}/csv", f"{tmp_path}/staging")
    staged = Layer(spark, f"{tmp_path}/staging").current()
    expected = LandingZone(spark, awkward).staged
    for name in EXTRACTS:
        assert collect_rows(staged[name]) == collect_rows(expected[name]), name


def test_gzip_extracts_are_fully_staged_into_zstd_tables(spark, awkward, tmp_path):
    jobs.export_extracts(spark, awkward, f"{tmp_path}/csv", gzip=True)
    staged = jobs.load_staging(spark, f"{tmp_path}/csv", f"{tmp_path}/staging")
    assert {file.suffix for file in tmp_path.glob("csv/*/part-*")} == {".gz"}
    assert {file.suffixes[-2] for file in tmp_path.glob("staging/*/*/part-*")} == {
        ".zstd"
    }
    for name, expected_df in LandingZone(spark, awkward).staged.items():
        assert collect_rows(staged[name]) == collect_rows(expected_df), name


def test_publish_replaces_all_tables_without_deleting_files(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        layer.current()
    first_release = layer.publish({"a": spark.range(1), "b": spark.range(2)})
    layer.publish({"a": spark.range(3)})
    assert {name: df.count() for name, df in layer.current().items()} == {"a": 3}
    assert first_release["b"].count() == 2


def test_superseded_paths_exclude_carried_over_tables_and_open_drafts(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    first_release = layer.publish({"kept": spark.range(1), "replaced": spark.range(1)})
    revision = layer.revise()
    revision.carry_over(["kept"])
    revision.write("replaced", spark.range(2))
    revision.publish()
    layer.draft().write("unfinished", spark.range(1))
    assert layer.superseded() == [
        f"{tmp_path}/_releases/0000000001.json",
        first_release.path("replaced"),
    ]


def test_failed_publish_preserves_previous_release(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.publish({"a": spark.range(1)})
    failing_df = spark.range(4).filter(assert_true(col("id") < 3, "bad row").isNull())
    with pytest.raises(Exception, match="bad row"):
        layer.publish({"a": spark.range(5), "b": failing_df})
    assert layer.current()["a"].count() == 1


def test_only_one_concurrent_draft_is_published(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    first_draft = layer.draft()
    second_draft = layer.draft()
    first_draft.publish(author="first")
    with pytest.raises(FileExistsError):
        second_draft.publish(author="second")
    assert layer.current().properties == {"author": "first"}


def test_shared_folder_uses_checkpoint_dir_with_warehouse_fallback():
    def make_fake_session(conf: dict[str, str]) -> SimpleNamespace:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    warehouse_conf = {"spark.sql.warehouse.dir": "/warehouse"}
    assert (
        get_shared_folder(
            make_fake_session(warehouse_conf | {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    assert (
        get_shared_folder(make_fake_session(warehouse_conf))
        == "/warehouse/carelake-scratch"
    )
