"""Test line deduplication against exact distinct site counts."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from carelake.llm import definitions
from carelake.llm.__main__ import main
from carelake.llm.boilerplate import find_cross_site_lines, remove_boilerplate
from tests.comparison import collect_rows, collect_tuples
from tests.llm.corpus import (
    assert_matches,
    assert_columns_preserved,
    doc,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("built_in_functions_only")


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        doc(1, "footer\nfirst\n\nfooter\npair", source="a"),
        doc(2, "pair\n  footer\r\n\nsecond", source="b"),
        doc(3, "footer", source=None),
        doc(4, "refrain\n" * 50, source="c"),
        *[doc(5, "Footer\npair", source="a")] * 3,
        doc(6, "\n".join(f"footer\nline {n}" for n in range(30_000))),
    ]
    assert collect_tuples(
        remove_boilerplate(table(spark, rows), min_sites=3),
        "doc_id",
        "text",
        "n_removed",
    ) == [
        (1, "first\n\npair", 2),
        (2, "pair\n\nsecond", 1),
        (3, "", 1),
        (4, "refrain\n" * 50, 0),
        *[(5, "Footer\npair", 0)] * 3,
        (6, "\n".join(f"line {n}" for n in range(30_000)), 30_000),
    ]


def test_exact_recount_corrects_low_precision_sketches(spark):
    lines_df = spark.range(1, 900, 3).select(
        col("id").alias("line_hash"), explode(sequence(lit(1), "id")).alias("site")
    )
    lines_df = lines_df.withColumn("site_hash", xxhash64("line_hash", "site"))
    shared_lines = collect_rows(
        find_cross_site_lines(lines_df.union(lines_df), min_sites=400, sketch_bits=7)
    )
    assert [row["line_hash"] for row in shared_lines] == list(range(400, 900, 3))
    assert all(
        row["n_sites"] == row["line_hash"] for row in shared_lines if row["exact"]
    )
    assert any(
        row["n_sites"] != row["line_hash"] for row in shared_lines if not row["exact"]
    )


def test_edge_case_rows_are_unchanged(spark):
    docs_df = table(spark, make_edge_case_documents())
    cleaned_df = remove_boilerplate(with_conflicting_columns(docs_df))
    assert_columns_preserved(
        cleaned_df, collect_rows(cleaned_df), "n_lines", "n_removed"
    )
    assert collect_tuples(cleaned_df, *docs_df.columns) == collect_tuples(docs_df)
    assert remove_boilerplate(table(spark, [])).isEmpty()


def test_cli_output_matches_sql_definition(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.01"
    main(["cross_site_line_dedup", str(folder), f"{tmp_path}/cleaned"])
    result_df = spark.read.parquet(f"{tmp_path}/cleaned")
    assert_matches(result_df, definitions.CROSS_SITE_LINE_DEDUP_SQL, folder)
