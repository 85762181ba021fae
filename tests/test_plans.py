"""Tests for the physical plan properties that determine whether the queries scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, nullif, spark_partition_id

from carelake.catalog import all_queries
from carelake.operators import joins, nesting, sequences
from carelake.plans.documents.assembly import find_documents, flat_history
from carelake.plans.documents.jobs import build_documents_from_landing, read_documents
from carelake.plans.model.build import write_model_from_landing
from carelake.plans.model.schema import StoredModel
from carelake.plans.operations.queries import department_utilization
from carelake.plans.operations.workload import provider_daily_workload
from carelake.plans.population import facilities, queries
from carelake.plans.population.views import DocumentPopulation
from carelake.sources.layers import Layer
from tests.comparison import get_physical_plan, recorded_plans, collect_rows
from tests.hospital import encounter


@pytest.fixture(autouse=True)
def large_tables(settings):
    """Disable auto-broadcast to simulate large tables, and avoid truncating scan metadata."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        "check_references",
        "cost_by_segment",
        "dashboard_alerts",
        "diagnosis_cost_drivers",
        "facility_peak_load",
        "operational_metrics",
        "patient_history",
        "payer_coverage_mix",
        "provider_workload",
        "read_csv_extracts",
        "readmission_rates",
        "top_conditions",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, awkward, query):
    plan = get_physical_plan(all_queries()[query](spark, awkward))
    assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange", plan)


def get_broadcast_join_keys(spark, settings, query: str, folder: str) -> str:
    """Return a query's broadcast join keys when every table is under the broadcast threshold."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    with recorded_plans() as plans:
        plans.append(get_physical_plan(all_queries()[query](spark, folder)))
    return " ".join(re.findall(r"BroadcastHashJoin \[(.*?)\]", "".join(plans)))


def test_reports_broadcast_lookup_tables_but_not_patients(spark, awkward, settings):
    join_keys = get_broadcast_join_keys(
        spark, settings, "export_ordered_reports", awkward
    )
    assert "provider_id" in join_keys and "patient" not in join_keys


def test_fhir_export_does_not_broadcast_patients_or_encounters(
    spark, awkward, settings
):
    join_keys = get_broadcast_join_keys(
        spark, settings, "export_fhir_resources", awkward
    )
    assert "org_id" in join_keys and not re.search("patient|encounter", join_keys)


def test_rolling_update_resolves_old_and_new_encounters_in_one_join(spark, awkward):
    with recorded_plans() as plans:
        all_queries()["roll_model_forward"](spark, awkward)
    condition_plans = [plan for plan in plans if "raw_conditions" in plan]
    # One join builds the previous model, and one performs the rolling update.
    assert sum(plan.count("Join [encounter_id") for plan in condition_plans) == 2


def test_encounter_columns_are_pruned_and_parsed_once(spark, awkward):
    plan = get_physical_plan(department_utilization(spark, awkward))
    assert re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan)) == [
        "id,start_time,stop_time,patient,encounterclass",
        "id",
    ]
    assert plan.count("as timestamp_ntz") == 2
    # Two shuffles each for encounters and patients (deduplicate, join), plus one to aggregate.
    assert plan.count("Exchange") == 5


@pytest.mark.parametrize(
    "query", ["department_utilization", "cost_distribution", "risk_scores"]
)
def test_duplicates_are_combined_before_any_shuffle(spark, landing, settings, query):
    settings({"spark.sql.adaptive.enabled": "false"})
    folder = landing(
        patients=[{"id": "ann"}] * 1000, encounters=[encounter("visit", "ann")] * 1000
    )
    result_df = all_queries()[query](spark, folder)
    result_df.collect()

    def count_shuffled_rows(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffled_rows(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    assert 0 < count_shuffled_rows(result_df._jdf.queryExecution().executedPlan()) < 20


def test_patient_reports_scan_each_table_once(spark, awkward):
    plan = get_physical_plan(queries.chronic_burden(spark, awkward))
    assert plan.count("FileScan") == 3
    assert "TakeOrderedAndProject(limit=10" in plan and "Window" not in plan


@pytest.mark.parametrize("query", ["check_references", "check_unique_keys"])
def test_key_checks_do_not_read_timestamp_columns(spark, awkward, query):
    assert "_time" not in get_physical_plan(all_queries()[query](spark, awkward))


def test_document_scans_prune_nested_columns_and_push_down_id_filter(spark, awkward):
    pages_df = read_documents(spark, build_documents_from_landing(spark, awkward))
    assert (
        "ReadSchema: struct<encounters:array<struct<providers:struct<organization:string>,"
        "financial:struct<total_claim_cost:decimal(14,2)>>>>"
    ) in get_physical_plan(facilities.facility_costs(DocumentPopulation(pages_df)))
    assert "EqualTo(_id,pat0)" in get_physical_plan(find_documents(pages_df, ["pat0"]))


@pytest.mark.parametrize(
    "query", ["build_relational_model", "operational_metrics", "diagnosis_cost_drivers"]
)
def test_encounter_extract_is_scanned_once(spark, awkward, query):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(all_queries()[query](spark, awkward)))
    assert sum(plan.count("raw_encounters") for plan in plans) == 1


def test_lookups_use_predicate_pushdown_and_partition_pruning(spark, awkward):
    model = StoredModel(
        Layer(spark, write_model_from_landing(spark, awkward)).current()
    )
    history_df = flat_history(model, ["pat1"])
    for predicate in (
        r"EqualTo\(patient_source_id,",
        r"EqualTo\(patient_id,",
        r"In\(encounter_id,",
    ):
        assert re.search(
            rf"PushedFilters: \[.*{predicate}", get_physical_plan(history_df)
        )
    assert collect_rows(history_df) == collect_rows(
        flat_history(model).filter("patient_source_id = 'pat1'")
    )

    date_range = date(2017, 5, 29), date(2017, 6, 4)
    provider_df = provider_daily_workload(model, *date_range, "pro0")
    assert re.search(
        r"PartitionFilters: .*2017-05.*2017-06.*EqualTo\(provider_id,",
        get_physical_plan(provider_df),
    )
    all_providers_df = provider_daily_workload(model, *date_range)
    assert collect_rows(provider_df) == collect_rows(
        all_providers_df.filter("provider_source_id = 'pro0'")
    )


def test_skewed_key_is_spread_across_partitions(spark, settings, monkeypatch):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    monkeypatch.setattr(sequences, "MAX_ROWS_PER_WINDOW", 200)
    range_df = spark.range(30_000, numPartitions=64)
    skewed_df = range_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS at", "1 AS entry"
    )
    parents_df = skewed_df.select("key").distinct()

    def get_max_partition_size(df, weight="1") -> int:
        sizes = df.groupBy(spark_partition_id()).agg(expr(f"sum({weight})")).collect()
        assert sum(size for _, size in sizes) == 30_000
        return max(size for _, size in sizes)

    assert (
        get_max_partition_size(sequences.with_group_position(skewed_df, "key", ["at"]))
        < 3000
    )
    null_skewed_df = skewed_df.withColumn("key", nullif("key", lit(0)))
    assert (
        get_max_partition_size(
            joins.lookup_optional(null_skewed_df, spark.range(9).toDF("key"), "key")
        )
        < 3000
    )
    skewed_keys = sequences.find_skewed_keys(skewed_df, "key", 200)
    pages_df = nesting.nest_paginated(
        parents_df, {"entries": skewed_df}, "key", skewed_keys, 200
    )
    assert get_max_partition_size(pages_df, "size(entries)") < 3000
