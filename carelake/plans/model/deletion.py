"""Delete records from the model and cascade the deletes to dependent rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, inline, isnotnull, lit, when

from carelake.functions.numbers import total
from carelake.functions.records import alias_columns
from carelake.functions.text import map_values
from carelake.operators.joins import (
    drop_matching,
    keep_matching,
    lookup,
    lookup_optional,
)
from carelake.operators.literals import nested_literal, single_row_df
from carelake.plans.model.build import (
    QUARANTINE,
    apply_storage_layout,
    get_inherited_properties,
    write_with_layout,
)
from carelake.plans.model.schema import ENTITY_TO_TABLE, TABLES
from carelake.plans.model.validation import (
    key_and_link_violations,
    require_no_violations,
)
from carelake.session import run_concurrently, scratch_table
from carelake.sources.layers import Layer, Release

DELETION_SUMMARY = "deletion_summary"
DELETION_SUMMARY_SCHEMA = (
    "table_name: string, rows_deleted: bigint, rows_left: bigint, links_nulled: bigint"
)


def delete_records(
    spark: SparkSession, model_folder: str, requests: DataFrame
) -> Release:
    """Apply all ``delete`` requests in one batch and publish the updated model with a summary.

    Deletes cascade through required foreign keys, while optional foreign keys are set to null.
    Duplicate and unmatched requests are ignored, so the operation is idempotent. Tables that no
    request can affect are not rewritten, and only the deleted entities' rows are removed from the
    quarantine table.
    """
    draft = Layer(spark, model_folder).revise()
    model = draft.base
    draft.carry_over(TABLES)
    keys_to_delete = {
        name: df
        for name, df in find_parent_keys_to_delete(model, requests).items()
        if df.count()
    }

    def apply_deletes(name: str) -> dict[str, int]:
        spec = TABLES[name]
        if keys_to_delete.keys().isdisjoint([name, *(fk.parent for fk in spec.links)]):
            return {
                "rows_deleted": 0,
                "rows_left": model[name].count(),
                "links_nulled": 0,
            }
        is_retained = ~col("_deleted")
        observation = Observation()
        # Observe in the write stage, where Spark counts each task's metrics exactly once.
        marked_df = apply_storage_layout(
            mark_deletions(name, model[name], keys_to_delete), spec
        ).observe(
            observation,
            *alias_columns(
                rows_deleted=count_if("_deleted"),
                rows_left=count_if(is_retained),
                links_nulled=total(when(is_retained, col("_links_nulled"))),
            ),
        )
        write_with_layout(
            draft, name, marked_df.filter(is_retained).select(*model[name].columns)
        )
        return observation.get

    metrics_by_table = run_concurrently(
        spark, {name: partial(apply_deletes, name) for name in TABLES}
    )
    summary_rows = [
        {"table_name": name, **metrics} for name, metrics in metrics_by_table.items()
    ]
    summary_df = single_row_df(
        spark,
        tables=nested_literal(
            summary_rows, f"array<struct<{DELETION_SUMMARY_SCHEMA}>>"
        ),
    )
    draft.write(DELETION_SUMMARY, summary_df.select(inline("tables")))
    if QUARANTINE in model:
        draft.write(
            QUARANTINE, _exclude_deleted_from_quarantine(model[QUARANTINE], requests)
        )
    require_no_violations(key_and_link_violations(draft))
    return draft.publish(**get_inherited_properties(model))


def find_parent_keys_to_delete(
    model: Mapping[str, DataFrame], requests: DataFrame
) -> dict[str, DataFrame]:
    """Return the key and source ID of the rows to delete from each parent table.

    The results are materialized so that Spark knows their size and can broadcast them when small.
    """
    delete_requests = requests.filter(col("request_kind") == "delete")

    def find_requested_keys(entity: str) -> DataFrame:
        spec = TABLES[ENTITY_TO_TABLE[entity]]
        source_ids = (
            delete_requests.filter(col("entity") == entity)
            .select("source_id")
            .distinct()
        )
        matched_df = keep_matching(
            model[ENTITY_TO_TABLE[entity]],
            source_ids.toDF(spec.source_id),
            spec.source_id,
        )
        return scratch_table(matched_df.select(*spec.identifiers))

    keys_to_delete = run_concurrently(
        requests.sparkSession,
        {
            name: partial(find_requested_keys, entity)
            for entity, name in ENTITY_TO_TABLE.items()
        },
    )
    orphaned_encounters = keep_matching(
        model["encounters"], keys_to_delete["patients"], "patient_id"
    )
    encounter_keys = keys_to_delete["encounters"].union(
        orphaned_encounters.select(*TABLES["encounters"].identifiers)
    )
    return keys_to_delete | {"encounters": scratch_table(encounter_keys.distinct())}


def mark_deletions(
    name: str, df: DataFrame, keys_to_delete: Mapping[str, DataFrame]
) -> DataFrame:
    """Null out optional foreign keys to deleted rows and add ``_deleted`` and ``_links_nulled``."""
    spec = TABLES[name]
    is_deleted = lit(False)
    num_nulled = lit(0)
    fk_updates = {}

    def build_delete_flags(table_name: str, key_column: str) -> DataFrame:
        return keys_to_delete[table_name].select(
            key_column, lit(True).alias(f"_doomed_{key_column}")
        )

    if name in keys_to_delete:
        df = lookup(df, build_delete_flags(name, spec.key), spec.key)
        is_deleted = isnotnull(f"_doomed_{spec.key}")
    for fk in (fk for fk in spec.links if fk.parent in keys_to_delete):
        join_fn = lookup if fk.required else lookup_optional
        df = join_fn(df, build_delete_flags(fk.parent, fk.column), fk.column)
        is_parent_deleted = isnotnull(f"_doomed_{fk.column}")
        if fk.required:
            is_deleted |= is_parent_deleted
        else:
            num_nulled += is_parent_deleted.cast("int")
            fk_updates[fk.column] = when(~is_parent_deleted, col(fk.column))
    return df.withColumns(
        {"_deleted": is_deleted, "_links_nulled": num_nulled, **fk_updates}
    )


def _exclude_deleted_from_quarantine(
    quarantine_df: DataFrame, requests: DataFrame
) -> DataFrame:
    table_name = map_values(col("entity"), ENTITY_TO_TABLE).alias("table_name")
    delete_requests = requests.filter(col("request_kind") == "delete").select(
        table_name, "source_id"
    )
    deleted_patient_ids = (
        delete_requests.filter(col("table_name") == "patients")
        .select("source_id")
        .distinct()
    )
    filtered_df = drop_matching(
        quarantine_df,
        deleted_patient_ids.toDF("patient_source_id"),
        "patient_source_id",
    )
    retained_df = filtered_df.join(
        delete_requests, ["table_name", "source_id"], "left_anti"
    )
    return retained_df.select(*quarantine_df.columns)
