"""Apply source id changes to the model and resolve chains of successive changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from carelake.operators.chains import resolve_chains
from carelake.operators.joins import lookup, lookup_optional, union_all
from carelake.plans.model.build import (
    QUARANTINE,
    apply_storage_layout,
    get_inherited_properties,
)
from carelake.plans.model.schema import ENTITY_TO_TABLE, TABLES
from carelake.plans.model.validation import (
    key_and_link_violations,
    require_no_violations,
)
from carelake.session import checkpoint
from carelake.sources.layers import Layer, Release

REKEY_DECISIONS = "rekey_decisions"


def rekey_records(
    spark: SparkSession, model_folder: str, requests: DataFrame
) -> Release:
    """Apply all ``rekey`` requests in one batch and publish the model with a decision log.

    Foreign keys that reference a surrogate key remain valid, so only tables that contain a changed
    source id column are rewritten.
    """
    draft = Layer(spark, model_folder).revise()
    model = draft.base
    draft.carry_over(model)
    draft.write(REKEY_DECISIONS, validate_id_changes(model, requests))

    updated_tables: dict[str, DataFrame] = {}
    accepted_changes = draft[REKEY_DECISIONS].filter(isnull("refusal"))
    for (entity,) in accepted_changes.select("entity").distinct().collect():
        column = TABLES[ENTITY_TO_TABLE[entity]].source_id
        changes = accepted_changes.filter(col("entity") == entity)
        for name in TABLES:
            if column in (
                TABLES[name].source_id,
                *(fk.column for fk in TABLES[name].links),
            ):
                updated_tables[name] = apply_storage_layout(
                    replace_ids(model[name], column, changes), TABLES[name]
                )
    if updated_tables and QUARANTINE in model:
        updated_tables[QUARANTINE] = _rekey_quarantine(
            model[QUARANTINE], accepted_changes
        )
    draft.write_all(updated_tables)

    source_id_columns = [TABLES[name].source_id for name in ENTITY_TO_TABLE.values()]
    require_no_violations(key_and_link_violations(draft, source_id_columns))
    return draft.publish(**get_inherited_properties(model))


def get_latest_id_changes(requests: DataFrame) -> DataFrame:
    """Return the latest requested ``new_source_id`` for each ``entity`` and ``source_id``."""
    has_both_ids = isnotnull("source_id") & isnotnull("new_source_id")
    return (
        requests.filter((col("request_kind") == "rekey") & has_both_ids)
        .groupBy("entity", "source_id")
        .agg(max_by("new_source_id", "request_id").alias("new_source_id"))
    )


def validate_id_changes(
    model: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Return the latest change per id in the model, with its ``key`` and any ``refusal`` reason.

    A change is rejected as ``id_in_use`` if its table already contains the new id, and as
    ``contested`` if another change targets the same new id.
    """
    existing_ids = union_all(
        model[name]
        .select(lit(entity), *TABLES[name].identifiers)
        .toDF("entity", "key", "source_id")
        for entity, name in ENTITY_TO_TABLE.items()
    )
    changes = checkpoint(
        get_latest_id_changes(requests).join(existing_ids, ["entity", "source_id"])
    )
    ids_in_use = existing_ids.toDF("entity", "holder", "new_source_id")
    rejection_reason = when(isnotnull("holder"), "id_in_use").when(
        col("count") > 1, "contested"
    )
    decisions = (
        changes.groupBy("entity", "new_source_id")
        .count()
        .join(ids_in_use, ["entity", "new_source_id"], "left")
        .select("entity", "new_source_id", rejection_reason.alias("refusal"))
    )
    return lookup(changes, decisions, "entity", "new_source_id").select(
        "entity", "source_id", "new_source_id", "key", "refusal"
    )


def replace_ids(df: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """Replace ids in ``column`` using the ``source_id`` to ``new_source_id`` map in ``changes``."""
    id_mapping = changes.select(col("source_id").alias(column), "new_source_id")
    joined = lookup_optional(df, id_mapping, column)
    return joined.withColumn(column, coalesce("new_source_id", column)).select(
        *df.columns
    )


def summarize_rekey_impact(model: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that have or reference the new id, per applied change and table."""
    tables = {name: model[name] for name in TABLES}
    accepted_changes = model[REKEY_DECISIONS].filter(isnull("refusal"))
    change_columns = ("entity", "source_id", "new_source_id")
    affected_dfs = []
    for entity, parent in ENTITY_TO_TABLE.items():
        changes = accepted_changes.filter(col("entity") == entity)
        affected_dfs.append(
            changes.select(*change_columns, lit(parent).alias("table_name"))
        )
        for name, spec in TABLES.items():
            for column in (fk.column for fk in spec.links if fk.parent == parent):
                parent_column = (
                    "key" if column == TABLES[parent].key else "new_source_id"
                )
                parent_keys = changes.select(
                    *change_columns, col(parent_column).alias(column)
                )
                child_rows = lookup(
                    tables[name].select(column), parent_keys, column, how="inner"
                )
                affected_dfs.append(
                    child_rows.select(*change_columns, lit(name).alias("table_name"))
                )
    return (
        union_all(affected_dfs)
        .groupBy(*change_columns, "table_name")
        .agg(count("*").alias("num_rows"))
    )


def resolve_final_ids(requests: DataFrame, entity: str = "patient") -> DataFrame:
    """Resolve each changed id to its final id, flagging chains that run into a cycle."""
    changes = get_latest_id_changes(requests.filter(col("entity") == entity))
    edges = changes.select("source_id", "new_source_id").toDF("source", "target")
    return resolve_chains(edges).toDF("source_id", "final_source_id", "hops", "loops")


def _rekey_quarantine(quarantine: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Update patient ids in quarantined rows so that later delete requests still match them."""
    return replace_ids(
        quarantine,
        "patient_source_id",
        accepted_changes.filter(col("entity") == "patient"),
    )
