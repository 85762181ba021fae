"""Update a stored model to a new study window, preserving the surrogate keys of retained rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from carelake.functions.records import alias_columns, record
from carelake.functions.text import digest
from carelake.operators.joins import lookup, disable_broadcast, union_all
from carelake.operators.sequences import join_by_occurrence
from carelake.plans.model import build
from carelake.plans.model.schema import MONTH_COLUMN, TABLES, ForeignKey
from carelake.plans.model.study import Study
from carelake.plans.model.validation import find_model_violations, require_no_violations
from carelake.session import run_concurrently, scratch_table
from carelake.sources.layers import Layer, Release
from carelake.window import StudyWindow

CHANGE_LOG = "change_log"

# By default to_json truncates timestamps to milliseconds, which could hide a change.
MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Tables = Mapping[str, DataFrame]


def roll_model(
    spark: SparkSession, staging_folder: str, model_folder: str, window: StudyWindow
) -> Release:
    """Update the model to ``window`` using the current staging release; see ``update_model``."""
    return update_model(
        Layer(spark, model_folder),
        Study(Layer(spark, staging_folder).current(), window),
    )


def update_model(layer: Layer, study: Study) -> Release:
    """Publish the model of ``study`` as the next release, with a change log of all old and new rows.

    Retained rows keep their surrogate keys and inserted rows get keys above any previously used in
    their table, so downstream layers can apply the log. The update is idempotent: rerunning it with
    the same study changes no rows.
    """
    study, draft = study.with_stored_cohort(), layer.revise()
    previous_release = draft.base
    properties = build.get_inherited_properties(draft.base)
    last_keys, changes_by_table = dict(properties.get("last_keys", {})), {}

    def update_table(name: str) -> DataFrame:
        spec = TABLES[name]
        (max_key,) = previous_release[name].agg(F.max(spec.key)).first()
        last_keys[name] = max(max_key or 0, last_keys.get(name, 0))
        old_df = previous_release[name].drop(MONTH_COLUMN)
        if len(spec.identifiers) > 1:
            matched_df = _match_rows_by_id(
                name, old_df, build.build_table_with_foreign_keys(study, name, draft)
            )
        else:
            matched_df = _match_rows_by_content(name, old_df, study, changes_by_table)
        changes = _materialize_changes(name, matched_df, last_keys[name])
        new_df = changes.filter(isnotnull("new_key")).select(
            col("new_key").alias(spec.key), "row.*"
        )
        build.write_with_layout(draft, name, build.apply_storage_layout(new_df, spec))
        return changes

    for level in build.group_tables_by_dependency(TABLES):
        changes_by_table |= run_concurrently(
            layer.spark, {name: partial(update_table, name) for name in level}
        )
    run_concurrently(
        layer.spark,
        {
            "log": lambda: draft.write(CHANGE_LOG, _build_change_log(changes_by_table)),
            "quarantine": partial(build.write_quarantine, study, draft),
            "validate": lambda: require_no_violations(find_model_violations(draft)),
        },
    )
    return draft.publish(
        **properties | {"window": str(study.window), "last_keys": last_keys}
    )


def _match_rows_by_id(name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join old and new rows on their natural key.

    Returns ``old_key``, the new ``row`` as a struct, a ``differs`` flag and ``old_owner``.
    """
    key_column = TABLES[name].key
    owner_column = _get_owner_column(name)
    value_columns = old_df.drop(key_column, owner_column).columns
    row_hash = digest(to_json(struct(*value_columns), MICROSECOND_JSON_OPTIONS))
    old_rows = old_df.select(
        owner_column, *alias_columns(old_key=key_column, old_content=row_hash)
    )
    new_rows = new_df.select(owner_column, *value_columns, lit(True).alias("present"))
    return new_rows.join(old_rows, owner_column, "full").select(
        "old_key",
        *alias_columns(
            row=when(col("present"), struct(*old_df.drop(key_column).columns)),
            differs=row_hash != col("old_content"),
            old_owner=owner_column,
        ),
    )


def _match_rows_by_content(
    name: str, old_df: DataFrame, study: Study, changes_by_table: Tables
) -> DataFrame:
    """Match old and new rows by content, for tables without a natural key.

    New rows are compared using their parents' previous surrogate keys, and duplicates are matched
    one-to-one. Returns the same columns as ``_match_rows_by_id``.
    """
    spec = TABLES[name]
    columns = old_df.drop(spec.key).columns
    foreign_keys = {
        fk.column: fk for fk in spec.links if fk.column == TABLES[fk.parent].key
    }

    def get_parent_key_mapping(fk: ForeignKey) -> DataFrame:
        parent_changes = changes_by_table[fk.parent]
        return (
            parent_changes.filter(isnotnull("new_key"))
            if fk.required
            else parent_changes
        ).selectExpr(
            "owner AS source_id", "new_key AS key", f"old_key AS earlier_{fk.column}"
        )

    new_df = study.select(name, any_patient=True)
    resolved_df = build.resolve_foreign_keys(
        new_df, {fk: get_parent_key_mapping(fk) for fk in foreign_keys.values()}
    )
    match_key = record(
        **{c: f"earlier_{c}" if c in foreign_keys else c for c in columns}
    )
    new_rows = scratch_table(
        resolved_df.select(*alias_columns(was=match_key, links=struct(*foreign_keys)))
    )
    old_rows = old_df.select(*alias_columns(was=struct(*columns), old_key=spec.key))
    row_struct = record(
        **{c: f"links.{c}" if c in foreign_keys else f"was.{c}" for c in columns}
    )
    return join_by_occurrence(old_rows, new_rows, "was").select(
        "old_key",
        *alias_columns(
            row=when(isnotnull("links"), row_struct),
            differs=row_struct != col("was"),
            old_owner=f"was.{_get_owner_column(name)}",
        ),
    )


def _materialize_changes(name: str, matched_df: DataFrame, last_key: int) -> DataFrame:
    """Materialize the matched rows with their ``new_key``, ``change`` type and ``owner``."""
    is_deleted = isnull("row")
    surrogate_key = coalesce("old_key", monotonically_increasing_id() + last_key + 1)
    change_type = (
        when(is_deleted, "deleted")
        .when(isnull("old_key"), "inserted")
        .when(col("differs"), "updated")
        .otherwise("unchanged")
    )
    log_columns = alias_columns(
        new_key=when(~is_deleted, surrogate_key),
        change=change_type,
        owner=when(is_deleted, col("old_owner")),
    )
    changes = scratch_table(matched_df.select("old_key", "row", *log_columns))
    return changes.withColumn(
        "owner", coalesce(f"row.{_get_owner_column(name)}", "owner")
    )


def _get_owner_column(name: str) -> str:
    """Return the table's source id column, or else its encounter or patient foreign key."""
    return (*TABLES[name].identifiers[1:], "patient_id")[0]


def _build_change_log(changes_by_table: Tables) -> DataFrame:
    """Build the change log, labeling each row with its own source id or that of its parent.

    Rows with the same owner are co-located, which improves compression.
    """
    surrogate_key = coalesce("old_key", "new_key")
    log_columns = ("change", "old_key", "new_key")

    def select_log_entries(name: str, **id_columns: Column | str) -> DataFrame:
        return changes_by_table[name].select(
            *alias_columns(table_name=lit(name), **id_columns), *log_columns
        )

    def build_entity_log(parent: str) -> DataFrame:
        children = [
            name for name in TABLES if _get_owner_column(name) == TABLES[parent].key
        ]
        if not children:
            return select_log_entries(parent, source_id="owner")
        entry_dfs = [
            select_log_entries(parent, owner=surrogate_key),
            *(select_log_entries(c, owner="owner") for c in children),
        ]
        source_ids = changes_by_table[parent].select(
            *alias_columns(owner=surrogate_key, source_id="owner")
        )
        return lookup(union_all(entry_dfs), disable_broadcast(source_ids), "owner")

    entity_logs = (
        build_entity_log(name) for name, spec in TABLES.items() if spec.source_id
    )
    return union_all(
        df.select("table_name", "source_id", *log_columns) for df in entity_logs
    )
