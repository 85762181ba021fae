"""Build, validate and publish the relational model."""

from collections.abc import Collection, Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from carelake.functions.numbers import total
from carelake.functions.text import digest
from carelake.functions.times import format_year_month
from carelake.operators.checks import find_rule_violations
from carelake.operators.joins import (
    keep_matching,
    lookup,
    lookup_optional,
    disable_broadcast,
    union_all,
)
from carelake.operators.numbering import number_rows, with_unique_key
from carelake.plans.model.appointments import derive_appointments
from carelake.plans.model.cohort import Sample
from carelake.plans.model.schema import (
    REFERENCE_TABLES,
    MONTH_COLUMN,
    PATIENT_FK,
    TABLES,
    ForeignKey,
    TableSpec,
)
from carelake.plans.model.study import Study, open_study
from carelake.plans.model.validation import find_model_violations, require_no_violations
from carelake.session import run_concurrently, scratch_table
from carelake.sources.layers import DraftRelease, Layer, Release
from carelake.window import STUDY_WINDOW, StudyWindow

QUARANTINE = "quarantine"

# Tables whose input rows can fail a validation rule.
QUARANTINE_SOURCE_TABLES = (
    "organizations",
    "payers",
    "encounters",
    "conditions",
    "procedures",
    "medications",
)


def build_model(
    spark: SparkSession,
    staging_folder: str,
    model_folder: str,
    window: StudyWindow = STUDY_WINDOW,
    sample: Sample | None = None,
    dense_keys: bool = False,
    **properties: Any,
) -> Release:
    """Rebuild the model from the staging layer for the window's patients, or a sample of them."""
    study = Study(Layer(spark, staging_folder).current(), window, sample)
    return publish_model(
        study, Layer(spark, model_folder), dense_keys=dense_keys, **properties
    )


def publish_model(
    study: Study, layer: Layer, dense_keys: bool = False, **properties: Any
) -> Release:
    """Write the ten model tables and the quarantine table, and publish if validation passes."""
    study, draft = study.with_stored_cohort(), layer.draft()

    def write_and_validate() -> None:
        write_tables(study, draft, TABLES, dense_keys)
        require_no_violations(find_model_violations(draft))

    write_rejected_rows = partial(write_quarantine, study, draft)
    run_concurrently(
        layer.spark, {"tables": write_and_validate, QUARANTINE: write_rejected_rows}
    )
    return draft.publish(window=str(study.window), **properties)


def write_model_from_landing(
    spark: SparkSession,
    landing_folder: str,
    table_names: Collection[str] = TABLES,
    window: StudyWindow = STUDY_WINDOW,
) -> str:
    """Write a scratch model directly from a landing folder and return its path.

    The model contains only the tables in ``table_names`` and is not validated.
    """
    study = open_study(spark, landing_folder, window)
    draft = Layer.scratch(spark, "model").draft()
    write_tables(
        study.with_stored_cohort() if len(table_names) > 1 else study,
        draft,
        table_names,
    )
    return draft.publish(window=str(window)).layer.folder


def write_tables(
    study: Study,
    draft: DraftRelease,
    table_names: Collection[str],
    dense_keys: bool = False,
) -> None:
    """Write the given tables with surrogate keys, keeping only the foreign keys between them.

    By default, keys are unique but arbitrary. With ``dense_keys``, tables that have source IDs are
    numbered consecutively from 1 in source ID order, which is deterministic but requires sorting
    each table.
    """

    def write_table(name: str) -> None:
        df = build_table_with_foreign_keys(study, name, draft)
        spec = TABLES[name]
        if dense_keys and spec.source_id:
            keyed_df = apply_storage_layout(
                number_rows(df, [spec.source_id], spec.key), spec
            )
        else:
            keyed_df = with_unique_key(apply_storage_layout(df, spec), spec.key)
        write_with_layout(draft, name, keyed_df)

    for level in group_tables_by_dependency(table_names):
        run_concurrently(
            draft.layer.spark, {name: partial(write_table, name) for name in level}
        )


def apply_storage_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Sort within partitions per ``spec``, adding ``month`` for tables partitioned by month."""
    if spec.monthly_by:
        monthly_df = df.withColumn(
            MONTH_COLUMN, format_year_month(col(spec.monthly_by))
        )
        return monthly_df.sortWithinPartitions(MONTH_COLUMN, spec.sorted_by)
    return df.sortWithinPartitions(spec.sorted_by) if spec.sorted_by else df


def write_with_layout(draft: DraftRelease, name: str, df: DataFrame) -> None:
    """Write the output of ``apply_storage_layout``, partitioned by month if it has that column."""
    draft.write(
        name,
        df,
        **({"partitionBy": MONTH_COLUMN} if MONTH_COLUMN in df.columns else {}),
    )


def write_quarantine(study: Study, draft: DraftRelease) -> None:
    """Write the rejected rows of all tables to the quarantine table."""
    draft.write(
        QUARANTINE,
        union_all(quarantine(study, name) for name in QUARANTINE_SOURCE_TABLES),
    )


def stored_ids(study: Study, name: str) -> DataFrame:
    """Materialize a table's identifiers so that several child tables can reuse them in joins."""
    key, source_id = TABLES[name].identifiers
    return scratch_table(study.select(name, key)).withColumn(source_id, col(key))


def build_table_with_source_ids(
    study: Study, name: str, parent_ids: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Build a model table whose foreign keys hold the source IDs of existing parents, or null.

    Each foreign key is renamed to its parent's source ID column. ``parent_ids`` may supply the
    ``stored_ids`` of patients and encounters to avoid recomputing them.
    """
    spec, parent_ids = TABLES[name], parent_ids or {}
    filter_by_patient_ids = PATIENT_FK in spec.links and PATIENT_FK.parent in parent_ids
    df = study.in_use(name, study.select(name, any_patient=filter_by_patient_ids))
    if filter_by_patient_ids:
        df = keep_matching(
            df, disable_broadcast(parent_ids[PATIENT_FK.parent]), PATIENT_FK.column
        )
    for fk in spec.links:
        if not fk.required and fk.parent in parent_ids:
            df = resolve_foreign_key(df, fk, parent_ids[fk.parent])
        elif not fk.required:
            parent_df = study.select(fk.parent, *TABLES[fk.parent].identifiers)
            # An encounter's parents are in use by definition, but a provider's facility may not be.
            parent_df = (
                study.in_use(fk.parent, parent_df) if name == "providers" else parent_df
            )
            df = resolve_foreign_key(df, fk, parent_df)
    return df.withColumnsRenamed(
        {fk.column: TABLES[fk.parent].source_id for fk in spec.links}
    )


def publish_table(study: Study, name: str, layer: Layer) -> Release:
    """Publish a single model table and its rejected rows, using source IDs as foreign keys."""
    spec = TABLES[name]
    outputs = {
        name: with_unique_key(build_table_with_source_ids(study, name), spec.key)
    }
    if name in QUARANTINE_SOURCE_TABLES:
        outputs[QUARANTINE] = quarantine(study, name)

    draft = layer.draft()
    draft.write_all(outputs)
    if spec.violations:
        require_no_violations(
            find_rule_violations(draft[name], spec.content_rules)
            .groupBy("rule_name")
            .count()
        )
    return draft.publish(window=str(study.window))


def resolve_foreign_key(
    df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Replace the source ID in a foreign key column with the parent's key.

    If no parent matches, a required foreign key drops the row and an optional one is set to null.
    """
    return resolve_foreign_keys(df, {fk: _build_key_lookup(fk, parent_df)})


def resolve_foreign_keys(
    df: DataFrame, key_lookups: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    """Resolve several foreign keys, each against a lookup table of ``source_id`` and ``key``.

    Unmatched rows are handled as in ``resolve_foreign_key``, and any other lookup columns are
    appended to the result. Reference tables are joined first and the remaining join keys are
    hashed, to keep rows as narrow as possible during the shuffle.
    """
    fks = [fk for fk in key_lookups if fk.column != TABLES[fk.parent].source_id]
    shuffle_fks = [fk for fk in fks if fk.parent not in REFERENCE_TABLES]
    df = df.withColumns({fk.column: digest(fk.column) for fk in shuffle_fks})
    for fk in sorted(fks, key=lambda fk: fk in shuffle_fks):
        parent_df = key_lookups[fk].withColumnsRenamed(
            {"source_id": fk.column, "key": "_key"}
        )
        if fk in shuffle_fks:
            parent_df = disable_broadcast(
                parent_df.withColumn(fk.column, digest(fk.column))
            )
        join_fn = partial(lookup, how="inner") if fk.required else lookup_optional
        df = join_fn(df, parent_df, fk.column).selectExpr(
            *(f"_key AS {c}" if c == fk.column else c for c in df.columns),
            *(c for c in parent_df.columns if c not in (fk.column, "_key")),
        )
    return df


def quarantine(study: Study, name: str) -> DataFrame:
    """Return the rows of a table that failed validation, as quarantine records."""
    rejected_df = study.in_use(
        name, study.screened(name).filter("broken_rule IS NOT NULL")
    )
    return to_quarantine_records(rejected_df, name, TABLES[name])


def to_quarantine_records(
    rejected_df: DataFrame, name: str, spec: TableSpec
) -> DataFrame:
    """Serialize each row as JSON, with its first failed rule, source ID and patient source ID."""
    return rejected_df.selectExpr(
        f"'{name}' AS table_name",
        f"string({spec.source_id or 'NULL'}) AS source_id",
        f"string({'patient_id' if PATIENT_FK in spec.links else 'NULL'}) AS patient_source_id",
        "broken_rule",
        "to_json(struct(* EXCEPT (broken_rule))) AS record",
    )


def get_inherited_properties(release: Release) -> dict[str, Any]:
    """Return the properties that a revised model inherits: all except the ``refresh`` marker."""
    return {
        name: value for name, value in release.properties.items() if name != "refresh"
    }


def build_load_summary(model: Mapping[str, DataFrame]) -> DataFrame:
    """Count the loaded and rejected rows for each table of a stored model."""
    loaded_counts = (
        model[name].agg(lit(name).alias("table_name"), count("*").alias("loaded"))
        for name in TABLES
    )
    rejected_df = model[QUARANTINE].select("table_name", lit(1).alias("rejected"))
    return (
        union_all([*loaded_counts, rejected_df])
        .groupBy("table_name")
        .agg(
            total("loaded").alias("num_loaded"), total("rejected").alias("num_rejected")
        )
    )


def build_table_with_foreign_keys(
    study: Study, name: str, written_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a table with its foreign keys resolved against the parents in ``written_tables``."""
    if name == "appointments":
        return derive_appointments(written_tables["encounters"])
    # Resolving the patient foreign key drops rows outside the cohort, so no earlier join is needed.
    df = study.in_use(name, study.select(name, any_patient=name != "patients"))
    fks = TABLES[name].links
    key_lookups = {
        fk: _build_key_lookup(fk, written_tables[fk.parent])
        for fk in fks
        if fk.parent in written_tables
    }
    return resolve_foreign_keys(
        df.drop(*(fk.column for fk in fks if fk not in key_lookups)), key_lookups
    )


def group_tables_by_dependency(
    table_names: Collection[str],
) -> Iterator[tuple[str, ...]]:
    """Yield groups of tables in topological order, each depending only on earlier groups."""
    sorter = TopologicalSorter()
    for name in table_names:
        sorter.add(
            name, *(fk.parent for fk in TABLES[name].links if fk.parent in table_names)
        )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _build_key_lookup(fk: ForeignKey, parent_df: DataFrame) -> DataFrame:
    parent_spec = TABLES[fk.parent]
    return parent_df.selectExpr(
        f"{parent_spec.source_id} AS source_id", f"{parent_spec.key} AS key"
    )
