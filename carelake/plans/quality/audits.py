"""Check the extracts against the model's data quality constraints. No date filter is applied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from carelake.functions.clinical import is_appointment_class
from carelake.functions.records import alias_columns
from carelake.functions.times import minutes_between
from carelake.operators import checks
from carelake.operators.joins import union_all
from carelake.sources.extracts import EXTRACTS, FOREIGN_KEY_FIELDS, MODEL_EXTRACTS

REQUIRED_COLUMNS = {
    "patients": ("id",),
    "organizations": ("id", "org_name"),
    "providers": ("id",),
    "payers": ("id", "payer_name"),
    "encounters": ("id", "start_time", "patient"),
    "conditions": ("patient", "code", "description"),
    "procedures": ("patient", "code", "description"),
    "medications": ("patient", "code", "description"),
    "payer_transitions": ("patient", "payer"),
}


def find_unparseable_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-empty strings in typed fields that staging casts to null, with row counts."""
    finding_columns = ("table_name", "column_name", "raw_value")

    def select_failed_casts(table: str) -> DataFrame:
        extract = EXTRACTS[table]
        failed_casts = (
            struct(lit(name), when(isnull(extract.conversions[name]), col(name)))
            for name, field_type in extract.fields.items()
            if field_type.typed
        )
        return (
            raw_tables[table]
            .select(lit(table), inline(array(*failed_casts)))
            .toDF(*finding_columns)
        )

    return (
        union_all(map(select_failed_casts, raw_tables))
        .filter(col("raw_value") != "")
        .groupBy(*finding_columns)
        .agg(count("*").alias("num_rows"))
    )


def find_negative_duration_encounters(encounters: DataFrame) -> DataFrame:
    """Return encounters that stop before they start, also flagging negative appointment durations."""
    start = col("start_time")
    stop = col("stop_time")
    is_appointment = is_appointment_class(col("encounterclass"))
    rules = {
        "stop_before_start": stop < start,
        "negative_duration": is_appointment & (minutes_between(start, stop) < 0),
    }
    return (
        checks.find_rule_violations(
            encounters.filter(stop < start).filter(isnotnull("id")), rules
        )
        .select(col("id").alias("encounter_source_id"), "rule_name", start, stop)
        .distinct()
    )


def missing_values(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per null in a required column.

    ``row_ref`` is the row's id, or its patient for tables without an id.
    """
    return union_all(
        checks.find_missing_values(staged_tables[table], columns).select(
            lit(table).alias("table_name"),
            "column_name",
            col("id" if "id" in columns else "patient").alias("row_ref"),
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def find_duplicate_ids(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ids that occur more than once in their table, including exact duplicate rows."""
    keys = {checks.TableColumn(table, "id"): () for table in FOREIGN_KEY_FIELDS}
    duplicates = checks.find_key_violations(staged_tables, keys)
    return duplicates.select(
        "table_name", *alias_columns(source_id="value"), "num_rows"
    )


def find_orphaned_foreign_keys(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values that have no matching id in the parent extract."""
    keys = {
        checks.TableColumn(parent, "id"): [
            checks.TableColumn(table, foreign_key)
            for table, extract in MODEL_EXTRACTS.items()
            if foreign_key in extract.fields
        ]
        for parent, foreign_key in FOREIGN_KEY_FIELDS.items()
    }
    orphans = checks.find_key_violations(staged_tables, keys).filter(
        "problem = 'dangling'"
    )
    return orphans.select(
        "table_name", "column_name", *alias_columns(missing_id="value"), "num_rows"
    )
