"""Validate stored tables against the model's constraints.

Each check covers the model tables that are present, and returns ``num_rows`` per ``table_name``
and violated ``rule_name``. A valid model produces an empty result.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from carelake.operators.checks import (
    TableColumn,
    find_rule_violations,
    prescreen_keys,
    find_key_violations,
)
from carelake.operators.joins import union_all
from carelake.plans.model.schema import TABLES


class ModelValidationError(ValueError):
    """Raised when tables violate the model's constraints and cannot be published."""


def find_model_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count all row-level, uniqueness and foreign key violations."""
    return find_row_violations(tables).union(key_and_link_violations(tables))


def find_row_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing required values, stops before starts, negative durations and unknown statuses."""
    violations = union_all(
        find_rule_violations(tables[name], spec.row_rules).selectExpr(
            f"'{name}' AS table_name", "rule_name"
        )
        for name, spec in TABLES.items()
        if name in tables
    )
    return violations.groupBy("table_name", "rule_name").agg(
        count("*").alias("num_rows")
    )


def key_and_link_violations(
    tables: Mapping[str, DataFrame], key_columns: Collection[str] | None = None
) -> DataFrame:
    """Count duplicate keys and orphaned foreign keys, optionally limited to ``key_columns``."""
    specs = {name: spec for name, spec in TABLES.items() if name in tables}
    references_by_key = {
        TableColumn(name, column): [
            TableColumn(child, column)
            for child in specs
            for fk in specs[child].links
            if (fk.parent, fk.column) == (name, column)
        ]
        for name, spec in specs.items()
        for column in spec.identifiers
        if key_columns is None or column in key_columns
    }
    rule_name = concat_ws("_", "problem", "column_name").alias("rule_name")
    suspect_keys = prescreen_keys(tables, references_by_key)
    violations = (
        find_key_violations(tables, suspect_keys)
        if suspect_keys
        else find_key_violations(tables, references_by_key).limit(0)
    )
    return violations.groupBy("table_name", rule_name).agg(
        F.sum("num_rows").alias("num_rows")
    )


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``ModelValidationError`` if ``violations`` (one row per violated rule) is not empty."""
    violation_rows = [row.asDict() for row in violations.collect()]
    if violation_rows:
        raise ModelValidationError(f"Constraints are broken: {violation_rows}")
