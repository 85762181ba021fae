"""Helpers for aliasing multiple columns and building structs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column (an expression, name or nested field path) to its keyword."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def record(*column_names: str, **fields: Column | str) -> Column:
    """Build a struct from ``column_names``, followed by ``fields`` aliased to their keywords."""
    return struct(*column_names, *alias_columns(**fields))
