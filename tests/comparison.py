"""Compare Spark results with their SQL definitions and with each other."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from carelake.definitions import get_query_sql, prepend_view_ctes

# Floating-point tolerances. Distances need a looser one because they use two different formulas.
DEFAULT_TOLERANCE = 1e-12
TOLERANCES = {"facility_access": 1e-9}


def sql_rows(select: str, folder: str) -> list[dict[str, Any]]:
    """Run a ``SELECT`` against a landing folder's tables and the shared views."""
    return _execute_sql(prepend_view_ctes(select), folder)[1]


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a sorted list of dictionaries."""
    return sorted((row.asDict(recursive=True) for row in df.collect()), key=_sort_key)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return [tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = DEFAULT_TOLERANCE
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(result_df: DataFrame, query_name: str, folder: str) -> None:
    """Assert that the result matches the query's SQL definition, ignoring any surrogate key.

    The key must be non-null and unique. It is either the first column or the second, in which
    case it only has to be unique per value of the first.
    """
    columns, expected = _execute_sql(get_query_sql(query_name), folder)
    # Change log keys are also arbitrary and are tested separately.
    result_df = result_df.drop("old_key", "new_key")
    actual = collect_rows(result_df)
    key_columns = [name for name in result_df.columns[:2] if name not in columns]
    if len(key_columns) == 1 and result_df.drop(*key_columns).columns == columns:
        keys = [(row[result_df.columns[0]], row.pop(*key_columns)) for row in actual]
        assert all(key is not None for _, key in keys), "the key is null"
        assert len(set(keys)) == len(keys), "the key is not unique"
    else:
        assert (
            result_df.columns == columns
        ), f"{result_df.columns} differs from {columns}"
    assert_same_rows(actual, expected, TOLERANCES.get(query_name, DEFAULT_TOLERANCE))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the context."""
    plans = []
    get_writer = ClassicDataFrame.write.fget

    def recording_write(df: DataFrame):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    with patch.object(ClassicDataFrame, "write", property(recording_write)):
        yield plans


@cache
def _connect_database(folder: str) -> Any:
    connection = duckdb.connect()
    connection.execute("SET memory_limit = '8GB'")
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _execute_sql(statement: str, folder: str) -> tuple[list[str], list[dict[str, Any]]]:
    cursor = _connect_database(folder).cursor()
    result = cursor.sql(statement)
    columns = list(result.columns)
    return columns, [dict(zip(columns, row)) for row in result.fetchall()]


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (1,)
    if isinstance(value, dict):
        return 0, [_sort_key(item) for item in value.values()]
    if isinstance(value, list):
        return 0, [_sort_key(item) for item in value]
    return 0, value


def _is_close(got: Any, wanted: Any, tolerance: float) -> bool:
    is_close = partial(_is_close, tolerance=tolerance)
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(got, dict):
        return list(got) == list(wanted) and all(
            is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(is_close, got, wanted))
    return got == wanted
