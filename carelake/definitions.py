"""Reference implementations of the queries in DuckDB SQL, used to test the Spark code.

``sql/<query>.sql``, next to a query's code, defines its expected result. These files reference the
landing tables by name, as well as shared views such as ``visits`` from ``sql/views/<view>.sql``.
Generated keys are omitted from the reference SQL because their values are arbitrary.
"""

import re
from functools import cache
from pathlib import Path

PACKAGE = Path(__file__).parent

# Single-argument macros available to the SQL files. They are expanded inline because a single
# statement cannot define functions.
SQL_MACROS = {
    "as_text": "nullif($value, '')",
    "as_time": (
        "try_cast(regexp_extract(trim(translate(split_part($value, '.', 1), 'TZ', ' ')), "
        r"'^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z') AS TIMESTAMP)"
    ),
    "number_in": r"regexp_extract(trim($value), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z')",
    "digits_in": r"regexp_extract(trim($value), '^[+-]?\d+\z')",
    "proper_case": (
        "nullif(array_to_string(list_transform(string_split($value, ' '), "
        "lambda word: upper(word[1]) || lower(word[2:])), ' '), '')"
    ),
}
MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(SQL_MACROS)})\(((?:[^()]|\([^()]*\))*)\)"
)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(_files("sql/*.sql"))


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL as a single statement."""
    return prepend_view_ctes(_files("sql/*.sql")[name].read_text())


def prepend_view_ctes(select_sql: str) -> str:
    """Prepend the shared views that a ``SELECT`` depends on as CTEs, and expand macros."""
    view_files = _files("sql/views/*.sql")
    views: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in view_files and source not in views:
                view_sql = view_files[source].read_text()
                add_referenced_views(view_sql)
                views[source] = view_sql

    add_referenced_views(select_sql)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in (views | {"result": select_sql}).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM result"
    return MACRO_CALL_PATTERN.sub(
        lambda match: SQL_MACROS[match[1]].replace("$value", match[2]), statement
    )


@cache
def _files(pattern: str) -> dict[str, Path]:
    return {path.stem: path for path in PACKAGE.rglob(pattern)}
