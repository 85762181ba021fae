"""Build small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.llm.corpus import WORD_PATTERN
from carelake.session import scratch_table
from tests.comparison import assert_same_rows, collect_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "_key0",
        "_found0",
        "_fit0",
        "_row0",
        "_copy0",
        "_words",
        "a.b",
        "with space",
    ),
    *(
        "size",
        "length",
        "count",
        "rank",
        "line",
        "group",
        "node",
        "value",
        "token",
        "content",
    ),
    *(
        "kept",
        "score",
        "copies",
        "secrets",
        "n_lines",
        "N_Words",
        "n_tokens",
        "offset",
        "accepted",
    ),
)

SYLLABLES = {
    "north": ("ka", "ri", "to", "mu", "sen", "lo", "vi", "nak", "ta", "hu"),
    "south": ("bé", "zor", "ul", "gre", "ox", "dy", "wem", "çi", "pla", "fe"),
    "east": ("жи", "ва", "мор", "ле", "ту", "кс", "на", "ре", "бо", "ди"),
}


def generate_text(seed: object, num_words: int = 120, lang: str = "north") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "a",
):
    return dict(
        zip(SCHEMA.names, (doc_id, text, lang, source, text and len(text) or 0))
    )


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in each column, blank and long texts, and duplicate rows and IDs."""
    return [
        doc(9001, None),
        doc(9002, ""),
        doc(9003, " \t\r\n\n\x0b\x0c"),
        doc(9004, generate_text("no language"), lang=None),
        doc(9005, generate_text("no source"), source=None),
        doc(None, generate_text("no id")),
        dict.fromkeys(SCHEMA.names),
        *[doc(9006, generate_text("repeated"))] * 3,
        doc(9007, generate_text("one text")),
        doc(9007, generate_text("another text")),
        doc(9008, generate_text("very long", 60_000)),
        doc(9009, "x" * 50_000),
        doc(9010, "😀 non breaking space İß \x00 \x1c it's <|endoftext|>  "),
        doc(-(2**63), "12 345"),
    ]


def table(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = SCHEMA
) -> DataFrame:
    """Materialize the rows as a multi-file scratch table and return it as a DataFrame."""
    return scratch_table(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def assert_columns_preserved(
    result_df: DataFrame, rows: list[dict], *added_columns: str
) -> None:
    """Assert that an operator preserved the columns from ``with_conflicting_columns``.

    Each column must appear exactly once, and only ``added_columns`` may be overwritten.
    """
    column_names = [name.lower() for name in result_df.columns]
    assert sorted(column_names) == sorted(
        {
            name.lower()
            for name in (*SCHEMA.names, *CONFLICTING_COLUMN_NAMES, *added_columns)
        }
    )
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in added_columns
    ]
    assert {row[name] for row in rows for name in preserved_columns} == {"mine"}


def read_parquet_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def assert_matches(result_df: DataFrame, sql: str, folder: Path) -> None:
    connection = duckdb.connect()
    connection.read_parquet(str(folder / "documents.parquet")).create_view("documents")
    expected = connection.sql(sql)
    assert_same_rows(
        collect_rows(result_df),
        [dict(zip(expected.columns, row)) for row in expected.fetchall()],
    )
