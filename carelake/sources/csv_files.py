"""Read and write CSV extracts, either as files or as raw lines stored in a landing table.

Fields are mapped by position and header names are ignored. Empty or missing fields are null, extra
fields are ignored, and a backslash or the word ``NULL`` is treated as literal text.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    concat_ws,
    count_if,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    repeat,
    split,
    when,
    xxhash64,
)

from carelake.functions.text import map_values
from carelake.sources.extracts import EXTRACTS, MODEL_EXTRACTS

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer options for gzipped text files, using the fastest compression level.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'

# Match the first and last line of a well-formed record with a line break inside a quoted field.
OPENING_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'

WHITESPACE_ONLY_PATTERN = r"\A[\x00-\x20]+\z"


def get_extract_path(folder: str, name: str) -> str:
    """Return the path of an extract in a delivery, which may be a single file or a folder."""
    return f"{folder}/{name}.csv"


def read_extract(
    spark: SparkSession, folder: str, name: str, multiline: bool = False
) -> DataFrame:
    """Read an extract as string columns, skipping only each file's header and empty lines.

    An initial scan detects multiline quoted fields. If there are any, each file is read by a single
    task; otherwise files are splittable, and a stray quote corrupts only its own line. A model
    extract with both multiline fields and stray quotes raises ``ValueError`` unless ``multiline``
    is set. In the same case, a supplementary extract is read as one record per line.
    """
    path = get_extract_path(folder, name)
    schema = EXTRACTS[name].raw_schema
    reader = spark.read.schema(schema).options(**CSV_DIALECT, header=True)
    if multiline:
        return reader.csv(path, multiLine=True)

    lines = spark.read.text(path)
    line = col("value")
    has_unbalanced_quotes = when(
        line.contains('"'), regexp_count(line, lit('"')) % 2 == 1
    )
    num_unbalanced, num_opening, num_closing, num_well_formed, num_blank = lines.agg(
        *(
            count_if(when(has_unbalanced_quotes, line.rlike(pattern)))
            for pattern in (
                "",
                OPENING_QUOTE_PATTERN,
                CLOSING_QUOTE_PATTERN,
                f"{OPENING_QUOTE_PATTERN}|{CLOSING_QUOTE_PATTERN}",
            )
        ),
        count_if(line.rlike(WHITESPACE_ONLY_PATTERN)),
    ).first()
    quotes_paired = (
        num_unbalanced == num_well_formed
        and num_unbalanced % 2 == 0
        and min(num_opening, num_closing) >= num_unbalanced / 2
    )
    if name in MODEL_EXTRACTS:
        if num_opening and num_closing and num_well_formed > 1 and not quotes_paired:
            raise ValueError(
                f"{path} has stray quotes and quoted line breaks; set multiline."
            )
    else:
        # Supplementary extracts should have one record per line, so a line that could either open
        # or close a field is treated as having a stray quote.
        quotes_paired = quotes_paired and num_opening + num_closing == num_unbalanced
    if num_unbalanced and quotes_paired:
        return reader.csv(path, multiLine=True)
    if not num_blank:
        return reader.csv(path)
    # In single-line mode Spark skips whitespace-only lines as empty, although they hold a value.
    whitespace_df = lines.filter(line.rlike(WHITESPACE_ONLY_PATTERN)).toDF(
        schema.names[0]
    )
    return reader.csv(path).unionByName(whitespace_df, allowMissingColumns=True)


def write_extract(raw_df: DataFrame, folder: str, name: str, **options: str) -> None:
    """Write a DataFrame of string columns as CSV files, each with a header."""
    raw_df.write.options(**CSV_DIALECT, **options).csv(
        get_extract_path(folder, name), header=True
    )


def write_extract_lines(
    lines: DataFrame, folder: str, name: str, **options: str
) -> None:
    """Write the unparsed ``line_text`` column as CSV files, each with a header.

    Each task writes its own file, so a large extract is never coalesced into a single partition.
    """
    # The lower 33 bits of this id are the row number within the partition.
    is_first_row = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    header = when(is_first_row, ",".join(EXTRACTS[name].fields))
    writer = lines.select(concat_ws("\n", header, "line_text")).write
    writer.options(maxRecordsPerFile=0, **options).text(get_extract_path(folder, name))


def parse_line(line: Column, fields: Iterable[str]) -> Column:
    """Parse a CSV line into a struct of string ``fields``."""
    return from_csv(line, ", ".join(f"`{name}` string" for name in fields), CSV_DIALECT)


def split_lines(lines: DataFrame, field_counts: Mapping[str, int]) -> DataFrame:
    """Replace ``line_text`` with a ``fields`` array sized for its ``dataset``, and add ``shape``.

    The shape is ``short``, ``ok`` or ``long``, comparing the actual and expected field counts.
    """
    line = col("line_text")
    max_fields = max(field_counts.values())
    unquoted = when(line.contains('"'), regexp_replace(line, '"[^"]*"?', "")).otherwise(
        line
    )
    actual_count = col("_found")
    expected_count = map_values(
        col("dataset"), {name: str(size) for name, size in field_counts.items()}
    ).cast("int")
    shape = (
        when(actual_count < expected_count, "short")
        .when(actual_count > expected_count, "long")
        .otherwise("ok")
    )
    # The parser is many times slower on lines that do not match its schema, so all are padded.
    padded = concat(line, repeat(lit(","), max_fields - actual_count))
    return (
        lines.withColumn("_found", F.size(split(unquoted, ",")))
        .withColumn("_parsed", parse_line(padded, map(str, range(max_fields))))
        .select(
            *(column for column in lines.columns if column != "line_text"),
            F.slice(array("_parsed.*"), lit(1), expected_count).alias("fields"),
            shape.alias("shape"),
        )
    )


def compute_delivery_fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the paths, sizes and modification times of a delivery's files without opening them."""
    files = spark.read.format("binaryFile").load(
        [get_extract_path(folder, name) for name in EXTRACTS]
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files.agg(F.hex(digest)).first()[0])
