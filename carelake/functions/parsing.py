"""Strict parsing of extract strings into timestamps and numbers. Invalid values become null.

Spark's casts accept formats that are invalid in the extracts (``2017-3``, zone offsets, tabs), so
each cast is guarded by a regex for the allowed formats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substring, substring_index, trim, when

# Nearly all timestamps use one of these two formats, which need no normalization before the cast.
# The patterns avoid quantifiers because Java matches repeated \d several times faster.
ISO_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
ISO_DATE_PATTERN = r"^\d\d\d\d-\d\d-\d\d\z"

NORMALIZED_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*|\.\d+) *\z"
SCIENTIFIC_NOTATION_PATTERN = r"^ *[+-]?(\d++\.?\d*|\.\d+)[eE][+-]?\d+ *\z"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def parse_time(text: Column) -> Column:
    """Parse a ``timestamp_ntz``, truncated to seconds. A date without a time becomes midnight."""
    is_iso = (
        text.rlike(ISO_TIMESTAMP_PATTERN) | text.rlike(ISO_DATE_PATTERN)
    ) & ~text.startswith("0000")
    without_zone = replace(substring_index(text, ".", 1), lit("Z"))
    normalized = trim(replace(without_zone, lit("T"), lit(" ")))
    valid_text = when(is_iso, substring(text, 1, 19)).when(
        normalized.rlike(NORMALIZED_TIMESTAMP_PATTERN), normalized
    )
    return valid_text.try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse the date part of a timestamp. An invalid time part also makes the date null."""
    return parse_time(text).cast("date")


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero to ``scale``; null on overflow."""
    # The decimal cast cannot handle extreme exponents, so detect underflow and overflow as a double.
    magnitude = F.abs(text.try_cast("double"))
    in_range = when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    valid_text = when(text.rlike(DECIMAL_PATTERN), text).when(
        text.rlike(SCIENTIFIC_NOTATION_PATTERN), in_range
    )
    return valid_text.try_cast(f"decimal({precision},{scale})")


def parse_whole_number(text: Column, sql_type: str) -> Column:
    """Parse an optionally signed integer as ``int`` or ``bigint``; null on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text).try_cast(sql_type)
