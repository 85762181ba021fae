"""Cleaning and matching of names, labels and phone numbers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
)

DIGITS = "0123456789"

# Primary care practices are named by a code such as PCP1234, whose case must be preserved.
PRACTICE_CODE_PATTERN = "(?i)^PCP[0-9]"

# Display name overrides for payers, keyed by lowercase raw name.
PAYER_NAMES = {"no_insurance": "No Insurance", "unitedhealthcare": "United Healthcare"}


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def proper_case(text: Column) -> Column:
    """Uppercase the first character of each space-delimited word and lowercase the rest."""
    return initcap(blank_to_null(text))


def clean_label(text: Column) -> Column:
    """Convert a code such as ``FAMILY_PRACTICE`` to ``Family Practice``."""
    return proper_case(translate(text, "_", " "))


def clean_patient_name(name: Column) -> Column:
    """Strip the numeric suffix that the source system appends to a name."""
    return blank_to_null(rtrim(name, lit(DIGITS)))


def clean_provider_name(name: Column) -> Column:
    """Remove all digits from a full name, then normalize its underscores and case."""
    return clean_label(translate(name, DIGITS, ""))


def clean_facility_name(name: Column, keep: str = PRACTICE_CODE_PATTERN) -> Column:
    """Convert a name to proper case unless it matches the ``keep`` regex."""
    return when(name.rlike(keep), name).otherwise(proper_case(name))


def clean_payer_name(
    name: Column, overrides: Mapping[str, str] = PAYER_NAMES
) -> Column:
    """Return a payer's display name from ``overrides``, falling back to the cleaned raw name."""
    return coalesce(map_values(lower(name), overrides), clean_label(name))


def format_phone(phone: Column) -> Column:
    """Strip non-digit characters and format ten-digit numbers as ``ddd-ddd-dddd``."""
    digits = regexp_replace(blank_to_null(phone), "[^0-9]", "")
    return regexp_replace(digits, r"^(\d{3})(\d{3})(\d{4})$", "$1-$2-$3")


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, returning null if there is no match."""
    lookup_map = create_map(*(lit(part) for pair in mapping.items() for part in pair))
    return try_element_at(lookup_map.cast("map<string,string>"), text)


def contains_any(
    text: Column, phrases: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return whether ``text`` contains at least one of the literal ``phrases``."""
    if ignore_case:
        text, phrases = lower(text), [phrase.lower() for phrase in phrases]
    return reduce(or_, (text.contains(phrase) for phrase in phrases), lit(False))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name; null if either is null."""
    return concat(first_name, lit(" "), last_name)


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of a string's SHA-256 as a compact shuffle key; null stays null."""
    return unhex(substring(sha2(text, 256), 1, 32))
