"""Constraint checks. Each returns its violations, so an empty result means the check passed."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    posexplode,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from carelake.functions.records import alias_columns
from carelake.operators.joins import union_all
from carelake.operators.literals import nested_literal


class TableColumn(NamedTuple):
    """A column reference qualified by its table name."""

    table: str
    column: str


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true for a row, or null."""
    violated_names = (when(violation, name) for name, violation in rules.items())
    return coalesce(*violated_names, lit(None).cast("string"))


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule whose violation condition is true, with its ``rule_name``."""
    violated_names = array(
        *(when(violation, name) for name, violation in rules.items())
    )
    invalid_df = df.filter(reduce(or_, rules.values()))
    return invalid_df.withColumn("rule_name", explode(violated_names)).filter(
        isnotnull("rule_name")
    )


def find_missing_values(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return each row once per required column that is null, with its ``column_name``."""
    rules = {column: col(column).isNull() for column in required_cols}
    return find_rule_violations(df, rules).withColumnRenamed("rule_name", "column_name")


def find_domain_violations(
    df: DataFrame, column: str, allowed: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Return the non-empty values of ``column`` that are not ``allowed``, with their row counts."""
    value = col(column)
    is_allowed = (
        lower(value).isin(*map(str.lower, allowed))
        if ignore_case
        else value.isin(*allowed)
    )
    return (
        df.filter((value != "") & ~is_allowed)
        .groupBy(lit(column).alias("column_name"), value.alias("bad_value"))
        .agg(count("*").alias("num_rows"))
    )


def prescreen_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[TableColumn, Sequence[TableColumn]]
) -> dict[TableColumn, Sequence[TableColumn]]:
    """Return the ``keys`` that still need ``find_key_violations``; the rest are known to be valid.

    Integers are aggregated into bitmaps of 64 consecutive values, which compacts dense ranges
    before the shuffle. A key is valid if it sets one bit per row and its foreign keys set no other
    bits. Other types are hashed first, which can prove uniqueness but not referential integrity.
    """

    def is_integral(column_ref: TableColumn) -> bool:
        return isinstance(
            tables[column_ref.table].schema[column_ref.column].dataType, IntegralType
        )

    structs_by_table = defaultdict(list)
    unverified_families = set()
    for family, (key, foreign_keys) in enumerate(keys.items()):
        all_integral = all(map(is_integral, (key, *foreign_keys)))
        if foreign_keys and not all_integral:
            unverified_families.add(family)
            continue
        for member, (table, column) in enumerate((key, *foreign_keys)):
            value = f"{'bigint' if all_integral else 'xxhash64'}(`{column}`)"
            structs_by_table[table].append(
                f"struct({family} AS family, {member} AS member, {value} AS value)"
            )
    if structs_by_table:
        values_df = union_all(
            tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
            for table, structs in structs_by_table.items()
        )
        is_key = col("member") == 0
        bit = expr("shiftleft(1L, int(value & 63))")
        key_bitmap = bit_or(when(is_key, bit).otherwise(0))
        is_valid = (count_if(is_key) == bit_count(key_bitmap)) & (
            bit_or(bit) == key_bitmap
        )
        buckets = values_df.filter("value IS NOT NULL").groupBy(
            "family", shiftright("value", 6)
        )
        failed_df = (
            buckets.agg(is_valid.alias("sound"))
            .filter("NOT sound")
            .select("family")
            .distinct()
        )
        unverified_families.update(family for (family,) in failed_df.collect())
    return {
        key: keys[key]
        for family, key in enumerate(keys)
        if family in unverified_families
    }


def find_key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[TableColumn, Sequence[TableColumn]]
) -> DataFrame:
    """Check uniqueness and referential integrity. ``keys`` maps unique keys to their foreign keys.

    Returns ``problem``, ``table_name``, ``column_name``, the ``value`` as a string and its
    ``num_rows``. The problem is ``repeated`` for a duplicate key value and ``dangling`` for a
    foreign key value with no matching key. Nulls are ignored.

    No join is needed. A key and its foreign keys form a ``family``, and the occurrences of each
    value are counted per ``member`` column. Each table is therefore scanned once, all checks share
    one shuffle, and skewed values are partially aggregated before that shuffle.
    """
    families = [[key, *foreign_keys] for key, foreign_keys in keys.items()]
    structs_by_table = defaultdict(list)
    for family, members in enumerate(families):
        for member, (table, column) in enumerate(members):
            struct_expr = f"struct({family} AS family, {member} AS member, string(`{column}`) AS value)"
            structs_by_table[table].append(struct_expr)
    values_df = union_all(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )

    member, num_rows, key_count = col("member"), col("num_rows"), col("counts")[0]
    counts = array(
        *(count_if(member == index) for index in range(max(map(len, families))))
    )
    column_refs = nested_literal(families, "array<array<array<string>>>")
    column_ref = column_refs[col("family")][member]
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy("value", "family")
        .agg(counts.alias("counts"))
        .filter(key_count != 1)
        .select("*", posexplode("counts").alias("member", "num_rows"))
        .filter((num_rows > 0) & ((member == 0) | (key_count == 0)))
        .select(
            *alias_columns(
                problem=when(member == 0, "repeated").otherwise("dangling"),
                table_name=column_ref[0],
                column_name=column_ref[1],
            ),
            "value",
            "num_rows",
        )
    )
