"""Literals and small DataFrames built in the JVM, so they do not need a Python worker."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from carelake.functions.records import alias_columns


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(value)), sql_type)


def single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from literals or scalar subqueries."""
    return spark.range(1, numPartitions=1).select(*alias_columns(**columns))


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types of ``schema``."""
    null_columns = {field.name: lit(None).cast(field.dataType) for field in schema}
    return single_row_df(spark, **null_columns).limit(0)
