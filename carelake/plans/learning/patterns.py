"""Frequent itemset mining over patient diagnoses."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, size, sort_array

from carelake.functions.numbers import ratio
from carelake.functions.records import alias_columns
from carelake.operators.joins import keep_matching
from carelake.plans.population.views import PATIENT_KEY, Population
from carelake.session import checkpoint, scratch_table


def find_frequent_diagnosis_sets(
    population: Population,
    min_patients: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return sets of two or more diagnoses that meet both ``min_patients`` and ``min_support``."""
    total_patients = population.patients().count()
    min_count = max(min_patients, math.ceil(total_patients * min_support))

    # A description with fewer than min_count rows cannot be in a frequent itemset. Pruning those
    # first caps basket size at the number of frequent items, however many diagnoses a patient has.
    item_counts = (
        population.diagnoses("description", any_patient=True)
        .groupBy("description")
        .count()
    )
    frequent_items = scratch_table(item_counts.filter(col("count") >= min_count))
    baskets = checkpoint(
        keep_matching(
            population.diagnoses(PATIENT_KEY, "description"),
            frequent_items,
            "description",
        )
        .groupBy(PATIENT_KEY)
        .agg(collect_set("description").alias("items"))
        .filter(size("items") >= 2)
        .select("items")
    )
    return (
        _mine_frequent_itemsets(baskets, min_count)
        .filter(size("items") >= 2)
        .select(
            *alias_columns(
                conditions=sort_array("items"),
                num_patients="freq",
                support=ratio(col("freq"), lit(total_patients)),
            )
        )
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return baskets.withColumn("freq", lit(0).cast("bigint")).limit(0)
    # FP-growth uses ceil(minSupport * num_baskets), so subtract 0.5 to avoid floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets).freqItemsets
