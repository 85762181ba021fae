"""Mix sources to target weights by systematic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from carelake.functions.numbers import null_to_zero, total
from carelake.functions.records import alias_columns
from carelake.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    unique_column_name,
    row_key,
    text_or_empty,
    with_annotation_columns,
)
from carelake.operators.joins import lookup
from carelake.operators.literals import nested_literal
from carelake.operators.numbering import number_rows
from carelake.session import scratch_table

# Decimal sums are exact, so copy counts do not depend on how the rows are partitioned.
COPIES_TYPE = "decimal(18,12)"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` of each document to sample, and the columns it is derived from.

    ``size`` is the document's word count, ``source_size`` the word count of its source, and
    ``target`` the source's target word count; see ``compute_source_targets``. ``copies`` is the
    sampling rate ``target / source_size``, rounded up or down. Documents are sorted by size, so a
    source's sampled word count differs from its target by less than its largest document's size.

    The result is deterministic for the same rows and ``seed``. Null texts have size 0, and sources
    with no words are not sampled. Rows with the same id, source and text are sampled as one
    document of their combined size. Ties on size are broken by a seeded hash.
    """
    key = row_key("source", "text")
    doc_sizes = docs.select(
        key.alias(ROW_KEY),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("name")).alias("source"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
    )
    sampling_units = scratch_table(
        doc_sizes.groupBy(ROW_KEY, "source", "size").agg(F.sum("size").alias("words"))
    )
    sources = scratch_table(
        sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = scratch_table(
        compute_source_targets(_assign_weights(sources, weights), budget, max_epochs)
    )

    sampling_rate = least(
        null_to_zero(try_divide("target", "source_size")), lit(max_epochs)
    )
    sampled = systematic_resample(
        lookup(sampling_units, targets, "source").withColumn("expected", sampling_rate),
        group="source",
        order=[desc("words"), xxhash64(lit(seed), ROW_KEY), ROW_KEY],
        seed=seed,
    )
    return with_annotation_columns(
        docs, key, sampled.select(ROW_KEY, "size", "source_size", "target", "copies")
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times to produce the mixed dataset."""
    copy_col = unique_column_name(mix_plan, "copy")
    repeats = array_repeat(lit(0), col("copies").cast("int"))
    return mix_plan.withColumn(copy_col, explode(repeats)).drop(copy_col)


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``weight`` and ``source_size``.

    Allocates ``budget`` times the total size in proportion to weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to uncapped sources
    until no target exceeds its cap. If all sources are capped, the remaining budget is unused.
    Each iteration runs one aggregation over the sources.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight


def systematic_resample(
    df: DataFrame, group: str, order: Sequence[Column | str], seed: int
) -> DataFrame:
    """Round each row's ``expected`` count to an integer ``copies`` by systematic resampling.

    Within a group, rows are sorted by ``order``, which must have no ties. Each row spans an
    interval of the cumulative sum of ``expected``, shifted by a random per-group offset, and gets
    one copy for each integer in that interval.
    """
    expected = col("expected")
    prefix_sums = _with_exclusive_prefix_sum(
        df.withColumn("expected", expected.cast(COPIES_TYPE)), group, order
    )
    offset = (pmod(xxhash64(lit(seed), group), lit(10**12)) / 10**12).cast(COPIES_TYPE)
    start = col("_before") + offset
    copies = floor(start + expected) - floor(start)
    return prefix_sums.select(*df.columns, copies.cast("bigint").alias("copies"))


def _with_exclusive_prefix_sum(
    df: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``_before``, the sum of ``expected`` over the preceding rows in the group.

    Rows are range-partitioned so that groups of any size can be handled. One window runs within
    each range and another over the range totals. Range boundaries are sampled, so the partitioned
    rows are materialized to keep them stable.
    """
    range_key = struct(*alias_columns(group=group, number=spark_partition_id()))
    partitioned = scratch_table(
        df.repartitionByRange(group, *order).withColumn("_range", range_key)
    )

    def sum_preceding(partition_col: str, *order_cols: Column | str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(*order_cols)
        running_sum = F.sum("expected").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return null_to_zero(running_sum).cast("decimal(32,12)")

    range_offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum("expected").alias("expected"))
        .select(
            "_range", sum_preceding("_range.group", "_range.number").alias("_start")
        )
    )
    prefix_sum = col("_start") + sum_preceding("_range", *order)
    return partitioned.join(range_offsets, "_range").withColumn("_before", prefix_sum)


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add ``weight`` from a mapping by source name (default 0) or a list cycled in name order."""
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        mapped_weight = try_element_at(
            nested_literal(weights_by_name, "map<string, double>"), "source.name"
        )
        weight = when(isnull("source.name"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", null_to_zero(weight))
    ranked = number_rows(sources, [asc_nulls_last("source.name")], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit(list(map(float, weights)))[weight_index]
    ).drop("rank")
