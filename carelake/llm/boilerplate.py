"""Remove lines shared by many different sites, such as cookie notices and licence footers.

Boilerplate is detected by the number of distinct sites that contain a line, not by its total
frequency: a line repeated a million times on a single site is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from carelake.llm.corpus import ROW_KEY, join_annotations, row_key
from carelake.operators.joins import keep_matching
from carelake.session import scratch_table

WHITESPACE = " \t\v\f\r"

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STD_ERRORS = 5


def remove_boilerplate(
    docs_df: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove from ``text`` all occurrences of lines shared by at least ``min_sites`` sites.

    Adds ``n_lines`` (counted before removal) and ``n_removed``. Lines are split on line feeds and
    compared after trimming whitespace; blank lines are always kept. No rows are dropped: null text
    stays null and has zero lines, and text that is entirely boilerplate becomes empty.
    A null site counts as one distinct site, and duplicate rows do not increase the site count.
    """
    lines_df = scratch_table(explode_line_hashes(docs_df, site))
    boilerplate_df = find_cross_site_lines(lines_df, min_sites, sketch_bits)
    annotations_df = (
        keep_matching(lines_df, boilerplate_df, "line_hash")
        .groupBy(ROW_KEY)
        .agg(collect_set("line_no").alias("line_nos"))
    )
    joined_df, annotations_col = join_annotations(
        docs_df, row_key("text"), annotations_df
    )

    all_lines = split("text", "\n")
    removed_line_nos = col(annotations_col).line_nos
    return joined_df.withColumns(
        {
            "text": when(removed_line_nos.isNull(), col("text")).otherwise(
                _remove_lines(all_lines, removed_line_nos)
            ),
            "n_lines": coalesce(array_size(all_lines), lit(0)).cast("bigint"),
            "n_removed": coalesce(array_size(removed_line_nos), lit(0)).cast("bigint"),
        }
    ).drop(annotations_col)


def explode_line_hashes(docs_df: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return a narrow row per non-blank line with ``line_hash``, ``line_no`` and ``site_hash``."""
    trimmed_line = btrim("line", lit(WHITESPACE))
    return (
        docs_df.select(
            row_key("text").alias(ROW_KEY), xxhash64(site).alias("site_hash"), "text"
        )
        .select(
            ROW_KEY,
            "site_hash",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .filter(trimmed_line != "")
        .select(
            ROW_KEY, "site_hash", "line_no", unhex(md5(trimmed_line)).alias("line_hash")
        )
    )


def find_cross_site_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``n_sites`` for each line found on at least ``min_sites`` sites.

    Each task pre-aggregates into one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line,
    so very frequent lines do not skew the shuffle. Only lines whose estimate is within the error
    margin of the threshold are recounted exactly and flagged as ``exact``.
    """
    margin = max(1, min_sites * MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2))
    estimate = hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits))
    candidates_df = scratch_table(
        lines_df.groupBy("line_hash")
        .agg(estimate.alias("n_sites"))
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") > min_sites + margin
    exact_df = (
        keep_matching(lines_df, candidates_df.filter(~is_above_margin), "line_hash")
        .groupBy("line_hash")
        .agg(count_distinct("site_hash").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    approx_df = candidates_df.filter(is_above_margin).withColumn("exact", lit(False))
    return scratch_table(approx_df.unionByName(exact_df.withColumn("exact", lit(True))))


def _remove_lines(lines: Column, line_nos: Column) -> Column:
    """Join ``lines`` into text, skipping ``line_nos``. Any number of removals takes one sort."""
    sorted_line_nos = sort_array(line_nos)
    retained_ranges = zip_with(
        array_prepend(sorted_line_nos, -1),
        array_append(sorted_line_nos, size(lines)),
        lambda prev_removed, next_removed: struct(
            (prev_removed + 2).alias("first"),
            (next_removed - prev_removed - 1).alias("n"),
        ),
    )
    # Bind the lines to a lambda variable so the text is split once instead of once per range.
    retained_slices = transform(
        array(lines),
        lambda arr: transform(retained_ranges, lambda r: F.slice(arr, r.first, r.n)),
    )
    return array_join(flatten(retained_slices[0]), "\n")
