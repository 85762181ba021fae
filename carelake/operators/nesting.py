"""Nest child rows into array columns on their parent, newest first.

Each input list is a DataFrame with the parent key, the timestamp ``at`` and the ``entry`` to nest.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from carelake.functions.numbers import integer_divide
from carelake.operators.joins import lookup, union_all
from carelake.operators.sequences import KeySet, with_group_position
from carelake.session import scratch_table

PAGE_COLUMNS = ("page", "num_pages")
PAGE_SIZE = 10_000


def collect_newest_first(timestamp: Column, entry: Column) -> Column:
    """Collect non-null entries sorted by timestamp and then value, descending with nulls last."""
    timestamped_entry = when(
        entry.isNotNull(), struct(timestamp.alias("at"), entry.alias("entry"))
    )
    return sort_array(collect_list(timestamped_entry), asc=False)["entry"]


def nest(parents_df: DataFrame, lists: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per parent with an array column per list, empty rather than null.

    All lists share one shuffle. A parent's entries must fit in a single row; use
    ``nest_paginated`` if they may not.
    """
    if not lists:
        return parents_df
    # Spark estimates an array's size as if it had one element, so hint against a broadcast join.
    nested_df = parents_df.join(
        _collect_lists(_union_lists(lists), lists, key).hint("merge"), key, "left"
    )
    return nested_df.withColumns({name: coalesce(name, array()) for name in lists})


def nest_paginated(
    parents_df: DataFrame,
    lists: Mapping[str, DataFrame],
    key: str,
    large: KeySet | None,
    page_size: int = PAGE_SIZE,
    **totals: Column,
) -> DataFrame:
    """Nest like ``nest``, but give the parents in ``large`` one row per ``page_size`` entries.

    ``large`` comes from ``find_skewed_keys`` and may include parents that turn out to be small.
    ``page`` runs from 0 to ``num_pages - 1``. Page 0 holds the newest entries, and concatenating
    the pages gives each complete list in order. No aggregation group ever exceeds one page.

    Each of the ``totals`` is a numeric expression over a row's lists. It is summed across the
    parent's pages, and the sum is repeated on every page.
    """
    single_page_cols = {"page": lit(0), "num_pages": lit(1), **totals}
    if not large:
        return nest(parents_df, lists, key).withColumns(single_page_cols)

    sort_order = [desc(column) for column in ("at", *lists)]
    paged_entries_df = with_group_position(
        large.keep(_union_lists(lists)), key, sort_order
    ).withColumns(
        {
            "page": integer_divide(col("position"), page_size).cast("int"),
            "num_pages": (integer_divide(col("group_size") - 1, page_size) + 1).cast(
                "int"
            ),
        }
    )
    pages_df = scratch_table(
        _collect_lists(paged_entries_df, lists, key, *PAGE_COLUMNS)
    )
    paged_keys = KeySet(pages_df.select(key).distinct())
    paged_parents_df = paged_keys.keep(parents_df)
    if totals:
        totals_schema = pages_df.withColumns(totals).schema
        sums = (
            F.sum(expr).cast(totals_schema[name].dataType).alias(name)
            for name, expr in totals.items()
        )
        paged_parents_df = paged_parents_df.join(pages_df.groupBy(key).agg(*sums), key)
    # Replicate each parent row per page so that its pages are not all shuffled to one task.
    replicated_parents_df = lookup(
        pages_df.select(key, "page"), paged_parents_df, key, how="inner"
    )
    paginated_df = pages_df.join(replicated_parents_df, [key, "page"])

    unpaginated_lists = {name: large.drop(df) for name, df in lists.items()}
    unpaginated_df = nest(paged_keys.drop(parents_df), unpaginated_lists, key)
    return unpaginated_df.withColumns(single_page_cols).unionByName(paginated_df)


def merge_pages(
    pages_df: DataFrame, sums: Sequence[str] = (), lists: Sequence[str] = ()
) -> DataFrame:
    """Merge pages into one row per parent, summing ``sums`` and concatenating ``lists``.

    The other columns must identify the parent and be identical on all its pages. Single-page
    parents pass through without a shuffle.
    """
    columns = [column for column in pages_df.columns if column not in PAGE_COLUMNS]
    if not sums and not lists:
        return pages_df.filter(col("page") == 0).select(*columns)

    def sum_pages(name: str) -> Column:
        return F.sum(name).cast(pages_df.schema[name].dataType).alias(name)

    def concat_pages(name: str) -> Column:
        return flatten(sort_array(collect_list(struct("page", name)))[name]).alias(name)

    merged_df = (
        pages_df.filter(col("num_pages") > 1)
        .groupBy(*(column for column in columns if column not in (*sums, *lists)))
        .agg(*map(sum_pages, sums), *map(concat_pages, lists))
    )
    return (
        pages_df.filter(col("num_pages") == 1).select(*columns).unionByName(merged_df)
    )


def _union_lists(lists: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(df.withColumnRenamed("entry", name) for name, df in lists.items())


def _collect_lists(
    entries_df: DataFrame, list_names: Iterable[str], *keys: str
) -> DataFrame:
    return entries_df.groupBy(*keys).agg(
        *(collect_newest_first(col("at"), col(name)).alias(name) for name in list_names)
    )
