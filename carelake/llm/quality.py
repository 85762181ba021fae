"""Reject documents whose text statistics are outliers for their language and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)

from carelake.functions.records import alias_columns, record
from carelake.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    row_key,
    text_or_empty,
    with_annotation_columns,
)
from carelake.llm.robust_covariance import fit_mcd, squared_mahalanobis_distance
from carelake.operators.joins import keep_matching, lookup
from carelake.session import scratch_table

SYMBOL_PATTERN = "[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature name -> (variance-stabilized statistic, minimum standard deviation). The minimum keeps
# small differences from being flagged as outliers in a source with near-identical documents.
FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.04),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "non_letters": ("asin(sqrt(n_non_letters / word_chars))", 0.04),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.04),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.12),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", 0.08),
}
GRID_STEPS = 16


def score_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = 8.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of its words are in repeated trigrams. Null and empty texts always fail.
    Other documents are kept unless their Mahalanobis ``distance`` from the robust estimate for
    their language and source exceeds ``max_distance``. The default is twice the usual cutoff for
    normally distributed data, because text statistics have heavier tails.

    Models are fitted on the distinct texts that pass the base rules, so duplicates cannot bias
    them. A language and source with fewer than ``min_group_size`` such texts falls back to the
    language-level model, then to the corpus-level model. If the corpus is also too small, only the
    base rules apply.
    """
    key = row_key("lang", "source", "text")
    origin = record(
        lang=col("lang").cast("string"), source=col("source").cast("string")
    )
    text_stats = add_text_statistics(
        docs.select(key.alias(ROW_KEY), origin.alias("origin"), "text")
    )
    base_failed = (col("n_words") < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    features = {
        name: when(
            ~base_failed,
            expr(f"rint({statistic} / {min_stddev}D * {GRID_STEPS}) / {GRID_STEPS}"),
        )
        for name, (statistic, min_stddev) in FEATURES.items()
    }
    features_df = scratch_table(
        text_stats.drop("text")
        .distinct()
        .withColumns({"base_failed": base_failed, **features})
    )

    valid_df = features_df.filter(~col("base_failed"))
    texts = valid_df.select("origin", f"{ROW_KEY}.content", *FEATURES).distinct()
    texts = texts.withColumn("group", explode(_group_hierarchy(col("origin"))))
    origin_groups = scratch_table(_select_narrowest_groups(texts, min_group_size))
    points = keep_matching(texts, origin_groups.select("group").distinct(), "group")
    models = fit_mcd(scratch_table(points.select("group", *FEATURES)), list(FEATURES))

    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    annotations = (
        lookup(features_df, lookup(origin_groups, models, "group"), "origin")
        .select(
            ROW_KEY,
            *COUNT_COLUMNS,
            "base_failed",
            sqrt(squared_mahalanobis_distance(list(FEATURES))).alias("distance"),
        )
        .withColumn("kept", ~col("base_failed") & is_inlier)
    )
    return with_annotation_columns(docs, key, annotations)


def add_text_statistics(texts: DataFrame) -> DataFrame:
    """Add word, character and line counts for the full ``text`` of each row, without a shuffle.

    ``word_chars`` counts the code points in words; ``n_symbols``, ``n_non_letters`` and
    ``n_capitals`` count subsets of them. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once in the text.
    """
    text = text_or_empty()
    words = col("_words")
    lines = col("_lines")
    tokenized = texts.withColumns(
        {
            "_words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "_lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    # Sorting integers is cheap, so only the few trigrams with a duplicate hash are sorted as text.
    candidates = _filter_duplicates_by_key(
        col("_hashes"), lambda packed: shiftright(packed, 32)
    )
    trigrams = transform(
        candidates, lambda packed: _trigram_at(words, packed.bitwiseAND(2**31 - 1))
    )
    tokenized = tokenized.withColumn("_hashes", sort_array(_hash_trigrams(words)))
    tokenized = tokenized.withColumn("_windows", sort_array(trigrams))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("_windows")),
    }
    return tokenized.select(
        *texts.columns,
        *alias_columns(**{k: v.cast("bigint") for k, v in counts.items()}),
    )


def _hash_trigrams(words: Column) -> Column:
    """Encode each trigram as a bigint: its hash in the high 32 bits, its position in the low 32."""

    def pack_hash(word: Column, pos: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("bigint"), 32)
            + pos
        )

    return transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash)


def _trigram_at(words: Column, pos: Column) -> Column:
    return record(
        words=concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]), at=pos
    )


def _filter_duplicates_by_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_duplicate(element: Column, i: Column) -> Column:
        current_key = key(element)
        return (current_key == key(get(sorted_array, i - 1))) | (
            current_key == key(get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    repeated = _filter_duplicates_by_key(trigrams, lambda trigram: trigram.words)
    positions = transform(
        repeated, lambda trigram: array(trigram.at, trigram.at + 1, trigram.at + 2)
    )
    return size(array_distinct(flatten(positions)))


def _group_hierarchy(origin: Column) -> Column:
    """Return an origin's groups, narrowest first: language and source, language, whole corpus."""
    null_string = lit(None).cast("string")
    levels = (
        (origin.lang, origin.source),
        (origin.lang, null_string),
        (null_string, null_string),
    )
    return array(
        *(
            record(width=lit(level), lang=lang, source=source)
            for level, (lang, source) in enumerate(levels)
        )
    )


def _select_narrowest_groups(texts: DataFrame, min_size: int) -> DataFrame:
    """Return the narrowest ``group`` with at least ``min_size`` texts for each ``origin``."""
    origin_counts = texts.groupBy("origin", "group").count()
    group_sizes = origin_counts.groupBy("group").agg(F.sum("count").alias("size"))
    eligible = keep_matching(
        origin_counts, group_sizes.filter(col("size") >= min_size), "group"
    )
    return eligible.groupBy("origin").agg(F.min("group").alias("group"))
