"""Detect credentials in text using regex rules and randomness tests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from carelake.functions.records import record
from carelake.llm.corpus import ROW_KEY, join_annotations, row_key, text_or_empty
from carelake.llm.randomness import control_false_discovery_rate, run_randomness_tests
from carelake.session import scratch_table

RANDOM_KIND = "random"
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The secret is capture group ``group`` of ``pattern``. The group must be at the end of the match,
    and values shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Match values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
DEFAULT_SECRET_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_SECRET_RULES,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans sorted by start and then by rule.

    Positions are zero-based code point offsets and the end is exclusive. Each rule yields its
    leftmost non-overlapping matches; matches from different rules may overlap. A final ``random``
    rule matches tokens of at least ``min_token_length`` key characters that pass the tests in
    ``randomness``. It excludes plain numbers and lowercase or capitalized words.

    By default a span covers the rule's capture group, which is the secret itself. With
    ``whole_matches`` it covers the full match, such as an assignment including the variable name;
    the minimum length still applies to the group.

    Null or empty text has no spans. Duplicate rows get the same spans, and each distinct token
    counts once towards false discovery rate control. Secrets are never written to scratch storage.
    """
    rules = [*rules, SecretRule(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_token_length},}}")]
    is_random_rule = col("rule") == len(rules) - 1
    is_word_or_number = col("value").rlike(r"\A(?:[0-9]+|[A-Z]?[a-z]+)\z")
    matches = _matches(docs, rules).withColumn(
        "token", when(is_random_rule & ~is_word_or_number, col("value"))
    )
    span_length = col("match_length") if whole_matches else F.length("value")
    test_results = scratch_table(
        run_randomness_tests(matches)
        .filter(~is_random_rule | isnotnull("p_value"))
        .select(
            ROW_KEY,
            "rule",
            (col("end") - span_length).alias("start"),
            "end",
            "encoding",
            "p_value",
            F.length("value").alias("length"),
            xxhash64("token").alias("token_hash"),
        )
    )

    span = record("start", "rule", "end")
    annotations = (
        control_false_discovery_rate(test_results, false_discovery_rate)
        .filter(~is_random_rule | col("random"))
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    joined, annotation_col = join_annotations(docs, row_key("text"), annotations)
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        col(annotation_col).spans,
        lambda s: record(kind=kinds[s.rule], start=s.start, end=s.end),
    )
    return joined.withColumn("secrets", coalesce(spans, array().cast(SPANS_TYPE))).drop(
        annotation_col
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace ``secrets`` in ``text`` with ``mask``, merging overlapping spans. Null stays null."""

    def mask_span(state: Column, span: Column) -> Column:
        gap = substr(text, state.end + 1, span.start - state.end)
        masked = when(span.start >= state.end, concat(state.done, gap, lit(mask)))
        return record(
            done=masked.otherwise(state.done), end=greatest(state.end, span.end)
        )

    initial_state = record(done=lit(""), end=lit(0).cast("bigint"))
    return aggregate(
        secrets,
        initial_state,
        mask_span,
        lambda state: concat(state.done, substr(text, state.end + 1)),
    )


def _matches(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per match: row key, ``rule`` index, ``value``, ``match_length`` and ``end``.

    The ``end`` offset is the running total of the lengths of the matches and the gaps before them.
    """
    text = col("text")
    matches_df = docs.select("doc_id", "text").withColumn(
        "matches",
        array(
            *(
                regexp_extract_all(text_or_empty(), lit(rule.pattern), 0)
                for rule in rules
            )
        ),
    )

    def build_rule_matches(rule_index: int, rule: SecretRule) -> Column:
        def to_match_struct(match: Column, gap: Column) -> Column:
            value = (
                regexp_extract(match, rule.pattern, rule.group) if rule.group else match
            )
            length = F.length(match)
            return record(
                rule=lit(rule_index),
                value=value,
                match_length=length,
                advance=F.length(gap) + length,
            )

        matches = col("matches")[rule_index]
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, to_match_struct))

    all_matches = flatten(
        array_compact(array(*map(build_rule_matches, range(len(rules)), rules)))
    )
    running_window = Window.partitionBy(ROW_KEY, "rule").orderBy("pos")
    min_lengths = lit([rule.min_length for rule in rules])
    return (
        matches_df.withColumn(ROW_KEY, row_key("text"))
        .select(ROW_KEY, posexplode(all_matches))
        .select(ROW_KEY, "pos", "col.*")
        .distinct()
        .select(
            ROW_KEY,
            "rule",
            "value",
            "match_length",
            F.sum("advance").over(running_window).alias("end"),
        )
        .filter(F.length("value") >= min_lengths[col("rule")])
    )
