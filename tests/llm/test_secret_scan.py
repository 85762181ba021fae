"""Test secret scanning against Python regular expressions. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from carelake.llm import queries
from carelake.llm.randomness import (
    ENCODINGS,
    control_false_discovery_rate,
    run_randomness_tests,
)
from carelake.llm.secret_scan import redact_secrets, scan_secrets
from tests.comparison import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    doc,
    make_edge_case_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
NON_SECRET_TOKENS = (
    *(
        "AbstractSingletonProxyFactoryBean",
        "usr/local/lib/python3/site-packages",
        "ab" * 20 + "XY",
    ),
    *(
        "this_is_a_long_variable_name_2",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "-" * 40,
        "9" * 23,
    ),
    *(
        "Donaudampfschifffahrtsgesellschaft",
        "how-to-bake-bread-in-2020",
        "MAX_CONCURRENT_JOBS_PER_NODE",
    ),
)


def find_reference_spans(text: str | None, whole_matches: bool = False) -> list[dict]:
    spans = [
        (
            match.start(0 if whole_matches else group),
            pattern_index,
            match.end(group),
            kind,
        )
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = (
        *(
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "secret",
            "ſecret",
            "passwd",
            "=",
            ":",
            " ",
            '"',
        ),
        *(
            "'",
            "\n",
            "😀",
            "é",
            "abc",
            "hunter22",
            "AKIA",
            "ABCDEFGH23",
            "0123456789abcdef",
            "token=",
        ),
    )
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(150)]
    texts += [
        "token=token = abcdefg",
        "f" * 24,
        "f" * 23,
        " ".join(["secret=abcdef"] * 20_000),
    ]
    rows = [
        *map(doc, range(len(texts)), texts),
        *[doc(None, "token: abcdef")] * 2,
        *make_edge_case_documents(),
    ]

    scanned_df = scan_secrets(with_conflicting_columns(table(spark, rows)))
    actual = collect_rows(scanned_df)
    assert len(actual) == len(rows)
    assert_columns_preserved(scanned_df, actual, "secrets")
    for row in actual:
        assert [
            span for span in row["secrets"] if span["kind"] != "random"
        ] == find_reference_spans(row["text"])


def test_detects_random_keys_without_false_positives(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for length in (22, 32, 44, 90)
        for _ in range(10)
    ]
    tokens = [*keys, *NON_SECRET_TOKENS]
    scanned_df = scan_secrets(
        table(spark, [doc(n, f"sée {token}.") for n, token in enumerate(tokens)])
    )
    flagged = {
        row["text"][span["start"] : span["end"]]
        for row in collect_rows(scanned_df)
        for span in row["secrets"]
        if span["kind"] == "random"
    }
    assert flagged <= set(keys)
    assert len(flagged) >= 0.95 * len(keys)


def test_randomness_p_values_match_manual_calculation(spark):
    token = "0f1e2d3c4b5a69788796a5b4"
    tokens_df = spark.createDataFrame(
        [(token,), (None,), ("",), ("a b",)], "token string"
    )
    results = {
        row["token"]: row for row in collect_rows(run_randomness_tests(tokens_df))
    }
    assert all(
        results[invalid_token]["p_value"] is None for invalid_token in (None, "", "a b")
    )

    def normal_sf(z: float) -> float:
        return 1 - NormalDist().cdf(z)

    def chi_squared_sf(statistic: float, dof: int) -> float:
        variance = 2 / (9 * dof)
        return normal_sf(((statistic / dof) ** (1 / 3) - 1 + variance) / variance**0.5)

    codes = [int(symbol, 16) for symbol in token]
    pairs = list(zip(codes, codes[1:]))
    expected = {
        "p_symbols": chi_squared_sf(
            sum((codes.count(c) - 1.5) ** 2 / 1.5 for c in range(16)), 15
        ),
        "p_classes": chi_squared_sf((16 - 15) ** 2 / 15 + (8 - 9) ** 2 / 9, 1),
        "p_runs": 2
        * normal_sf(abs(2 * sum((a < 8) != (b < 8) for a, b in pairs) - 23) / 23**0.5),
        "p_serial": 2
        * normal_sf(
            abs(sum((a - 7.5) * (b - 7.5) for a, b in pairs)) / 21.25 / 23**0.5
        ),
    }
    assert results[token]["encoding"] == "hex"
    assert {name: results[token][name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )
    assert results[token]["p_value"] == pytest.approx(
        4 * min(expected.values()), abs=1e-6
    )


def test_false_discovery_rate_is_controlled_per_length_over_distinct_tokens(spark):
    short_rows = [(20, p) for p in (0.001, 0.028, 0.029, 0.5, 0.9)]
    long_rows = [(64, p) for p in (*[0.028] * 50, 0.3, 0.5, 0.7, 0.9)]
    p_values_df = spark.createDataFrame(
        short_rows + long_rows, "length int, p_value double"
    ).withColumns({"encoding": lit("hex"), "token_hash": xxhash64("p_value")})
    results = collect_rows(control_false_discovery_rate(p_values_df, 0.05))
    non_random = Counter(
        (row["length"], row["p_value"]) for row in results if not row["random"]
    )
    assert non_random == {(20, 0.001): 1, (20, 0.028): 1, (20, 0.029): 1}


def test_overlapping_spans_are_redacted_once(spark):
    texts = ["a" * 24 + " é token=" + "0f" * 15 + "XYZ!", "nothing", None]
    scanned_df = scan_secrets(table(spark, list(map(doc, range(3), texts)))).orderBy(
        "doc_id"
    )
    redacted = scanned_df.select(redact_secrets(col("text"), col("secrets"))).collect()
    assert [text for (text,) in redacted] == [
        "[SECRET] é token=[SECRET]!",
        "nothing",
        None,
    ]


def test_scan_handles_empty_input(spark):
    assert scan_secrets(table(spark, [])).isEmpty()


def test_query_hashes_match_reference_spans(spark, data_dir):
    folder = data_dir / "sf0.01"
    actual = {
        row["doc_id"]: row
        for row in collect_rows(queries.secret_scan(spark, str(folder)))
    }
    for row in read_parquet_rows(folder, "documents"):
        spans, result = (
            find_reference_spans(row["text"], whole_matches=True),
            actual[row["doc_id"]],
        )
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        assert result["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert result["n_assign"] + result["n_access"] + result["n_hex"] == len(spans)


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = ["😀 Token = 'hunter22'", "password=short", "secret:" + "f" * 24, None]
    table(spark, list(map(doc, range(4), texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_rows(queries.secret_scan(spark, str(tmp_path)))
    expected = ["assign:2:19", "", "assign:0:31,hex:7:31", ""]
    assert [row["n_assign"] for row in actual] == [1, 0, 1, 0]
    assert [row["base_sha256"] for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
