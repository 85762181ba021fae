"""A battery of tests for whether a token was drawn at random, in built-in functions only.

Each test's null hypothesis is that the symbols are independent and uniform over the alphabet of
the token's encoding. Words, paths and identifiers fail; generated keys pass.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    cbrt,
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    floor,
    greatest,
    instr,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    log2,
    regexp_count,
    regexp_like,
    replace,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from carelake.functions.records import record

# The usual alphabets of keys, smallest first. A token has the first one that can spell it.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}

# P-values are counted on a logarithmic grid, so that their histogram has a bounded size.
GRID_STEPS_PER_DECADE = 100
MIN_P_VALUE = 1e-30

# Abramowitz and Stegun 7.1.26: erfc(x) is about exp(-x^2) times this polynomial in 1/(1 + scale x).
ERFC_SCALE = 0.3275911
ERFC_POLYNOMIAL = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding``, the p-values of four tests, and their joint ``p_value``.

    - ``p_symbols``: chi-squared test of the counts of all symbols of the alphabet.
    - ``p_classes``: the same for digits, capitals and the rest, which has power on short tokens.
    - ``p_runs``: the number of runs of symbols from the lower and the upper half of the alphabet.
    - ``p_serial``: the correlation of each symbol's value with the next one's.

    The joint value is the smallest with Bonferroni's correction. All are null for a token that is
    null, shorter than two characters or in no known encoding.
    """
    token = col("token")
    alphabet = col("_encoding.alphabet")
    codes = col("_codes")
    coded = (
        tokens.withColumn("_encoding", _detect_encoding(token))
        .withColumn(
            "_codes", transform(split(token, ""), lambda c: instr(alphabet, c) - 1)
        )
        .withColumns(
            {"_length": size(codes).cast("double"), "_symbols": F.length(alphabet)}
        )
    )
    length = col("_length")
    symbols = col("_symbols")
    scores = coded.withColumns(
        {
            "_symbols_z": _symbol_uniformity_score(token, alphabet, length, symbols),
            "_classes_z": _class_uniformity_score(token, alphabet, length, symbols),
            "_runs_z": F.abs(_runs_test_score(codes, length, symbols)),
            "_serial_z": F.abs(_serial_correlation_score(codes, length, symbols)),
        }
    )
    tests = {
        "p_symbols": _normal_survival_function(col("_symbols_z")),
        "p_classes": _normal_survival_function(col("_classes_z")),
        "p_runs": 2 * _normal_survival_function(col("_runs_z")),
        "p_serial": 2 * _normal_survival_function(col("_serial_z")),
    }
    joint = when(alphabet.isNotNull(), least(least(*tests) * len(tests), lit(1.0)))
    return scores.withColumns(tests).select(
        *tokens.columns,
        col("_encoding.name").alias("encoding"),
        *tests,
        joint.alias("p_value"),
    )


def control_false_discovery_rate(tested: DataFrame, rate: float) -> DataFrame:
    """Add ``random``: whether the hypothesis of randomness stands for a tested token.

    ``tested`` has ``encoding``, ``length``, ``p_value`` and a ``token_hash``. The procedure of
    Benjamini and Hochberg runs on the distinct tokens of each encoding and each doubling of the
    length, because the tests' power and the share of true keys both depend on the length. Within
    each such stratum, at most ``rate`` of the tokens that are cleared are expected to be random.
    P-values are rounded up to the grid, which only makes that safer.
    """
    decades = -log10(greatest("p_value", lit(MIN_P_VALUE)))
    placed = tested.withColumns(
        {
            "_stratum": record("encoding", doubling=floor(log2("length"))),
            "_step": floor(decades * GRID_STEPS_PER_DECADE),
        }
    )
    histogram = (
        placed.filter(isnotnull("p_value"))
        .groupBy("_stratum", "_step")
        .agg(count_distinct("token_hash").alias("tokens"))
    )
    stratum = Window.partitionBy("_stratum")
    rank = F.sum("tokens").over(stratum.orderBy(desc("_step")))
    p_value = F.pow(10, -col("_step") / GRID_STEPS_PER_DECADE)
    cutoffs = (
        histogram.withColumn("_level", rate * rank / F.sum("tokens").over(stratum))
        .filter(p_value <= col("_level"))
        .groupBy("_stratum")
        .agg(F.min("_step").alias("_cutoff"))
    )
    stands = isnull("_cutoff") | (col("_step") < col("_cutoff"))
    # A length has at most 31 doublings, so there are at most 31 cutoffs per encoding.
    return placed.join(broadcast(cutoffs), "_stratum", "left").select(
        *tested.columns, (isnotnull("p_value") & stands).alias("random")
    )


def _detect_encoding(token: Column) -> Column:
    return coalesce(
        *(
            when(
                token.rlike(rf"\A[{alphabet}]{{2,}}\z"),
                record(name=lit(name), alphabet=lit(alphabet)),
            )
            for name, alphabet in ENCODINGS.items()
        )
    )


def _symbol_uniformity_score(
    token: Column, alphabet: Column, length: Column, symbols: Column
) -> Column:
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    return _chi_squared_to_z_score(
        _array_sum(squared_counts) * symbols / length - length, symbols - 1
    )


def _class_uniformity_score(
    token: Column, alphabet: Column, length: Column, symbols: Column
) -> Column:
    classes = F.filter(
        lit(["[0-9]", "[A-Z]", "[^0-9A-Z]"]), lambda c: regexp_like(alphabet, c)
    )

    def squared_over_expected(members: Column) -> Column:
        expected = length * regexp_count(alphabet, members) / symbols
        return F.pow(regexp_count(token, members), 2) / expected

    statistic = _array_sum(transform(classes, squared_over_expected)) - length
    return _chi_squared_to_z_score(statistic, size(classes) - 1)


def _runs_test_score(codes: Column, length: Column, symbols: Column) -> Column:
    # Alphabets are of even size, so each neighbour changes halves like the toss of a fair coin.
    changes = _sum_adjacent_pairs(
        codes, lambda a, b: ((2 * a < symbols) != (2 * b < symbols)).cast("double")
    )
    return try_divide(2 * changes - (length - 1), sqrt(length - 1))


def _serial_correlation_score(codes: Column, length: Column, symbols: Column) -> Column:
    mean = (symbols - 1) / 2
    variance = (symbols * symbols - 1) / 12
    products = _sum_adjacent_pairs(codes, lambda a, b: (a - mean) * (b - mean))
    return try_divide(products, variance * sqrt(length - 1))


def _sum_adjacent_pairs(codes: Column, term) -> Column:
    pairs = size(codes) - 1
    return _array_sum(
        zip_with(F.slice(codes, 1, pairs), F.slice(codes, 2, pairs), term)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def _chi_squared_to_z_score(statistic: Column, degrees: Column) -> Column:
    """Wilson and Hilferty's transform of a chi-squared statistic into a standard normal one."""
    variance = 2 / (9 * degrees)
    return (cbrt(statistic / degrees) - 1 + variance) / sqrt(variance)


def _normal_survival_function(z: Column) -> Column:
    t = 1 / (1 + ERFC_SCALE * F.abs(z) / 2**0.5)
    polynomial = lit(0.0)
    for coefficient in reversed(ERFC_POLYNOMIAL):
        polynomial = (polynomial + coefficient) * t
    beyond = polynomial * exp(-z * z / 2) / 2
    return when(z >= 0, beyond).otherwise(1 - beyond)
