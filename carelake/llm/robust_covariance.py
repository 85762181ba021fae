"""Minimum covariance determinant estimates for many groups at once, in built-in functions only.

The estimate of a group is the mean and covariance of that share of its points whose covariance has
the smallest determinant, so the remaining points cannot distort it. The identity is added to every
covariance, as in the regularized estimator of Boudt and others: a feature that most points agree on
then still has a spread of 1, and features should be scaled with that in mind.

The models are a table with a row per group, and each step is one aggregate over all points.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, count
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, log2, median, row_number

from carelake.operators.joins import lookup
from carelake.session import scratch_table

BINS_PER_DOUBLING = 16
REWEIGHTING_QUANTILE = 0.975

# Up to this many values of models, some 40 MB, are sent to the points, which then never move.
MAX_BROADCAST_VALUES = 5_000_000


def fit_mcd(
    points: DataFrame,
    features: Sequence[str],
    support: float = 0.75,
    tolerance: float = 0.02,
) -> DataFrame:
    """One model per ``group`` of the ``points``, for use with ``squared_distance``.

    Rousseeuw and Van Driessen's concentration steps run from two starts, the coordinate-wise median
    and the plain estimate, until no log-determinant falls by more than ``tolerance``. The better
    result is then refitted on all points that it does not find outlying. Features should lie on a
    binary grid, which makes their sums exact and bounds the memory of the medians.
    """
    moments = _Moments(features)
    plain = moments.model(
        points.groupBy("group").agg(*moments.sums()), 1.0, "group", "'plain' AS start"
    )
    medians = points.groupBy("group").agg(
        *(median(name).alias(name) for name in features)
    )
    models = scratch_table(
        plain.unionByName(moments.sphere(medians, "group", "'median' AS start"))
    )
    is_small = models.count() * len(models.columns) <= MAX_BROADCAST_VALUES

    def with_models(table: DataFrame) -> DataFrame:
        # A merge join is the kind whose hot groups adaptive execution splits.
        return lookup(points, table.hint("broadcast" if is_small else "merge"), "group")

    while True:
        models = scratch_table(
            _run_concentration_step(with_models(models), moments, support)
        )
        if not models.filter(col("earlier") - col("log_det") > tolerance).count():
            break

    rank = row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    best = scratch_table(models.withColumn("rank", rank).filter(col("rank") == 1))
    limit = chi_squared_quantile(REWEIGHTING_QUANTILE, len(features))
    inliers = with_models(best).filter(squared_mahalanobis_distance(features) <= limit)
    refitted = inliers.groupBy("group").agg(*moments.sums())
    return scratch_table(moments.model(refitted, REWEIGHTING_QUANTILE, "group"))


def squared_mahalanobis_distance(features: Sequence[str]) -> Column:
    """The squared Mahalanobis distance of a point that has been joined to its model."""
    offsets = [f"({name} - mean_{i})" for i, name in enumerate(features)]
    return expr(
        " + ".join(
            f"{1 if i == j else 2} * inverse_{i}_{j} * {offsets[i]} * {offsets[j]}"
            for i, j in _upper_triangle_indices(len(features))
        )
    )


def chi_squared_quantile(share: float, degrees: int) -> float:
    """The squared distance within which ``share`` of a normal distribution lies."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, degrees) < share
            else (low, middle)
        )
    return high


def _run_concentration_step(
    points: DataFrame, moments: "_Moments", support: float
) -> DataFrame:
    """Refit each model on the ``support`` share of its joined ``points`` that is nearest to it.

    Instead of sorting a group, each task sums its points into narrow bins of distance. The nearest
    bins count in full, and the one on the border with the fraction that completes the share.
    """
    distance_bin = floor(
        log2(1 + squared_mahalanobis_distance(moments.features)) * BINS_PER_DOUBLING
    )
    bins = points.groupBy(
        "group", "start", col("log_det").alias("earlier"), distance_bin.alias("bin")
    ).agg(*moments.sums())
    model = Window.partitionBy("group", "start")
    nearer = F.sum("n").over(model.orderBy("bin")) - col("n")
    weight = least((support * F.sum("n").over(model) - nearer) / col("n"), lit(1.0))
    nearest = (
        bins.withColumn("weight", weight)
        .filter(col("weight") > 0)
        .groupBy("group", "start", "earlier")
        .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in moments.terms))
    )
    return moments.model(nearest, support, "group", "start", "earlier")


class _Moments:
    """Turns sums of the features and of their products into means and inverse covariances."""

    def __init__(self, features: Sequence[str]) -> None:
        self.features = features
        self._cells = _upper_triangle_indices(len(features))
        self.terms = {
            "n": "1D",
            **{f"sum_{i}": name for i, name in enumerate(features)},
            **{
                f"sum_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in self._cells
            },
        }

    def sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self.terms.items()]

    def sphere(self, centres: DataFrame, *keys: str) -> DataFrame:
        """Models with the given centres and the identity as their covariance."""
        return centres.selectExpr(
            *keys,
            *(f"{name} AS mean_{i}" for i, name in enumerate(self.features)),
            *(f"{int(i == j)}D AS inverse_{i}_{j}" for i, j in self._cells),
            "double('inf') AS log_det",
        )

    def model(self, sums: DataFrame, share: float, *keys: str) -> DataFrame:
        """Models from sums over the central ``share`` of the points, widened to fit them all."""
        size = len(self.features)
        widening = share / _chi_squared_cdf(chi_squared_quantile(share, size), size + 2)
        table = sums.selectExpr(
            *keys,
            *(f"sum_{i} / n AS mean_{i}" for i in range(size)),
            *(
                f"{widening}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n "
                f"+ {int(i == j)} AS {_cell_column_name(i, j)}"
                for i, j in self._cells
            ),
            "0D AS log_det",
        )
        # Sweeping a symmetric matrix on each of its pivots in turn leaves its negated inverse.
        fixed = table.columns[: len(keys) + size]
        for k in range(size):
            swept = (
                f"{_sweep_expr(i, j, k)} AS {_cell_column_name(i, j)}"
                for i, j in self._cells
            )
            table = table.selectExpr(
                *fixed, *swept, f"log_det + ln({_cell_column_name(k, k)}) AS log_det"
            )
        inverse = (
            f"-{_cell_column_name(i, j)} AS inverse_{i}_{j}" for i, j in self._cells
        )
        return table.selectExpr(*fixed, *inverse, "log_det")


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _cell_column_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _sweep_expr(i: int, j: int, k: int) -> str:
    if i == j == k:
        return f"-1 / {_cell_column_name(k, k)}"
    if k in (i, j):
        return f"{_cell_column_name(i, j)} / {_cell_column_name(k, k)}"
    return f"{_cell_column_name(i, j)} - {_cell_column_name(i, k)} * {_cell_column_name(k, j)} / {_cell_column_name(k, k)}"


def _chi_squared_cdf(limit: float, degrees: int) -> float:
    """The distribution function, as the series of the incomplete gamma function."""
    half, share = limit / 2, 0.0
    for power in count(degrees / 2):
        term = exp(power * log(half) - half - lgamma(power + 1))
        share += term
        if power > half and term < 1e-17:
            break
    return share
