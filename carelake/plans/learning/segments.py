"""K-means patient segmentation by age, encounters, diagnoses and expenses."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
)

from carelake.functions.numbers import null_to_zero
from carelake.operators.literals import nested_literal, single_row_df
from carelake.plans.population.views import Population
from carelake.session import checkpoint, run_concurrently
from carelake.sources.layers import Layer, Release

FEATURE_COLUMNS = ("age", "total_encounters", "total_conditions", "total_expenses")

# k-means converges to a local optimum, so run several initializations and keep the best result.
KMEANS_INITIALIZATIONS = (("k-means||", 1), ("k-means||", 2), ("random", 3))


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the four features, and cluster centroids in standardized units."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, patients: DataFrame, k: int) -> Self:
        """Fit up to ``k`` clusters, merging duplicate feature vectors into weighted points."""
        num_patients, means, stddevs = patients.agg(
            count("*"),
            array(*(null_to_zero(avg(feature)) for feature in _build_features())),
            array(
                *(null_to_zero(stddev_pop(feature)) for feature in _build_features())
            ),
        ).first()
        if num_patients == 0:
            return cls(means, stddevs, [])

        scaled_features = _standardize_features(means, stddevs)
        points = patients.groupBy(array(*scaled_features).alias("point")).agg(
            array_to_vector("point").alias("features"),
            count("*").cast("double").alias("weight"),
        )
        return cls(
            means, stddevs, _fit_best_centroids(points.select("features", "weight"), k)
        )

    @classmethod
    def load(cls, release: Release) -> Self:
        """Load a segmentation saved by ``publish_segments``."""
        return cls(**release["segmentation"].first().asDict())

    def assign(self, patients: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the zero-based index of each patient's nearest centroid."""
        scaled_features = _standardize_features(self.means, self.deviations)
        squared_distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        ).cast("array<double>")
        nearest_index = (
            array_position(squared_distances, array_min(squared_distances)) - 1
        )
        return patients.withColumn("segment", nearest_index.cast("int"))


def publish_segments(population: Population, layer: Layer, k: int = 5) -> Release:
    """Cluster patients with a non-null age and publish ``segments`` and ``segmentation``."""
    patients = checkpoint(
        population.patients(*FEATURE_COLUMNS).filter(isnotnull("age"))
    )
    segmentation = Segmentation.fit(patients, k)
    params_df = single_row_df(
        layer.spark,
        means=lit(segmentation.means),
        deviations=lit(segmentation.deviations),
        centres=nested_literal(segmentation.centres, "array<array<double>>"),
    )
    return layer.publish(
        {"segments": segmentation.assign(patients), "segmentation": params_df}
    )


def _build_features() -> list[Column]:
    """Return age and the log-transformed long-tailed measures, clipping negative values to zero."""
    age, *measures = (col(name).cast("double") for name in FEATURE_COLUMNS)
    return [age, *(log1p(greatest(measure, lit(0))) for measure in measures)]


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(_build_features(), means, stddevs)
    ]


def _fit_best_centroids(points: DataFrame, k: int) -> list[list[float]]:
    points = checkpoint(points)
    if len(first_points := points.take(k + 1)) <= k:
        return sorted(point.features.tolist() for point in first_points)

    def fit_kmeans(init_mode: str, seed: int) -> tuple[int, float, list[list[float]]]:
        kmeans = KMeans(
            k=k, weightCol="weight", initMode=init_mode, seed=seed, maxIter=50, tol=0.01
        )
        kmeans_model = kmeans.fit(points)
        cluster_sizes = kmeans_model.summary.clusterSizes
        centroids = [
            centroid.tolist()
            for centroid, size in zip(kmeans_model.clusterCenters(), cluster_sizes)
            if size
        ]
        return k - len(centroids), kmeans_model.summary.trainingCost, centroids

    fit_jobs = {
        f"{init_mode} {seed}": partial(fit_kmeans, init_mode, seed)
        for init_mode, seed in KMEANS_INITIALIZATIONS
    }
    _, _, centroids = min(run_concurrently(points.sparkSession, fit_jobs).values())
    return centroids
