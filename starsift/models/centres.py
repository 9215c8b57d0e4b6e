"""Deterministic k-means: Lloyd's algorithm with initial centroids at fixed quantiles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, get, transform

from starsift.functions.literals import complex_literal
from starsift.functions.numbers import squared_distance
from starsift.operators.quantiles import discrete_quantile, rank_values
from starsift.runtime import cut_lineage


@dataclass(frozen=True)
class KMeansResult:
    """Final centroids, cluster sizes from the last iteration, and the number of iterations run."""

    positions: list[list[float]]
    sizes: list[int]
    iterations: int


def run_kmeans(
    df: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    k: int = 3,
    max_iterations: int = 20,
    tolerance: float = 1e-4,
) -> KMeansResult:
    """Cluster ``df``, starting from the median points of k equal-sized buckets sorted by ``order_by``.

    Points are assigned to the nearest centroid, with ties going to the lower index. Centroids are
    updated to their cluster means until none moves more than ``tolerance``. Duplicate points are
    pre-aggregated into counts, and each iteration is one aggregation that returns up to k rows.
    """
    coordinates = [col(name).cast("double").alias(name) for name in features]
    points = cut_lineage(df.groupBy(*coordinates).count())
    centroids = _initial_centroids(points, features, order_by, k)
    assignment = _nearest_centroid(features).alias("centre")
    cluster_aggs = [
        F.sum("count").alias("size"),
        _centroid_shift(features).alias("offset"),
    ]
    sizes, iterations, max_shift = [], 0, math.inf
    while centroids and max_shift > tolerance and iterations < max_iterations:
        with_centroids = points.withColumn(
            "centres", complex_literal(centroids, "array<array<double>>")
        )
        updates = (
            with_centroids.select("*", assignment)
            .groupBy("centre")
            .agg(*cluster_aggs)
            .collect()
        )
        sizes = [0] * k
        for cluster_id, size, offset in updates:
            sizes[cluster_id] = size
            centroids[cluster_id] = [
                coord + delta for coord, delta in zip(centroids[cluster_id], offset)
            ]
        max_shift = max(math.hypot(*update.offset) for update in updates)
        iterations += 1
    return KMeansResult(centroids, sizes, iterations)


def _initial_centroids(
    points: DataFrame, features: Sequence[str], order_by: Sequence[str], k: int
) -> list[list[float]]:
    point = array(*features)
    bucket_medians = [
        discrete_quantile(point, Fraction(2 * bucket + 1, 2 * k)) for bucket in range(k)
    ]
    return [
        centroid
        for centroid in rank_values(points, order_by).agg(*bucket_medians).first()
        if centroid
    ]


def _nearest_centroid(features: Sequence[str]) -> Column:
    point = [col(name) for name in features]
    distances = transform(
        "centres",
        lambda centroid: squared_distance(
            point, [centroid[i] for i in range(len(point))]
        ),
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _centroid_shift(features: Sequence[str]) -> Column:
    """Return the offset from a centroid to its cluster mean.

    Averaging offsets avoids rounding drift when all points in a cluster equal its centroid.
    """
    centroid = get("centres", "centre")
    weight = col("count")
    offsets = [col(name) - centroid[axis] for axis, name in enumerate(features)]
    return array(*[F.sum(offset * weight) / F.sum(weight) for offset in offsets])
