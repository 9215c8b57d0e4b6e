"""Behavioural user segmentation with k-means, selecting k by silhouette score."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from starsift.functions.draws import DEFAULT_SEED
from starsift.models.evaluation import silhouette
from starsift.models.training import (
    PARALLEL_FITS,
    SearchResult,
    fit_on_columns,
    param_grid,
    repartition_deterministically,
    untrained_model,
    validation_split,
)
from starsift.operators.joins import join_null_safe
from starsift.operators.users import USER_FEATURES, USER_KEY
from starsift.runtime import run_concurrently

# Candidate values of k, and the iteration limit for each fit.
SEGMENT_COUNTS = (3, 5, 8)
MAX_ITERATIONS = 20

POINTS_PER_PARTITION = 2_000_000

# One extremely active user can dominate a k-means|| initialisation step, so MLlib's default of
# two steps can produce fewer than k centroids. Bahmani et al. (2012) recommend five.
INIT_STEPS = 5


def fit_segments(
    users: DataFrame,
    k: int,
    features: Sequence[str] = USER_FEATURES,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit Euclidean k-means on unscaled ``features``. The model adds a zero-based ``segment``."""
    return _fit_clusterings(users, features, [_build_kmeans(k, seed)])[0]


def assign_segments(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add each user's ``segment``, the index of the nearest centroid."""
    return model.transform(users).select(*users.columns, "segment")


def search_segment_counts(
    users: DataFrame,
    k_values: Sequence[int] = SEGMENT_COUNTS,
    features: Sequence[str] = USER_FEATURES,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FITS,
) -> SearchResult:
    """Compute the validation silhouette score for each number of segments ``k``.

    ``users`` is scanned several times and should be cached or materialised.
    """
    candidates = param_grid(k=k_values)
    fit_df, validation_df = validation_split(users, USER_KEY, seed)
    estimators = [_build_kmeans(candidate["k"], seed) for candidate in candidates]
    models = _fit_clusterings(fit_df, features, estimators, parallelism)
    scorers = [
        partial(silhouette, assign_segments(model, validation_df), features, "segment")
        for model in models
    ]
    scores = run_concurrently(users.sparkSession, scorers, parallelism)
    return SearchResult("silhouette", candidates, scores, higher_is_better=True)


def describe_segments(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each segment's user count, share of all users and feature means."""
    segments = (
        join_null_safe(profiles, assignments, USER_KEY)
        .groupBy("segment")
        .agg(
            count("*").alias("user_count"),
            avg("review_count").alias("mean_review_count"),
            avg("avg_rating_given").alias("mean_rating"),
            avg("avg_review_length").alias("mean_length"),
        )
    )
    total_users = F.sum("user_count").over(Window.partitionBy())
    return segments.select(
        "segment",
        "user_count",
        (col("user_count") / total_users).alias("user_share"),
        total_users.alias("total_users"),
        "mean_review_count",
        "mean_rating",
        "mean_length",
    )


def segment_moves(assignments: DataFrame) -> DataFrame:
    """Count user transitions from ``previous_segment`` (null for new users) to ``segment``.

    ``share`` is the count as a fraction of all users with the same previous segment.
    """
    transitions = assignments.groupBy("previous_segment", "segment").agg(
        count("*").alias("user_count")
    )
    previous_segment_total = F.sum("user_count").over(
        Window.partitionBy("previous_segment")
    )
    return transitions.withColumn("share", col("user_count") / previous_segment_total)


def _fit_clusterings(
    users: DataFrame,
    features: Sequence[str],
    estimators: Sequence[KMeans],
    parallelism: int = 1,
) -> list[PipelineModel]:
    row_count = users.count()
    if not row_count:
        return [untrained_model(segment="CAST(NULL AS int)")] * len(estimators)
    points = repartition_deterministically(
        users, USER_KEY, row_count, POINTS_PER_PARTITION
    ).select(*features)
    return fit_on_columns(points, features, estimators, parallelism)


def _build_kmeans(k: int, seed: int) -> KMeans:
    return KMeans(
        k=k,
        maxIter=MAX_ITERATIONS,
        initSteps=INIT_STEPS,
        seed=seed,
        predictionCol="segment",
        # The block solver fails when there are fewer distinct users than segments.
        solver="row",
    )
