"""Model evaluation metrics.

``accuracy`` and ``rmse`` are aggregate expressions, so they work per group and can share one ``agg``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    equal_null,
    explode,
    greatest,
    isnotnull,
    lit,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
)

from starsift.functions.literals import complex_literal
from starsift.functions.numbers import squared_distance
from starsift.runtime import collect_at_most

MAX_GROUPS = 100_000


def accuracy(label: str, prediction: Column | str) -> Column:
    """Return the fraction of exact matches, or null for empty input. Null predictions count as wrong."""
    return try_divide(count_if(col(label) == _to_column(prediction)), count("*"))


def rmse(label: str, prediction: Column | str) -> Column:
    """Return the unweighted root mean squared error, or null if there are no predictions."""
    error = _to_column(prediction) - col(label)
    return sqrt(avg(error * error))


def accuracy_by(
    predictions: DataFrame, group: str, majority_class: int | None
) -> DataFrame:
    """Return accuracy and the counts of scored, majority-class and correct rows per ``group``."""
    stars = col("stars")
    return predictions.groupBy(group).agg(
        count("*").alias("scored_rows"),
        count_if(stars == lit(majority_class)).alias("baseline_rows"),
        count_if(stars == col("predicted_stars")).alias("correct_rows"),
        accuracy("stars", "predicted_stars").alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Return ``review_count`` for each pair of observed ``stars`` and predicted class in ``classes``."""
    counts = predictions.groupBy("stars", "predicted_stars").count()
    candidate_class = explode(complex_literal(list(classes), "array<int>")).alias(
        "candidate"
    )
    cell_count = when(
        col("predicted_stars") == col("candidate"), col("count")
    ).otherwise(0)
    return (
        counts.select("*", candidate_class)
        .groupBy("stars", "candidate")
        .agg(
            F.sum(cell_count).alias("review_count"), F.sum("count").alias("stars_total")
        )
        .withColumnRenamed("candidate", "predicted_stars")
        .withColumn("share", col("review_count") / col("stars_total"))
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Return ``precision``, ``recall`` and ``f1`` for each observed or predicted class.

    Accuracy alone does not reveal that a model never predicts the minority classes.
    """
    is_correct = equal_null("stars", "predicted_stars")
    class_counts = (
        predictions.groupBy("stars", "predicted_stars")
        .count()
        .unpivot(
            ["count", is_correct.alias("hit")],
            ["stars", "predicted_stars"],
            "side",
            "class",
        )
        .filter(isnotnull("class"))
    )
    is_actual = col("side") == "stars"
    actual, predicted, correct = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (is_actual, ~is_actual, is_actual & col("hit"))
    )
    return class_counts.groupBy(col("class").alias("stars")).agg(
        actual.alias("actual_rows"),
        predicted.alias("predicted_rows"),
        correct.alias("correct_rows"),
        try_divide(correct, predicted).alias("precision"),
        try_divide(correct, actual).alias("recall"),
        (2 * correct / (actual + predicted)).alias("f1"),
    )


def silhouette_scores(
    points: DataFrame, features: Sequence[str], group: str
) -> DataFrame:
    """Add each point's squared-Euclidean ``silhouette`` score; null if there is only one cluster.

    A point's mean squared distance to a cluster is its squared distance to the centroid plus
    the cluster's variance, so two linear passes give the exact score without pairwise
    comparisons. ``points`` is read twice and should be cached or materialized.
    """
    moments = points.groupBy(col(group).alias("id")).agg(
        count("*").alias("size"),
        array(*[avg(name) for name in features]).alias("mean"),
        reduce(add, [var_pop(name) for name in features]).alias("variance"),
    )
    rows = collect_at_most(moments, MAX_GROUPS, "groups")
    if len(rows) < 2:
        return points.withColumn("silhouette", lit(None).cast("double"))
    clusters = complex_literal(
        [row.asDict() for row in rows], f"array<{moments.schema.simpleString()}>"
    )

    def mean_squared_distance(cluster: Column) -> Column:
        centroid = [cluster["mean"][axis] for axis in range(len(features))]
        return (
            squared_distance([col(name) for name in features], centroid)
            + cluster["variance"]
        )

    cluster_position = array_position(clusters["id"], col(group)).cast("int")
    own_cluster = col("_own")
    other_clusters = F.filter(clusters, lambda cluster: cluster["id"] != col(group))
    distances = {
        "_within": try_divide(
            mean_squared_distance(own_cluster) * own_cluster["size"],
            own_cluster["size"] - 1,
        ),
        "_nearest": array_min(transform(other_clusters, mean_squared_distance)),
    }
    intra_dist = col("_within")
    nearest_dist = col("_nearest")
    # Default to 0 where the score is undefined: in a singleton cluster, or if both distances are 0.
    score = coalesce(
        try_divide(nearest_dist - intra_dist, greatest(intra_dist, nearest_dist)),
        lit(0.0),
    )
    with_distances = points.withColumn(
        "_own", element_at(clusters, cluster_position)
    ).withColumns(distances)
    return with_distances.select(*points.columns, score.alias("silhouette"))


def silhouette(points: DataFrame, features: Sequence[str], group: str) -> float | None:
    """Return the mean silhouette score, or None if there are fewer than two clusters."""
    return silhouette_scores(points, features, group).agg(avg("silhouette")).first()[0]


def silhouette_by_group(
    points: DataFrame, features: Sequence[str], group: str
) -> DataFrame:
    """Return each cluster's ``size`` and ``group_silhouette``, along with the ``overall_silhouette``."""
    cluster_scores = (
        silhouette_scores(points, features, group)
        .groupBy(group)
        .agg(count("*").alias("size"), avg("silhouette").alias("group_silhouette"))
    )
    global_window = Window.partitionBy()
    weighted_sum = F.sum(col("group_silhouette") * col("size")).over(global_window)
    return cluster_scores.withColumn(
        "overall_silhouette", weighted_sum / F.sum("size").over(global_window)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
