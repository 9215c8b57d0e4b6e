"""User behaviour profiles aggregated from reviews."""

from collections.abc import Mapping

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    lit,
    rint,
    stddev_samp,
    struct,
    to_json,
    when,
)

USER_KEY = ("user_id",)
USER_FEATURES = ("review_count", "avg_rating_given", "avg_review_length")
SCALED_USER_FEATURES = ("z_review_count", "z_rating", "z_length")
SCALED_NAMES = dict(zip(USER_FEATURES, SCALED_USER_FEATURES))


def user_profiles(cleaned_reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate review count, mean rating, mean capped length and any ``extra_aggs`` per user.

    Reviews with a null user ID are grouped as a single user.
    """
    return cleaned_reviews.groupBy("user_id").agg(
        F.count("*").alias("review_count"),
        avg("stars").alias("avg_rating_given"),
        avg("review_length").alias("avg_review_length"),
        *extra_aggs,
    )


def update_profiles(profiles: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Incrementally update ``profiles`` with cleaned ``new_reviews``. Both may be streams.

    Stars and lengths are integers, so rounding mean times count recovers their exact sums.
    """
    count = col("review_count")
    existing_totals = profiles.select(
        "user_id",
        "review_count",
        rint(col("avg_rating_given") * count).alias("stars"),
        rint(col("avg_review_length") * count).alias("review_length"),
    )
    deltas = new_reviews.select(
        "user_id", lit(1).alias("review_count"), "stars", "review_length"
    )
    return (
        existing_totals.unionByName(deltas)
        .groupBy("user_id")
        .agg(
            F.sum(count).alias("review_count"),
            (F.sum("stars") / F.sum(count)).alias("avg_rating_given"),
            (F.sum("review_length") / F.sum(count)).alias("avg_review_length"),
        )
    )


def active_user_profiles(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Profile the users in ``recent`` across both cleaned tables, adding an ``is_new`` flag."""
    columns = ["user_id", "stars", "review_length"]
    all_reviews = history.select(*columns, lit(False).alias("recent")).union(
        recent.select(*columns, lit(True))
    )
    profiles = user_profiles(
        all_reviews,
        bool_and("recent").alias("is_new"),
        bool_or("recent").alias("is_active"),
    )
    return profiles.filter("is_active").drop("is_active")


def standardise(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Add the z-score of each ``column_map`` column under its mapped name; 0 if it is constant."""
    with_moments = df.withColumn("_moments", _compute_moments(df, column_map).scalar())
    return with_moments.selectExpr(*_z_score_exprs(column_map))


def fit_scaler(df: DataFrame, column_map: Mapping[str, str]) -> SQLTransformer:
    """Return a persistable ML stage that applies :func:`standardise` with the moments of ``df``."""
    moments = _compute_moments(df, column_map)
    moments_json = moments.select(to_json("moments")).first()[0]
    literal = (
        f"from_json('{moments_json}', '{moments.schema[0].dataType.simpleString()}')"
    )
    source = f"(SELECT *, {literal} AS _moments FROM __THIS__)"
    return SQLTransformer(
        statement=f"SELECT {', '.join(_z_score_exprs(column_map))} FROM {source}"
    )


def scale_profiles(profiles: DataFrame) -> DataFrame:
    """Standardise the user features so that review length does not dominate the others."""
    return standardise(profiles, SCALED_NAMES).select("user_id", *SCALED_USER_FEATURES)


def activity_distribution(profiles: DataFrame) -> DataFrame:
    """Count users by review count, with cumulative shares of users and reviews.

    The unpartitioned window sees one row per distinct count: at most sqrt(2 N) for N reviews.
    """
    histogram = profiles.groupBy("review_count").agg(
        F.count("*").alias("user_count"),
        avg("avg_rating_given").alias("mean_rating"),
        avg("avg_review_length").alias("mean_length"),
    )
    cumulative_window = Window.orderBy("review_count")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    users = F.sum("user_count")
    reviews = F.sum(col("user_count") * col("review_count"))
    return histogram.withColumns(
        {
            "cumulative_user_share": users.over(cumulative_window)
            / users.over(full_window),
            "cumulative_review_share": reviews.over(cumulative_window)
            / reviews.over(full_window),
        }
    )


def _compute_moments(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Return one struct with each column's mean and standard deviation (null if constant).

    Constant columns are detected by comparing min and max, because merging partial aggregates
    can leave a tiny nonzero standard deviation from floating-point error.
    """
    column_stats = [
        struct(
            avg(name).alias("mean"),
            when(F.min(name) < F.max(name), stddev_samp(name)).alias("deviation"),
        ).alias(name)
        for name in column_map
    ]
    return df.agg(struct(*column_stats).alias("moments"))


def _z_score_exprs(column_map: Mapping[str, str]) -> list[str]:
    """Build the select expressions that replace the ``_moments`` column with z-scores."""
    z_scores = [
        f"coalesce(try_divide({name} - _moments.{name}.mean, _moments.{name}.deviation), 0) AS {alias}"
        for name, alias in column_map.items()
    ]
    return ["* EXCEPT (_moments)", *z_scores]
