"""Naive baselines, evaluated on the same held-out rows as the trained models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    hypot,
    inline,
    isnotnull,
    lit,
    min_by,
    negate,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.models.evaluation import rmse
from starsift.operators.joins import join_null_safe
from starsift.operators.monthly import MONTH_KEY
from starsift.operators.sampling import REVIEW_KEY, is_held_out, split_rows
from starsift.runtime import cut_lineage

# Grouping key per rating baseline. Each predicts the most frequent training rating in the group.
MODE_BASELINES = {
    "overall_mode": None,
    "business_mode": "business_id",
    "user_mode": "user_id",
}


def rating_baselines(reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute the held-out accuracy of predicting the overall, per-business or per-user modal rating.

    Ties go to the lower rating. Null ids and ids unseen in training fall back to the overall
    mode. Training and test rows are counted together per id and rating, which takes a single
    scan and avoids a skewed join of predictions back to the reviews of a hot key.
    """
    baseline_keys = create_map(
        *[
            expr
            for baseline, key in MODE_BASELINES.items()
            for expr in (lit(baseline), col(key) if key else lit("all"))
        ]
    )
    held_out = col("held_out")
    rating_counts = (
        reviews.withColumn("held_out", is_held_out(REVIEW_KEY, seed))
        .select(
            "stars", "held_out", explode(baseline_keys).alias("baseline", "subject")
        )
        .groupBy("baseline", "subject", "stars")
        .agg(count_if(~held_out).alias("trained"), count_if(held_out).alias("tested"))
    )
    seen_in_training = isnotnull("subject") & (col("trained") > 0)
    mode = min_by("stars", when(seen_in_training, struct(negate("trained"), "stars")))
    prediction_counts = cut_lineage(
        rating_counts.withColumn(
            "guess", mode.over(Window.partitionBy("baseline", "subject"))
        )
        .groupBy("baseline", "stars", "guess")
        .agg(F.sum("tested").alias("tested"))
    )

    overall_mode = (
        prediction_counts.filter(col("baseline") == "overall_mode")
        .agg(F.max("guess"))
        .scalar()
    )
    scored = prediction_counts.withColumn(
        "correct", coalesce("guess", overall_mode) == col("stars")
    )

    def count_test_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("tested"))), lit(0))

    metrics = [
        struct(
            lit(name).alias("baseline"),
            count_test_rows(col("baseline") == name).alias("test_rows"),
            count_test_rows((col("baseline") == name) & col("correct")).alias(
                "correct_rows"
            ),
        )
        for name in MODE_BASELINES
    ]
    return (
        scored.agg(array(*metrics).alias("figures"))
        .select(inline("figures"))
        .withColumn("accuracy", try_divide("correct_rows", "test_rows"))
    )


def forecast_baselines(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute the held-out ``rmse`` of the ``previous_month`` and ``training_mean`` baselines.

    The MSE of a constant prediction is the test variance plus its squared distance to the test
    mean, so both baselines are evaluated in a single pass.
    """
    held_out = col("held_out")
    rating = col("avg_rating")
    split_ratings = features.withColumn(
        "held_out", is_held_out(MONTH_KEY, seed)
    ).select(
        when(held_out, rating).alias("test"),
        when(~held_out, rating).alias("train"),
        "lag_avg1",
    )
    errors = split_ratings.agg(
        count("test").alias("test_rows"),
        rmse("test", "lag_avg1").alias("previous_month"),
        hypot(stddev_pop("test"), avg("test") - avg("train")).alias("training_mean"),
    )
    baselines = errors.unpivot(
        "test_rows", ["previous_month", "training_mean"], "baseline", "rmse"
    )
    return baselines.select("baseline", "test_rows", "rmse")


def forecast_errors_by_year(
    predictions: DataFrame, features: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the RMSE per year for the held-out ``predictions`` and both forecast baselines."""
    train, test = split_rows(features, MONTH_KEY, seed=seed)
    return (
        join_null_safe(predictions, test.select(*MONTH_KEY, "lag_avg1"), MONTH_KEY)
        .withColumn("training_mean", train.agg(avg("avg_rating")).scalar())
        .groupBy("year")
        .agg(
            count("*").alias("test_rows"),
            rmse("avg_rating", "prediction").alias("model_rmse"),
            rmse("avg_rating", "lag_avg1").alias("previous_month_rmse"),
            rmse("avg_rating", "training_mean").alias("training_mean_rmse"),
        )
    )
