import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starsift.jobs import forecast as forecast_jobs
from starsift.jobs.clean import clean_and_write_reviews
from starsift.jobs.outputs import CLEANED, FORECASTS, TIME_BACKTEST, TUNED_FORECASTS
from starsift.models.forecast import (
    FEATURES,
    ROWS_PER_PARTITION,
    fit_forecast,
    predict_months,
    grid_search_forecast,
)
from starsift.models.training import repartition_deterministically, validation_split
from starsift.operators.monthly import MONTH_KEY
from starsift.plans import businesses, forecast
from starsift.plans.businesses_sql import FORECAST_FEATURES, MONTHLY_STATS
from starsift.plans.workspace import Workspace
from tests.support import (
    assert_same_rows,
    draw,
    create_df,
    make_review,
    create_reviews_df,
    run_sql,
    to_tuples,
)

KEY = list(MONTH_KEY)


def rmse(actual, predicted):
    return float(np.sqrt(((actual - predicted) ** 2).mean()))


def split(pdf, salt):
    is_holdout = np.array([draw(salt, *key) >= 0.8 for key in pdf[KEY].to_numpy()])
    return pdf[~is_holdout], pdf[is_holdout]


def assert_good_backtest(predictions, train, test, error_ratio):
    """Assert that predictions cover ``test``, meet the RMSE bound and depend only on features."""
    joined = test.merge(predictions, on=[*KEY, "avg_rating"], validate="one_to_one")
    assert len(joined) == len(test) == len(predictions)
    assert joined.prediction.between(
        train.avg_rating.min(), train.avg_rating.max()
    ).all()
    assert (joined.groupby(list(FEATURES)).prediction.nunique() == 1).all()
    model_rmse = rmse(joined.avg_rating, joined.prediction)
    assert model_rmse <= error_ratio * rmse(test.avg_rating, train.avg_rating.mean())
    return model_rmse


@pytest.fixture(scope="module")
def error_ratio(training_dir, medium_dir):
    """Return the maximum RMSE allowed, relative to a constant baseline.

    The edge-case dataset gets a looser bound because its ratings are pure noise.
    """
    return 0.95 if training_dir == medium_dir else 1.5


@pytest.fixture(scope="module")
def features(training_dir):
    return run_sql(training_dir, FORECAST_FEATURES).to_pandas()


@pytest.fixture(scope="module")
def stored(spark, training_dir):
    return Workspace(spark, training_dir).outputs()


@pytest.fixture(scope="module")
def fixed(spark, training_dir):
    return forecast.forecast_ratings(spark, training_dir).toPandas()


@pytest.fixture(scope="module")
def tuned(spark, training_dir):
    return forecast.forecast_ratings_tuned(spark, training_dir).toPandas()


def test_untuned_forest_meets_rmse_bound_on_holdout_months(
    fixed, features, stored, error_ratio
):
    model_rmse = assert_good_backtest(fixed, *split(features, "split"), error_ratio)
    assert stored.report(FORECASTS)["rmse"] == pytest.approx(model_rmse)


def test_saved_model_reproduces_stored_predictions(spark, training_dir, fixed, stored):
    features_df = businesses.forecast_features(spark, training_dir)
    predictions_df = predict_months(stored.model(FORECASTS), features_df)
    assert len(fixed.merge(predictions_df.toPandas(), on=[*KEY, "prediction"])) == len(
        fixed
    )


def test_tuning_job_saves_best_model(
    spark, training_dir, tuned, features, stored, error_ratio
):
    train, test = split(features, "split")
    assert_good_backtest(tuned, train, test, error_ratio)

    trials = forecast.forecast_grid_search(spark, training_dir).collect()
    tuning_train, validation = split(train, "tune")
    baseline_rmse = rmse(validation.avg_rating, tuning_train.avg_rating.mean())
    assert_same_rows(
        [tuple(trial)[:5] for trial in trials],
        [
            (t, d, len(tuning_train), len(validation), baseline_rmse)
            for t in (50, 100)
            for d in (5, 10)
        ],
    )
    (best_trial,) = [trial for trial in trials if trial.selected]
    assert (
        best_trial.rmse
        == min(trial.rmse for trial in trials)
        <= error_ratio * baseline_rmse
    )
    forest = stored.model(TUNED_FORECASTS).stages[1]
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        best_trial.num_trees,
        best_trial.max_depth,
    )


def test_view_shows_first_tuned_forecasts(spark, training_dir, tuned):
    preview = forecast.view_forecasts(spark, training_dir).toPandas()
    assert preview.equals(tuned.sort_values(KEY).head(10).reset_index(drop=True))


def test_forecast_error_by_year_matches_reference(spark, training_dir, fixed, features):
    train, test = split(features, "split")
    expected = [
        (
            year,
            len(group),
            rmse(group.avg_rating, group.prediction),
            rmse(group.avg_rating, group.lag_avg1),
            rmse(group.avg_rating, train.avg_rating.mean()),
        )
        for year, group in test.merge(fixed).groupby("year")
    ]
    assert_same_rows(forecast.forecast_error_by_year(spark, training_dir), expected)


def test_time_based_backtest_predicts_only_months_after_cutoff(
    spark, training_dir, features, stored, error_ratio
):
    year_month = (
        features.year.astype(str) + "-" + features.month.astype(str).str.zfill(2)
    )
    cutoff = sorted(year_month)[math.ceil(len(year_month) * 4 / 5) - 1]
    predictions = forecast.forecast_ratings_by_time(spark, training_dir).toPandas()
    is_holdout = year_month > cutoff
    assert_good_backtest(
        predictions, features[~is_holdout], features[is_holdout], error_ratio
    )
    assert stored.report(TIME_BACKTEST)["cutoff_month"] == cutoff


def test_forecasts_next_month_for_every_business_with_dated_reviews(
    spark, training_dir
):
    next_month_sql = f"""
        SELECT business_id, year + month // 12, month % 12 + 1, avg_rating, review_count
        FROM ({MONTHLY_STATS}) WHERE year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY year DESC, month DESC) = 1"""
    result_df = forecast.forecast_next_month(spark, training_dir)

    assert_same_rows(
        result_df.drop("prediction"), run_sql(training_dir, next_month_sql)
    )
    assert result_df.where("prediction IS NULL").isEmpty()


def test_next_month_forecast_correlates_with_last_rating_on_realistic_data(
    spark, medium_dir
):
    assert (
        forecast.forecast_next_month(spark, medium_dir).corr("prediction", "lag_avg1")
        > 0.7
    )


def test_fit_is_independent_of_input_partitioning(spark, small_dir):
    features_df = businesses.forecast_features(spark, small_dir)
    first_model, second_model = (
        fit_forecast(features_df.repartition(n), num_trees=5) for n in (2, 7)
    )
    assert_same_rows(
        predict_months(first_model, features_df),
        predict_months(second_model, features_df),
    )


def test_grid_search_rmse_matches_direct_fit_on_full_training_split(spark, small_dir):
    features_df = businesses.forecast_features(spark, small_dir)
    search = grid_search_forecast(features_df, tree_counts=[4, 8], depths=[2, 6])
    train_df, validation_df = validation_split(features_df, MONTH_KEY, 42)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    assembled_df = assemble(
        repartition_deterministically(
            train_df, MONTH_KEY, train_df.count(), ROWS_PER_PARTITION
        )
    )
    for params, score in zip(search.candidates, search.scores):
        forest = RandomForestRegressor(
            labelCol="avg_rating",
            numTrees=params["num_trees"],
            maxDepth=params["max_depth"],
            seed=42,
        )
        predictions = (
            forest.fit(assembled_df)
            .transform(assemble(validation_df))
            .drop("features")
            .toPandas()
        )
        assert score == pytest.approx(
            rmse(predictions.avg_rating, predictions.prediction), rel=1e-12
        )


@pytest.mark.parametrize("row_count", [8_000, 48_000])
def test_partition_size_stays_bounded_as_training_set_grows(spark, row_count):
    df = repartition_deterministically(spark.range(row_count), ["id"], row_count, 1000)
    assert (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] < 1150
    )


@pytest.mark.parametrize("ratings", [[4.0], [4.5, 5.0], [-3.0, -2.0]])
def test_predictions_stay_within_label_range_for_tiny_training_set(spark, ratings):
    schema = "business_id string, lag_avg1 double, lag_cnt1 long, year int, month int"
    rows = [
        ("b", 3.0, 1, 2020, month, rating) for month, rating in enumerate(ratings, 1)
    ]
    df = create_df(spark, rows, f"{schema}, avg_rating double")
    for row in predict_months(fit_forecast(df), df).collect():
        assert min(ratings) <= row.prediction <= max(ratings)


def test_empty_training_set_falls_back_to_last_rating_and_preserves_saved_model(
    spark, root
):
    def write_reviews(months):
        reviews = [
            make_review(stars=3.0, date=f"2020-{month:02d}-01") for month in months
        ]
        return clean_and_write_reviews(
            create_reviews_df(spark, reviews), root.table_path(CLEANED)
        )

    assert to_tuples(forecast_jobs.forecast_next_month(write_reviews([12]))) == [
        ("b", 2021, 1, 3.0, 1, 3.0)
    ]
    assert not forecast_jobs.forecast_ratings(root).report["fitted"]
    write_reviews(range(1, 13))
    assert forecast_jobs.forecast_ratings(root, num_trees=2).report["fitted"]
    write_reviews([12])
    with pytest.raises(ValueError, match="no training rows"):
        forecast_jobs.forecast_ratings(root)
    assert root.model(FORECASTS).stages[1].getNumTrees == 2


def test_skewed_feature_values_do_not_degrade_tree_splits(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id < 200000, 1 + id / 50000, 1 + id % 5) AS lag_avg1",
        "string(id) AS business_id",
        "1L AS lag_cnt1",
        "2020 AS year",
        "1 AS month",
    )
    df = df.withColumn("avg_rating", col("lag_avg1"))
    predictions_df = predict_months(
        fit_forecast(df, num_trees=20), df.sample(0.01, seed=1)
    )
    assert predictions_df.corr("prediction", "avg_rating") > 0.95
