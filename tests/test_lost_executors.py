"""Test that jobs return correct results after executors lose cached blocks and shuffle outputs."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from starsift.plans import businesses, businesses_sql, forecast, rating, rating_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Yield a callable that makes each later checkpoint drop all cached blocks and shuffle outputs."""
    jsc = spark.sparkContext._jsc
    original_checkpoint = DataFrame.checkpoint
    checkpoint_calls = []

    def checkpoint_with_executor_loss(df, *args):
        checkpointed_df = original_checkpoint(df, *args)
        spark_env = jsc.sc().env()
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        checkpoint_calls.append(df)
        return checkpointed_df

    yield lambda: monkeypatch.setattr(
        DataFrame, "checkpoint", checkpoint_with_executor_loss
    )
    assert checkpoint_calls


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (businesses.bias_adjusted_ratings, businesses_sql.BIAS_ADJUSTED_RATINGS),
        (businesses.refresh_forecast_features, businesses_sql.REFRESHED_FEATURES),
        (rating.review_history_features, rating_sql.HISTORY_FEATURES),
    ],
    ids=["bias", "refresh", "history"],
)
def test_query_matches_sql_after_executor_loss(
    spark, small_dir, lose_executors, query, sql
):
    lose_executors()
    assert_same_rows(query(spark, small_dir), run_sql(small_dir, sql))


def test_forecast_is_unchanged_after_executor_loss(spark, small_dir, lose_executors):
    expected = forecast.forecast_next_month(spark, small_dir).collect()
    lose_executors()
    assert_same_rows(forecast.forecast_next_month(spark, small_dir), expected)
