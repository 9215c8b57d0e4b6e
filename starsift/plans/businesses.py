"""Business queries: monthly time series and bias-adjusted ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.merge import refresh_monthly_tables
from starsift.operators import bias, monthly
from starsift.operators.changes import latest_versions
from starsift.operators.cleaning import filter_valid_reviews
from starsift.plans.workspace import Workspace
from starsift.sources.tables import write_table


def business_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's mean rating and review count for every month with reviews."""
    return monthly.monthly_stats(Workspace(spark, data_dir).usable())


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly stats with rating and volume lags from the business's prior active month."""
    return monthly.forecast_features(business_monthly_stats(spark, data_dir))


def calendar_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's gap-filled monthly series with lags from the prior calendar month."""
    return monthly.calendar_features(business_monthly_stats(spark, data_dir))


def business_rating_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten businesses with the largest absolute change in mean rating per month."""
    return monthly.rating_movers(forecast_features(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for user rating bias."""
    return bias.bias_adjusted_ratings(Workspace(spark, data_dir).usable())


def refresh_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reviews, refresh the monthly tables and flag the changed features."""
    workspace = Workspace(spark, data_dir)
    outputs = workspace.new_outputs("refresh")
    reviews_table = outputs.cleaned()
    columns = ["review_id", "business_id", "stars", "date"]
    write_table(workspace.usable().select(*columns), reviews_table.path)
    updates = filter_valid_reviews(workspace.arrivals()).select(
        *columns, "arrival_id", "arrived_at"
    )
    reviews_table.upsert(latest_versions(updates).select(*columns))
    return refresh_monthly_tables(outputs)
