"""Previews of the stored result tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.monthly import MONTH_KEY
from starsift.operators.rows import preview
from starsift.operators.users import USER_KEY
from starsift.sources.tables import read_table

VIEW_ROWS = 10


def view_ratings(spark: SparkSession, path: str, count: int = VIEW_ROWS) -> DataFrame:
    """Return the first ``count`` stored rating predictions, ordered by review id."""
    return preview(
        read_table(spark, path), count, ["review_id", "stars", "predicted_stars"]
    )


def view_segments(spark: SparkSession, path: str, count: int = VIEW_ROWS) -> DataFrame:
    """Return the first ``count`` stored segment assignments, ordered by user id."""
    return preview(read_table(spark, path), count, USER_KEY)


def view_forecasts(spark: SparkSession, path: str, count: int = VIEW_ROWS) -> DataFrame:
    """Return the first ``count`` stored forecasts, ordered by business and month."""
    return preview(read_table(spark, path), count, MONTH_KEY)
