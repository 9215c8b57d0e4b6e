"""Exact and sketch-based profiling queries for historical reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.jobs import explore
from starsift.operators import profiling, ratings, sketches
from starsift.operators.cleaning import clean_with_cap, length_cap
from starsift.operators.drift import distribution_drift
from starsift.operators.rows import union_batches
from starsift.plans.workspace import Workspace
from starsift.runtime import ensure_min_partitions

MOMENTS = ("mean", "stddev", "min", "max")


def explore_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and review counts by year and by rating as one sorted table."""
    workspace = Workspace(spark, data_dir)
    tables = explore.explore_reviews(workspace.reviews(), workspace.outputs())
    return _build_report(
        _unpivot_measures(tables["summary"], ["count", *MOMENTS]),
        _unpivot_bucket_measures(tables["years"], "year", "year", ["reviews"]),
        _unpivot_bucket_measures(tables["stars"], "stars", "stars", ["reviews"]),
    )


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, summary stats, rating counts and word-count bins as one sorted table."""
    workspace = Workspace(spark, data_dir)
    tables = explore.profile_reviews(workspace.reviews(), workspace.outputs())
    return _build_report(
        _unpivot_measures(tables["columns"], ["non_null", "nulls"]),
        _unpivot_measures(tables["summary"], [*MOMENTS, *profiling.QUARTILES]),
        _unpivot_bucket_measures(tables["stars"], "stars", "stars", ["reviews"]),
        _unpivot_bucket_measures(
            tables["words"], "word_count", "bin", ["lo", "hi", "reviews"]
        ),
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each raw column."""
    return profiling.column_profile(Workspace(spark, data_dir).reviews())


def describe_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact quartiles of raw stars and votes, one row per column."""
    return profiling.describe_quartiles(Workspace(spark, data_dir).reviews())


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews per year, sorted by ascending year for plotting."""
    return profiling.reviews_per_year(Workspace(spark, data_dir).reviews())


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews per star rating, sorted by ascending rating for plotting."""
    return profiling.star_distribution(Workspace(spark, data_dir).reviews())


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw review word counts with 50 equal-width bins."""
    return profiling.histogram(review_text_lengths(spark, data_dir), "word_count")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset-level summary metrics for the raw historical reviews."""
    return profiling.dataset_overview(Workspace(spark, data_dir).reviews())


def review_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character and word counts of each raw review."""
    return profiling.text_lengths(
        ensure_min_partitions(Workspace(spark, data_dir).reviews())
    )


def most_useful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 reviews by useful votes."""
    return ratings.most_useful(Workspace(spark, data_dir).usable())


def yearly_star_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rating distribution and mean rating for each year."""
    return ratings.yearly_star_distribution(Workspace(spark, data_dir).usable())


def length_and_votes_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review length and votes by star rating."""
    return ratings.length_and_votes_by_stars(Workspace(spark, data_dir).cleaned())


def arrival_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in stars, votes and length between cleaned historical and incoming reviews."""
    workspace = Workspace(spark, data_dir)
    cap = length_cap(workspace.usable())
    history_df, recent_df = (
        clean_with_cap(df, cap) for df in (workspace.reviews(), workspace.arrivals())
    )
    return distribution_drift(history_df, recent_df)


def approx_length_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length cap and capped review count at rank errors of 5%, 1% and 0.1%."""
    return sketches.approx_length_caps(Workspace(spark, data_dir).usable())


def approx_yearly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and 99th percentiles of raw review length and votes per year."""
    return sketches.approx_yearly_quantiles(Workspace(spark, data_dir).reviews())


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of users and businesses."""
    return sketches.approx_active_counts(Workspace(spark, data_dir).usable())


def _unpivot_measures(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    return table.unpivot("field", measures, "measure", "value")


def _unpivot_bucket_measures(
    table: DataFrame, field: str, bucket: str, measures: Sequence[str]
) -> DataFrame:
    id_cols = [lit(field).alias("field"), col(bucket).cast("double").alias("bucket")]
    return table.unpivot(id_cols, measures, "measure", "value")


def _build_report(*sections: DataFrame) -> DataFrame:
    keys = ["field", "measure", "bucket"]
    return (
        union_batches(sections)
        .select(*keys, col("value").cast("double"))
        .orderBy(*keys)
    )
