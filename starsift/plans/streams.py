"""Queries that replay the stored feed through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.outputs import RATING_PREDICTIONS
from starsift.models.evaluation import accuracy_by
from starsift.operators.cleaning import length_cap, with_review_length
from starsift.operators.users import user_profiles
from starsift.plans.rating import predict_ratings
from starsift.plans.workspace import Workspace
from starsift.runtime import scratch_folder
from starsift.sources.tables import write_table
from starsift.streaming import tables
from starsift.streaming.feeds import replay_arrivals, replay_lines
from starsift.streaming.sinks import StreamOptions, estimate_state_partitions


def stream_clean_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing files in micro-batches, using the historical length cap."""
    workspace = Workspace(spark, data_dir)
    lines_df = replay_lines(spark, workspace.land())
    cap = length_cap(workspace.usable())
    return tables.append_cleaned_reviews(
        lines_df, cap, scratch_folder(spark, "cleaned")
    ).finish()


def stream_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming reviews into a mean rating and review count per business and month."""
    path = scratch_folder(spark, "monthly-stats")
    options = _backfill_options(spark, data_dir)
    return tables.track_monthly_stats(
        _arrivals_stream(spark, data_dir), path, options
    ).finish()


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update historical user profiles from incoming reviews, adding new users."""
    history_df = Workspace(spark, data_dir).usable()
    cap = length_cap(history_df)
    folder = scratch_folder(spark, "user-profiles")
    write_table(user_profiles(with_review_length(history_df, cap)), f"{folder}/history")
    options = _backfill_options(spark, data_dir, f"{folder}/history")
    return tables.track_user_profiles(
        _arrivals_stream(spark, data_dir),
        f"{folder}/history",
        cap,
        f"{folder}/current",
        options,
    ).finish()


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and misdated records per review date, quarantining the latter two."""
    folder = scratch_folder(spark, "daily-volume")
    options = _backfill_options(spark, data_dir)
    return tables.track_daily_volume(
        _arrivals_stream(spark, data_dir),
        f"{folder}/counts",
        f"{folder}/set_aside",
        options,
    ).finish()


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming reviews, returning the latest version and delivery count of each."""
    path = scratch_folder(spark, "latest-reviews")
    options = _backfill_options(spark, data_dir)
    return tables.track_latest_reviews(
        _arrivals_stream(spark, data_dir), path, options
    ).finish()


def stream_rating_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy per arrival day for the saved rating model and a majority-class baseline."""
    root = Workspace(spark, data_dir).outputs_with(RATING_PREDICTIONS, predict_ratings)
    model = root.model(RATING_PREDICTIONS)
    path = scratch_folder(spark, "predictions")
    predictions_df = tables.append_predictions(
        _arrivals_stream(spark, data_dir), model, path
    ).finish()
    majority_class = root.report(RATING_PREDICTIONS)["commonest_stars"]
    return accuracy_by(predictions_df, "arrival_day", majority_class)


def _arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_arrivals(spark, Workspace(spark, data_dir).path("review_arrivals"))


def _backfill_options(
    spark: SparkSession, data_dir: str, *history: str
) -> StreamOptions:
    """Build options with state partitions sized for the feed and any initial ``history`` tables."""
    feed_path = Workspace(spark, data_dir).path("review_arrivals")
    return StreamOptions(
        state_partitions=estimate_state_partitions(spark, feed_path, *history)
    )
