"""Streaming jobs. Each starts immediately and returns a :class:`LiveTable` for its output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from starsift.models.rating import predict_stars
from starsift.operators.changes import latest_versions
from starsift.operators.cleaning import clean_with_cap, filter_valid_reviews
from starsift.operators.delays import ON_TIME, daily_volume, with_timeliness
from starsift.operators.monthly import MONTH_KEY, monthly_stats
from starsift.operators.sampling import REVIEW_KEY
from starsift.operators.users import USER_KEY, update_profiles
from starsift.sources.json_lines import parse_lines
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import read_table
from starsift.streaming.sinks import (
    StreamOptions,
    append_to_table,
    await_all,
    upsert_into_table,
)


@dataclass(frozen=True)
class LiveTable:
    """An output table and its streaming queries. ``read()`` returns the current rows."""

    read: Callable[[], DataFrame]
    queries: Sequence[StreamingQuery]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate, then read the table."""
        await_all(self.queries)
        return self.read()


def append_cleaned_reviews(
    lines_df: DataFrame,
    length_cap: float | None,
    path: str,
    options: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Parse and clean a stream of raw lines. A fixed ``length_cap`` keeps batches comparable."""
    return _start_append_table(
        clean_with_cap(parse_lines(lines_df), length_cap), path, options
    )


def append_predictions(
    arrivals_df: DataFrame,
    model: PipelineModel,
    path: str,
    options: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Score valid arrivals with a fitted rating model and append predicted and actual stars."""
    predictions_df = predict_stars(model, filter_valid_reviews(arrivals_df)).select(
        "arrival_id",
        to_date("arrived_at").alias("arrival_day"),
        "review_id",
        "stars",
        "predicted_stars",
    )
    return _start_append_table(predictions_df, path, options)


def track_monthly_stats(
    arrivals_df: DataFrame, path: str, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain mean rating and review count per business and month, including all late data."""
    return _start_upsert_table(
        monthly_stats(filter_valid_reviews(arrivals_df)), path, MONTH_KEY, options
    )


def track_user_profiles(
    arrivals_df: DataFrame,
    history_path: str,
    length_cap: float | None,
    path: str,
    options: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain user profiles seeded from ``history_path`` and updated with each valid arrival.

    Historical profiles are loaded into state once, in the first micro-batch, so later batches
    process only new data. They must not be overwritten during the lifetime of the stream.
    """
    spark = arrivals_df.sparkSession
    history_df = spark.readStream.schema(
        read_table(spark, history_path).schema
    ).parquet(history_path)
    profiles_df = update_profiles(history_df, clean_with_cap(arrivals_df, length_cap))
    return _start_upsert_table(profiles_df, path, USER_KEY, options)


def track_latest_reviews(
    arrivals_df: DataFrame, path: str, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain the latest version of each review, even if arrivals are processed out of order."""
    return _start_upsert_table(latest_versions(arrivals_df), path, REVIEW_KEY, options)


def track_daily_volume(
    arrivals_df: DataFrame,
    path: str,
    side_output_path: str,
    options: StreamOptions = StreamOptions(),
) -> LiveTable:
    """Maintain arrival counts per review date.

    Late and misdated arrivals are also written to ``side_output_path`` with a reason.
    """
    classified_df = with_timeliness(arrivals_df)
    counts_table = _start_upsert_table(
        daily_volume(classified_df), path, ["review_day"], options
    )
    side_output_df = classified_df.withColumnRenamed("timeliness", "reason").filter(
        col("reason") != ON_TIME
    )
    return LiveTable(
        counts_table.read,
        [
            *counts_table.queries,
            append_to_table(side_output_df, side_output_path, options),
        ],
    )


def _start_append_table(
    stream_df: DataFrame, path: str, options: StreamOptions
) -> LiveTable:
    reader = stream_df.sparkSession.read.schema(stream_df.schema)
    return LiveTable(
        lambda: reader.parquet(path), [append_to_table(stream_df, path, options)]
    )


def _start_upsert_table(
    agg_df: DataFrame, path: str, keys: Sequence[str], options: StreamOptions
) -> LiveTable:
    table = KeyedTable(agg_df.sparkSession, path, keys)
    return LiveTable(table.read, [upsert_into_table(agg_df, table, options)])
