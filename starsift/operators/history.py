"""Point-in-time review features, computed from strictly earlier days to prevent data leakage.

Most keys use a single window over their reviews. Hot keys would skew that window, so they are
pre-aggregated to at most one row per day and the results are joined back.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nvl2,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from starsift.functions.dates import parse_date
from starsift.operators.joins import find_hot_keys, is_broadcastable
from starsift.runtime import run_concurrently, cut_lineage
from starsift.schema import ID_COLUMNS

ENTITY_KEYS = {"user": "user_id", "business": "business_id"}

# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.25


def history_features(reviews: DataFrame) -> DataFrame:
    """Return each review with the prior review count and mean stars of its user and business.

    A null ID, an unparseable date or no prior reviews gives a count of 0 and a null mean.
    """
    spark = reviews.sparkSession
    rows = cut_lineage(
        reviews.select(*ID_COLUMNS, parse_date("date").alias("review_day"), "stars")
    )
    hot_key_share = HOT_PARTITION_SHARE / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    row_count = rows.count()
    stats_jobs = [
        partial(_hot_key_daily_stats, rows, key, row_count, hot_key_share)
        for key in ENTITY_KEYS.values()
    ]
    for (entity, key), hot_key_stats in zip(
        ENTITY_KEYS.items(), run_concurrently(spark, stats_jobs)
    ):
        rows = _with_prior_stats(rows, entity, key, hot_key_stats)
    return rows


def _hot_key_daily_stats(
    rows: DataFrame, key: str, row_count: int, share: float
) -> DataFrame | None:
    """Return the ``prior`` statistics per hot key and day, or None if there are no hot keys."""
    hot_keys = find_hot_keys(rows, key, row_count, share)
    if hot_keys is None:
        return None
    daily_totals = (
        rows.filter(isnotnull("review_day"))
        .join(hot_keys, key, "semi")
        .groupBy(key, "review_day")
        .agg(
            F.count("*").alias("reviews"),
            F.sum(col("stars").cast("double")).alias("stars"),
        )
    )
    prior_count, prior_sum = (
        F.sum(name).over(_prior_days_window(key)) for name in ("reviews", "stars")
    )
    prior_col = _stats_struct(prior_count, prior_sum / prior_count).alias("prior")
    prior_stats = cut_lineage(daily_totals.select(key, "review_day", prior_col))
    return broadcast(prior_stats) if is_broadcastable(prior_stats) else prior_stats


def _with_prior_stats(
    rows: DataFrame, entity: str, key: str, hot_key_stats: DataFrame | None
) -> DataFrame:
    if hot_key_stats is None:
        with_prior = rows.withColumn("prior", lit(None))
    else:
        with_prior = rows.join(hot_key_stats, [key, "review_day"], "left")
    needs_window = isnull("prior") & isnotnull(key) & isnotnull("review_day")
    # Salt rows that do not need the window result into groups no larger than an input partition.
    salt = when(~needs_window, F.hash(spark_partition_id(), "review_day"))
    prior_window = _prior_days_window(key, "salt")
    window_stats = _stats_struct(
        F.count("*").over(prior_window), avg("stars").over(prior_window)
    )
    return (
        with_prior.withColumn("salt", salt)
        .withColumn("prior", nvl2("salt", "prior", window_stats))
        .select(
            *rows.columns,
            coalesce("prior.count", lit(0)).alias(f"{entity}_prior_count"),
            col("prior.mean").alias(f"{entity}_prior_avg"),
        )
    )


def _prior_days_window(*partition_by: str) -> WindowSpec:
    day_window = Window.partitionBy(*partition_by).orderBy(unix_date("review_day"))
    return day_window.rangeBetween(Window.unboundedPreceding, -1)


def _stats_struct(count: Column, mean: Column) -> Column:
    return struct(count.alias("count"), mean.alias("mean"))
