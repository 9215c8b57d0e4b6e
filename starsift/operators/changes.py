"""Incrementally update tables built from historical data as new reviews arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    last,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from starsift.operators.joins import join_null_safe
from starsift.operators.monthly import LAG_NAMES, MONTH_KEY, with_month
from starsift.operators.rows import union_batches
from starsift.runtime import cut_lineage

MONTHLY_METRICS = tuple(LAG_NAMES)


def latest_versions(arrivals: DataFrame) -> DataFrame:
    """Deduplicate a batch or stream to the latest record per review, adding ``delivery_count``.

    Keeps the entire row with the latest ``arrived_at``, breaking ties by the highest
    ``arrival_id``. Rows with a null review id are dropped. Partial aggregation reduces a heavily
    duplicated review to one row per task before the shuffle.
    """
    value_cols = [name for name in arrivals.columns if name != "review_id"]
    order_cols = ["arrived_at", "arrival_id"]
    record = struct(
        *order_cols, *[name for name in value_cols if name not in order_cols]
    )
    return (
        arrivals.filter(isnotnull("review_id"))
        .groupBy("review_id")
        .agg(F.max(record).alias("latest"), F.count("*").alias("delivery_count"))
        .select(
            "review_id", *[f"latest.{name}" for name in value_cols], "delivery_count"
        )
    )


def update_monthly_stats(
    monthly: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Apply ``removed`` and ``added`` reviews, returning all months of the affected businesses.

    Each row holds its metrics in ``before`` and ``after`` structs, which are null if the month has
    no reviews. Metrics are updated incrementally rather than recomputed: ratings are integers, so
    their exact sum can be recovered from the mean and count.
    """
    signed_reviews = union_batches(
        [removed.withColumn("reviews", lit(-1)), added.withColumn("reviews", lit(1))]
    )
    signed_stars = col("stars").cast("double") * col("reviews")
    deltas = cut_lineage(
        with_month(signed_reviews)
        .groupBy(*MONTH_KEY)
        .agg(F.sum("reviews").alias("reviews"), F.sum(signed_stars).alias("stars"))
    )
    affected_businesses = deltas.select("business_id").distinct()
    affected_months = join_null_safe(
        monthly, affected_businesses, ["business_id"], "semi"
    )
    existing_stats = affected_months.select(
        *MONTH_KEY,
        col("review_count").alias("reviews"),
        rint(col("avg_rating") * col("review_count")).alias("stars"),
        *MONTHLY_METRICS,
    )

    def build_metrics(rating: Column, count: Column) -> Column:
        return when(
            count > 0, struct(rating.alias("avg_rating"), count.alias("review_count"))
        )

    updated_count = F.sum("reviews")
    return (
        union_batches([existing_stats, deltas])
        .groupBy(*MONTH_KEY)
        .agg(
            build_metrics(F.max("avg_rating"), F.max("review_count")).alias("before"),
            build_metrics(
                try_divide(F.sum("stars"), updated_count), updated_count
            ).alias("after"),
        )
    )


def update_forecast_features(monthly: DataFrame) -> DataFrame:
    """Build ``before`` and ``after`` forecast features from :func:`update_monthly_stats` output."""
    business_window = Window.partitionBy("business_id").orderBy("year", "month")
    preceding_window = business_window.rowsBetween(Window.unboundedPreceding, -1)
    states = ("before", "after")

    def build_features(state: str) -> Column:
        metrics = [col(f"{state}.{name}") for name in MONTHLY_METRICS]
        lags = [
            col(f"previous_{state}.{name}").alias(lag)
            for name, lag in LAG_NAMES.items()
        ]
        has_features = isnotnull(state) & isnotnull(f"previous_{state}")
        return when(has_features, struct(*metrics, *lags)).alias(state)

    previous = {
        f"previous_{state}": last(state, ignorenulls=True).over(preceding_window)
        for state in states
    }
    return monthly.withColumns(previous).select(
        *MONTH_KEY, *map(build_features, states)
    )


def changed_rows(updates: DataFrame) -> DataFrame:
    """Return the business-month rows that changed, with their new values and a ``row_status``.

    The status is ``new``, ``changed`` or ``deleted``.
    """
    status = (
        when(isnull("before"), "new")
        .when(isnull("after"), "deleted")
        .otherwise("changed")
    )
    changed = updates.filter(~equal_null("before", "after"))
    return changed.select(*MONTH_KEY, "after.*", status.alias("row_status"))
