"""Monthly rating time series per business.

Reviews are aggregated by business and month before any window is applied, so even the
most-reviewed business contributes at most one row per month to a window partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    max_by,
    sequence,
    when,
)

from starsift.functions.dates import (
    to_month_index,
    extract_month,
    from_month_index,
    extract_year,
)
from starsift.operators.rows import asc_nulls_last, top_rows_per_group

MONTH_KEY = ("business_id", "year", "month")
LAG_NAMES = {"avg_rating": "lag_avg1", "review_count": "lag_cnt1"}


def with_month(reviews: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of each review; both are null if its date is unparseable."""
    return reviews.withColumns(
        {"year": extract_year("date"), "month": extract_month("date")}
    )


def monthly_stats(reviews: DataFrame) -> DataFrame:
    """Compute ``avg_rating`` and ``review_count`` per business and observed month.

    Supports batch and streaming DataFrames.
    """
    return (
        with_month(reviews)
        .groupBy(*MONTH_KEY)
        .agg(avg("stars").alias("avg_rating"), count("*").alias("review_count"))
    )


def lag_features(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lag_names: Mapping[str, str],
    offset: int = 1,
) -> DataFrame:
    """Add columns lagged by ``offset`` rows. ``lag_names`` maps source to output column names."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    lag_cols = {
        lag_name: lag(name, offset).over(window) for name, lag_name in lag_names.items()
    }
    return df.withColumns(lag_cols)


def forecast_features(monthly_df: DataFrame) -> DataFrame:
    """Add lag features from each business's previous observed month, regardless of gaps.

    The earliest month of each business is dropped. Undated reviews form a null month that
    sorts first, so they supply the lags for the first dated month.
    """
    lagged = lag_features(monthly_df, ["business_id"], ["year", "month"], LAG_NAMES)
    return lagged.filter(isnotnull("lag_cnt1"))


def calendar_features(monthly_df: DataFrame) -> DataFrame:
    """Fill gaps between each business's first and last month, then add one-month lag features.

    Months without reviews have a count of 0 and a null rating. Undated reviews are excluded.
    """
    month_index = col("observed")
    next_observed = lead(month_index).over(
        Window.partitionBy("business_id").orderBy(month_index)
    )
    month_ranges = _filter_dated_months(monthly_df).withColumn(
        "gap_end", coalesce(next_observed - 1, month_index)
    )
    all_months = month_ranges.withColumn(
        "number", explode(sequence(month_index, "gap_end"))
    )
    has_reviews = col("number") == month_index
    gap_filled = all_months.select(
        "business_id",
        *from_month_index(col("number")),
        when(has_reviews, col("avg_rating")).alias("avg_rating"),
        when(has_reviews, col("review_count")).otherwise(0).alias("review_count"),
    )
    return lag_features(gap_filled, ["business_id"], ["year", "month"], LAG_NAMES)


def next_month_features(monthly_df: DataFrame) -> DataFrame:
    """Build forecast features for the month after each business's latest dated month."""
    latest = (
        _filter_dated_months(monthly_df)
        .groupBy("business_id")
        .agg(
            F.max("observed").alias("observed"),
            *[
                max_by(name, "observed").alias(lag_name)
                for name, lag_name in LAG_NAMES.items()
            ],
        )
    )
    return latest.select(
        "business_id", *from_month_index(col("observed") + 1), *LAG_NAMES.values()
    )


def rating_movers(features: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` businesses per month by absolute rating change.

    Changes are measured from the business's previous month and compared at nine decimal
    places, so that floating-point noise does not break ties.
    """
    rating_changes = features.withColumn(
        "rating_change", col("avg_rating") - col("lag_avg1")
    )
    order_by = [
        F.round(F.abs("rating_change"), 9).desc(),
        desc("review_count"),
        *asc_nulls_last("business_id"),
    ]
    output_cols = [
        "business_id",
        "review_count",
        "avg_rating",
        "lag_avg1",
        "rating_change",
    ]
    top_movers = top_rows_per_group(rating_changes, ["year", "month"], order_by, n)
    return top_movers.select("year", "month", "position", *output_cols)


def _filter_dated_months(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.filter(isnotnull("year")).withColumn("observed", to_month_index())
