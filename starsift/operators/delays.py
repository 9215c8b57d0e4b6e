"""Classify reviews by the delay between event date and arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_diff, to_date, when

from starsift.functions.dates import parse_date

ON_TIME = "on_time"
LATE = "late"
MISDATED = "misdated"
MAX_DELAY_DAYS = 7


def with_timeliness(
    arrivals: DataFrame, max_delay_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Add ``review_day`` and ``timeliness``, marking unparseable and future dates as misdated.

    Each row is classified by its own arrival time. A watermark would make the result depend
    on micro-batch boundaries.
    """
    delay_days = date_diff(to_date("arrived_at"), "review_day")
    timeliness = (
        when(delay_days > max_delay_days, LATE)
        .when(delay_days >= 0, ON_TIME)
        .otherwise(MISDATED)
    )
    return arrivals.withColumn("review_day", parse_date("date")).withColumn(
        "timeliness", timeliness
    )


def daily_volume(classified_arrivals: DataFrame) -> DataFrame:
    """Count on-time, late and misdated arrivals per ``review_day``."""
    count_cols = [
        count_if(col("timeliness") == status).alias(f"{status}_count")
        for status in (ON_TIME, LATE, MISDATED)
    ]
    return classified_arrivals.groupBy("review_day").agg(*count_cols)
