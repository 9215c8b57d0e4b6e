"""Star rating distributions and statistics for cleaned reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
    try_divide,
)

from starsift.functions.dates import extract_year
from starsift.operators.quantiles import (
    interpolated_quantile,
    rank_low_cardinality_values,
)
from starsift.operators.rows import asc_nulls_last, top_rows
from starsift.schema import VOTE_COLUMNS


def index_labels(reviews: DataFrame, column: str = "stars") -> DataFrame:
    """Return each class with its ``review_count`` and a 0-based ``label``, most frequent first.

    Ties are broken by the class's string value, matching MLlib's ``StringIndexer``.
    """
    class_counts = reviews.groupBy(column).agg(count("*").alias("review_count"))
    frequency_window = Window.orderBy(desc("review_count"), col(column).cast("string"))
    label = row_number().over(frequency_window) - 1.0
    return class_counts.select(column, label.alias("label"), "review_count")


def yearly_star_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per year and stars, with their share of the year and its mean rating."""
    rating_counts = reviews.groupBy(extract_year("date").alias("year"), "stars").agg(
        count("*").alias("review_count")
    )
    year_window = Window.partitionBy("year")
    review_count = col("review_count")
    year_count = F.sum(review_count).over(year_window)
    year_stars_sum = F.sum(review_count * col("stars").cast("double")).over(year_window)
    return rating_counts.withColumns(
        {
            "year_share": review_count / year_count,
            "year_avg_rating": year_stars_sum / year_count,
        }
    )


def length_and_votes_by_stars(cleaned_reviews: DataFrame) -> DataFrame:
    """Compute review count, mean and exact median length, and mean votes per star rating."""
    totals_by_length = cleaned_reviews.groupBy("stars", "review_length").agg(
        count("*").alias("count"),
        *[
            F.sum(col(vote).cast("double")).alias(f"{vote}_sum")
            for vote in VOTE_COLUMNS
        ],
        *[count(vote).alias(f"{vote}_count") for vote in VOTE_COLUMNS],
    )
    length = col("review_length")
    mean_votes = [
        try_divide(F.sum(f"{vote}_sum"), F.sum(f"{vote}_count")).alias(f"avg_{vote}")
        for vote in VOTE_COLUMNS
    ]
    return (
        rank_low_cardinality_values(totals_by_length, ["review_length"], by=["stars"])
        .groupBy("stars")
        .agg(
            F.sum("count").alias("review_count"),
            (F.sum(length * col("count")) / F.sum("count")).alias("avg_review_length"),
            interpolated_quantile(length, 0.5).alias("median_review_length"),
            *mean_votes,
        )
    )


def most_useful(reviews: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` reviews by useful votes, breaking ties on the other selected columns."""
    output_cols = ["review_id", "business_id", "stars", "useful", "text"]
    order_by = [
        desc_nulls_last("useful"),
        *asc_nulls_last("review_id", "business_id", "stars", "text"),
    ]
    return top_rows(reviews.select(*output_cols), order_by, n).select(
        "position", *output_cols
    )
