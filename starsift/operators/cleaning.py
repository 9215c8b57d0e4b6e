"""Cleaning rules shared by all features and models."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from starsift.functions.numbers import clip_upper
from starsift.functions.text import char_count
from starsift.operators.quantiles import (
    discrete_quantile,
    quantiles,
    rank_low_cardinality_values,
)
from starsift.schema import INT_MAX, INT_MIN, VOTE_COLUMNS

# The quantile at which long-tailed values are capped.
CAP_QUANTILE = 0.99


def has_rating(stars: Column) -> Column:
    """Check whether ``stars`` fits a 32-bit integer. Returns false for NaN and null for null."""
    return stars.between(INT_MIN, INT_MAX)


def filter_valid_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules to a batch or streaming DataFrame.

    Reviews with missing text or stars are dropped; empty text, null IDs and duplicates are
    kept. Stars are truncated toward zero. Missing votes become 0, and votes that overflow a
    32-bit integer become null. Other columns are unchanged.
    """
    stars = col("stars")
    vote_cols = {name: coalesce(name, lit(0)).try_cast("int") for name in VOTE_COLUMNS}
    valid_reviews = raw_reviews.filter(isnotnull("text") & has_rating(stars))
    return valid_reviews.withColumns({"stars": stars.try_cast("int"), **vote_cols})


def length_cap(
    reviews: DataFrame, share: float = CAP_QUANTILE, relative_error: float = 0.0
) -> float | None:
    """Return the ``share`` quantile of text length, or None if there are no reviews.

    Exact by default. A ``relative_error`` of ``1 - share`` or more may return the maximum
    length, in which case the cap has no effect.
    """
    return compute_cap_from_lengths(
        reviews.select(char_count("text")), share, relative_error
    )


def compute_cap_from_lengths(
    lengths: DataFrame, share: float, relative_error: float
) -> float | None:
    """Compute :func:`length_cap` from a single-column DataFrame of lengths."""
    lengths = lengths.toDF("length")
    if relative_error > 0:
        return quantiles(lengths, ["length"], share, relative_error)["length"]
    ranked = rank_low_cardinality_values(lengths.groupBy("length").count(), ["length"])
    return ranked.agg(discrete_quantile(col("length"), share)).first()[0]


def with_review_length(reviews: DataFrame, cap: float | None) -> DataFrame:
    """Add ``review_length``, the character count clipped to ``cap``. The text is not truncated."""
    length = clip_upper(char_count("text"), cap)
    return reviews.withColumn("review_length", length.cast("double"))


def clean_reviews(
    raw_reviews: DataFrame, cap_share: float = CAP_QUANTILE, relative_error: float = 0.0
) -> DataFrame:
    """Return valid reviews with ``review_length``, capped so that outliers do not skew means."""
    valid_reviews = filter_valid_reviews(raw_reviews)
    return with_review_length(
        valid_reviews, length_cap(valid_reviews, cap_share, relative_error)
    )


def clean_with_cap(raw_reviews: DataFrame, cap: float | None) -> DataFrame:
    """Clean a batch or stream of new reviews using a ``cap`` computed from historical data."""
    return with_review_length(filter_valid_reviews(raw_reviews), cap)


def get_applied_cap(cleaned_reviews: DataFrame) -> float | None:
    """Return the cap used by :func:`clean_reviews`.

    The cap is always an observed length, so it equals the maximum ``review_length``.
    """
    return cleaned_reviews.agg(F.max("review_length")).first()[0]


def cap_outliers(
    df: DataFrame,
    columns: Sequence[str],
    share: float = CAP_QUANTILE,
    relative_error: float = 0.0,
) -> DataFrame:
    """Clip each column to its ``share`` quantile and flag affected rows in ``was_capped``."""
    caps = quantiles(df, columns, share, relative_error)
    capped_cols = {
        name: clip_upper(col(name), cap).cast(df.schema[name].dataType)
        for name, cap in caps.items()
    }
    exceeds_cap = reduce(or_, [col(name) > lit(cap) for name, cap in caps.items()])
    return df.withColumns(
        {**capped_cols, "was_capped": coalesce(exceeds_cap, lit(False))}
    )
