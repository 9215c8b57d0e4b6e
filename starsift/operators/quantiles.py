"""Exact quantiles without a global sort.

Rows are first counted per distinct value, so even a very frequent value reduces to one row.
Cumulative sums of those counts give the range of ranks that each value covers.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when

from starsift.functions.numbers import log_bucket, quantile_rank
from starsift.operators.joins import join_null_safe

# Each task builds one sketch and a single task merges them, so the input is coalesced to at
# most this many partitions.
MAX_PARTIAL_SKETCHES = 16_384


def rank_low_cardinality_values(
    value_counts: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_before`` and ``total`` to a DataFrame of distinct values and their ``count``.

    Each ``by`` group is sorted in a single task, so the values must have low cardinality. This
    holds for months, and also for lengths and counts, since k distinct values require an input
    size of about k * k / 2.
    """
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("count")
    return value_counts.withColumns(
        {
            "rows_before": row_count.over(cumulative_window) - col("count"),
            "total": row_count.over(full_window),
        }
    )


def rank_values(
    value_counts: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank values like :func:`rank_low_cardinality_values`, but for any cardinality.

    Values are ranked in parallel within narrow buckets of the first ``order_by`` column, which
    must be numeric. Only the bucket totals are processed in a single task.
    """
    bucket_keys = [*by, "_band"]
    bucketed = value_counts.withColumn("_band", log_bucket(col(order_by[0])))
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    bucket_offsets = rank_low_cardinality_values(bucket_sizes, ["_band"], by).select(
        *bucket_keys, col("rows_before").alias("_band_start"), "total"
    )
    local_ranks = rank_low_cardinality_values(bucketed, order_by, bucket_keys).drop(
        "total"
    )
    return (
        join_null_safe(local_ranks, bucket_offsets, bucket_keys)
        .withColumn("rows_before", col("rows_before") + col("_band_start"))
        .drop("_band", "_band_start")
    )


def value_at_rank(value: Column, rank: Column) -> Column:
    """Aggregate ranked values to the value at the 1-based ``rank``."""
    relative_rank = rank - col("rows_before")
    return F.max(when(relative_rank.between(1, col("count")), value))


def discrete_quantile(value: Column, share: float | Fraction) -> Column:
    """Aggregate ranked values to the observed value at rank ``ceil(share * total)``."""
    return value_at_rank(value, quantile_rank(col("total"), share))


def interpolated_quantile(value: Column, share: float) -> Column:
    """Aggregate ranked values to a quantile, linearly interpolated between adjacent ranks."""
    fractional_rank = (col("total") - 1) * share + 1
    lower = value_at_rank(value, floor(fractional_rank))
    upper = value_at_rank(value, ceil(fractional_rank))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(fractional_rank % 1)
    )


def rank_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each non-null ``value`` within its numeric column (``field``) in a single scan."""
    unpivoted = rows.unpivot([], list(columns), "field", "value").filter(
        isnotnull("value")
    )
    return rank_values(
        unpivoted.groupBy("field", "value").count(), ["value"], ["field"]
    )


def quantiles(
    rows: DataFrame, columns: Sequence[str], share: float, relative_error: float = 0.0
) -> dict[str, float | None]:
    """Return the value at rank ``ceil(share * N)`` of each column's N values, or None if N is 0.

    If ``relative_error`` is positive, a Greenwald-Khanna sketch is used instead. This avoids a
    shuffle and has a rank error of at most ``relative_error * N``.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    if relative_error > 0:
        # The sketch's error is rounded to whole ranks, so request half to stay within the bound.
        coalesced = rows.coalesce(MAX_PARTIAL_SKETCHES)
        estimates = coalesced.approxQuantile(
            list(columns), [float(share)], relative_error / 2
        )
        return {
            column: next(iter(estimate), None)
            for column, estimate in zip(columns, estimates)
        }
    ranked = rank_columns(rows, columns)
    exact_quantiles = dict(
        ranked.groupBy("field").agg(discrete_quantile(col("value"), share)).collect()
    )
    return {column: exact_quantiles.get(column) for column in columns}
