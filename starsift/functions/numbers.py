"""Numeric expressions."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    lit,
    log1p,
    nanvl,
    signum,
    when,
)

LOG_BUCKET_WIDTH = 0.001


def nan_to_null(value: Column | str) -> Column:
    """Return ``value`` as a double, replacing NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def clip_upper(value: Column, cap: float | None) -> Column:
    """Clip ``value`` to at most ``cap``, preserving nulls. No-op if ``cap`` is None."""
    if cap is None:
        return value
    return when(value > cap, cap).otherwise(value)


def quantile_rank(total: Column, quantile: float | Fraction) -> Column:
    """Return the rank ``ceil(quantile * total)``, with a minimum of 1.

    Integer arithmetic avoids rounding errors: in floating point, ``0.07 * 100`` exceeds 7.
    """
    fraction = Fraction(quantile).limit_denominator(10**6)
    scaled = total * fraction.numerator + (fraction.denominator - 1)
    return greatest(call_function("div", scaled, lit(fraction.denominator)), lit(1))


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``. Buckets are about 0.1% wide."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) / LOG_BUCKET_WIDTH)


def squared_distance(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the squared Euclidean distance between two points given as coordinate columns."""
    diffs = [a - b for a, b in zip(left, right, strict=True)]
    return reduce(add, [diff * diff for diff in diffs])
