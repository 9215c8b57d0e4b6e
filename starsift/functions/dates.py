"""Expressions for parsing the free-text review date and extracting date parts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, month, substring, when, year

# Matches yyyy-MM-dd, excluding the invalid year 0000.
DAY_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}$"


def parse_date(date: Column | str) -> Column:
    """Parse the first ten characters of ``date`` as yyyy-MM-dd, returning null if invalid.

    The pattern rejects shorter forms such as ``2019`` or ``2019-3-4``, which a cast would accept.
    """
    date_prefix = substring(date, 1, 10)
    return when(date_prefix.rlike(DAY_PATTERN), date_prefix.try_cast("date"))


def extract_year(date: Column | str) -> Column:
    """Return the year, or null if the date cannot be parsed."""
    return year(parse_date(date))


def extract_month(date: Column | str) -> Column:
    """Return the month (1 to 12), or null if the date cannot be parsed."""
    return month(parse_date(date))


def to_month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Return an index in which consecutive months differ by one, even across year boundaries."""
    return col(year_col) * 12 + col(month_col) - 1


def from_month_index(month_index: Column) -> list[Column]:
    """Convert a :func:`to_month_index` value back to ``year`` and ``month`` columns."""
    return [
        (month_index / 12).cast("int").alias("year"),
        (month_index % 12 + 1).alias("month"),
    ]
