"""Jobs that clean raw reviews, write the cleaned table and audit rejected lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.jobs.merge import replace_history
from starsift.operators.cleaning import (
    CAP_QUANTILE,
    compute_cap_from_lengths,
    clean_with_cap,
    has_rating,
    length_cap,
    filter_valid_reviews,
)
from starsift.operators.quality import audit_lines, rejected_lines
from starsift.sources.parsed import TEXT_LENGTH, parsed_files
from starsift.sources.tables import rebalance, write_table


def clean_and_write_reviews(
    raw: DataFrame,
    output: str,
    cap_share: float = CAP_QUANTILE,
    relative_error: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Clean ``raw``, overwrite ``output`` with evenly sized Parquet files and read them back.

    Reviews that were merged into the old table are preserved in the new one.
    """
    cap = length_cap(filter_valid_reviews(raw), cap_share, relative_error)
    return replace_history(rebalance(clean_with_cap(raw, cap), partitions), cap, output)


def clean_parsed(
    parsed: DataFrame,
    output: str,
    cap_share: float = CAP_QUANTILE,
    relative_error: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Like :func:`clean_and_write_reviews`, using a parsed table's stored lengths for the cap."""
    lengths = parsed.filter(has_rating(col("stars"))).select(TEXT_LENGTH).dropna()
    cap = compute_cap_from_lengths(lengths, cap_share, relative_error)
    cleaned = clean_with_cap(parsed.drop(TEXT_LENGTH), cap)
    return replace_history(rebalance(cleaned, partitions), cap, output)


def clean_files(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output: str,
    cap_share: float = CAP_QUANTILE,
    relative_error: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Like :func:`clean_and_write_reviews`, for JSON Lines files, folders or a landing folder."""
    with parsed_files(spark, input_paths) as parsed:
        return clean_parsed(parsed, output, cap_share, relative_error, partitions)


def audit_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected lines to ``quarantine_path`` and return per-file counts of all lines."""
    return audit_lines(
        lines, write_table(rebalance(rejected_lines(lines)), quarantine_path)
    )
