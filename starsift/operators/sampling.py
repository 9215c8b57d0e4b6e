"""Deterministic sampling and splitting, reproducible across runs and clusters."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame

from starsift.functions.draws import DEFAULT_SEED, deterministic_uniform

REVIEW_KEY = ("review_id",)

# Default fractions for a quick sample and for the training split.
SAMPLE_FRACTION = 0.05
TRAIN_FRACTION = 0.8


def sample_rows(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample approximately ``fraction`` of the keys, keeping all rows for each sampled key.

    For the same seed, a larger sample is a superset of every smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return (
        df
        if fraction == 1
        else df.filter(deterministic_uniform(keys, "sample", seed) < fraction)
    )


def split_rows(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = (TRAIN_FRACTION, 1 - TRAIN_FRACTION),
    purpose: str = "split",
    seed: int = DEFAULT_SEED,
) -> list[DataFrame]:
    """Divide all rows into disjoint splits sized by ``weights``, keeping each key in one split.

    Use a different ``purpose`` when splitting one of the results again.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"weights must be non-negative and not all 0, got {weights}")
    uniform_value = deterministic_uniform(keys, purpose, seed)
    cumulative_weights = list(accumulate(weights, initial=0))
    boundaries = [weight / cumulative_weights[-1] for weight in cumulative_weights]
    splits = []
    for lower, upper in pairwise(boundaries):
        split_df = df.filter(uniform_value >= lower) if lower > 0 else df
        splits.append(split_df.filter(uniform_value < upper) if upper < 1 else split_df)
    return splits


def is_held_out(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Check whether a row is in the test set of the default :func:`split_rows` split."""
    return deterministic_uniform(keys, "split", seed) >= TRAIN_FRACTION
