"""Helpers for joins and within-group comparisons that keep tasks bounded under data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    to_json,
    when,
    xxhash64,
)

from starsift.operators.joins import is_broadcastable

TILE_KEY = ["low_block", "high_block"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if its row count is low enough."""
    return broadcast(df) if is_broadcastable(df) else df


def row_digest(row: Column) -> Column:
    """Hash a struct into a grouping or sort key, even if it contains maps or variants.

    JSON keeps field boundaries unambiguous, and the string cast preserves the microseconds that
    JSON drops.
    """
    return sha2(concat(to_json(row), row.cast("string")), 256)


def with_tiles(
    df: DataFrame, id_col: str, in_core: Column, block_rows: int
) -> DataFrame:
    """Replicate each group's rows into tiles: pairs of blocks of about ``block_rows`` rows each.

    A group consists of core rows, which need no comparison with each other, and non-core rows,
    counted by ``core_rows`` and ``fringe_rows`` respectively. Every pair involving a non-core row
    is co-located in the tile of its two blocks. Adds ``block`` and the ``TILE_KEY`` columns.
    """
    fringe_blocks = ceil(col("fringe_rows") / block_rows)
    core_blocks = ceil(col("core_rows") / block_rows)
    id_hash = xxhash64(id_col)
    block = when(in_core, fringe_blocks + pmod(id_hash, core_blocks))
    n_tiles = when(in_core, fringe_blocks).otherwise(fringe_blocks + core_blocks)
    return (
        df.filter(col("fringe_rows") > 0)
        .withColumn("block", block.otherwise(pmod(id_hash, fringe_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner", "core_rows", "fringe_rows")
    )
