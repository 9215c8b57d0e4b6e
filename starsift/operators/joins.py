"""Join helpers for nullable and skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsift.runtime import create_small_dataframe

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 50_000

# Keys with at most this many rows are not worth salting, regardless of their share.
MIN_HOT_ROWS = 10_000

SALT = "_salt"
SALT_BUCKETS = "_slices"

# Salt buckets are hashed to partitions, so they must be small for collisions to even out.
SALT_BUCKETS_PER_PARTITION = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, as in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Check whether a materialized DataFrame with narrow rows is small enough to broadcast."""
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def find_hot_keys(
    rows: DataFrame, key: str, row_count: int, share: float
) -> DataFrame | None:
    """Find non-null values of the string column ``key`` that exceed ``share`` of the rows.

    Returns each key with its ``count``, or None if there are none. A lower bound on the
    threshold limits the number of hot keys, so they are safe to collect and broadcast.
    """
    threshold = max(row_count * share, row_count / MAX_HOT_KEYS, MIN_HOT_ROWS)
    key_counts = rows.filter(isnotnull(key)).groupBy(key).count()
    hot_keys = [
        row.asDict() for row in key_counts.filter(col("count") > threshold).collect()
    ]
    if not hot_keys:
        return None
    return broadcast(
        create_small_dataframe(
            rows.sparkSession, hot_keys, f"{key} string, count bigint"
        )
    )


@dataclass(frozen=True)
class SaltedKey:
    """A string join key whose hot values are salted across multiple partitions.

    Adaptive query execution handles a skewed join only when both sides come directly from a
    shuffle. This class covers the other case: a large side that is partitioned once, cached
    and joined many times. Pass that side through :meth:`split`, pass the side with one row
    per key through :meth:`replicate`, and join them on :attr:`columns`.
    """

    key: str
    hot: DataFrame | None

    @classmethod
    def detect(
        cls, rows: DataFrame, key: str, row_count: int, partitions: int
    ) -> "SaltedKey":
        """Detect the keys in ``rows`` that need more than one salt bucket."""
        bucket_share = 1 / (SALT_BUCKETS_PER_PARTITION * partitions)
        hot_keys = find_hot_keys(rows, key, row_count, bucket_share)
        num_buckets = (
            ceil(col("count") / (row_count * bucket_share))
            .cast("int")
            .alias(SALT_BUCKETS)
        )
        return cls(key, None if hot_keys is None else hot_keys.select(key, num_buckets))

    @property
    def columns(self) -> list[str]:
        return [self.key] if self.hot is None else [self.key, SALT]

    def split(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each hot key's rows to salt buckets by hashing the column ``by``."""
        if self.hot is None:
            return rows
        salt = pmod(xxhash64(by), col(SALT_BUCKETS)).cast("int")
        return self._with_slices(rows).withColumn(SALT, salt).drop(SALT_BUCKETS)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt bucket."""
        if self.hot is None:
            return lookup
        salts = explode(sequence(lit(0), col(SALT_BUCKETS) - 1))
        return self._with_slices(lookup).withColumn(SALT, salts).drop(SALT_BUCKETS)

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.hot, self.key, "left").fillna({SALT_BUCKETS: 1})
