"""Deterministic, hash-based random values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 42


def deterministic_uniform(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed, salt and key columns.

    Uses the first 32 bits of the MD5 of ``seed:salt:key:...``, treating null keys as empty
    strings. The result is unaffected by row order, partitioning and task retries. Different
    salts give independent values, so a sample can be split again.
    """
    key_parts = [coalesce(col(key).cast("string"), lit("")) for key in key_cols]
    digest = md5(concat_ws(":", lit(f"{seed}:{salt}"), *key_parts))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
