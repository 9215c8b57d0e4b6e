"""Business ratings adjusted for user rating bias.

Ratings are modelled as global mean + business effect + user effect, fitted by alternating
damped means (the baseline predictors of Koren, "Factor in the Neighbors", 2010).
"""

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit

from starsift.operators.joins import SaltedKey, is_broadcastable
from starsift.runtime import cached, cut_lineage

USER = "user_id"
BUSINESS = "business_id"
MIN_PARTITION_PAIRS = 20_000
MAX_PARTITION_PAIRS = 2_000_000


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Return ``review_count``, unadjusted ``avg_rating`` and ``adjusted_rating`` per business.

    Each iteration fits the business effects and then the user effects, which start at 0.
    ``damping`` is a pseudo-count of average reviews that shrinks small samples toward the mean.
    Reviews with a null user or business id are dropped.

    Reviews are aggregated to user-business pairs, which are partitioned and cached once, so each
    iteration shuffles only partial sums and effects. Business effects are broadcast if they are
    small enough; otherwise, a second copy of the pairs is cached, partitioned by business.
    """
    if iterations < 1:
        raise ValueError(f"passes must be at least 1, got {iterations}")
    pairs = cut_lineage(
        reviews.filter(isnotnull(USER) & isnotnull(BUSINESS))
        .groupBy(USER, BUSINESS)
        .agg(
            count("*").alias("reviews"),
            F.sum(col("stars").cast("double")).alias("stars"),
        )
    )
    review_count = F.sum("reviews")
    stars_sum = F.sum("stars")
    pair_count, global_mean = pairs.agg(
        count("*"), coalesce(stars_sum / review_count, lit(0.0))
    ).first()
    expected_sum = review_count * global_mean + F.sum(col("reviews") * col("effect"))
    agg_exprs = [
        review_count.alias("review_count"),
        (stars_sum / review_count).alias("avg_rating"),
        ((stars_sum - expected_sum) / (review_count + damping)).alias("effect"),
    ]

    businesses = cut_lineage(
        pairs.withColumn("effect", lit(0.0)).groupBy(BUSINESS).agg(*agg_exprs)
    )
    can_broadcast = is_broadcastable(businesses)
    with ExitStack() as stack:
        by_user = _CachedPairs(USER, pairs, pair_count, stack)
        by_business = (
            None if can_broadcast else _CachedPairs(BUSINESS, pairs, pair_count, stack)
        )
        for _ in range(iterations - 1):
            if can_broadcast:
                joined = by_user.pairs.join(broadcast(businesses), BUSINESS)
            else:
                joined = by_business.join(businesses)
            users = joined.groupBy(USER).agg(*agg_exprs)
            businesses = cut_lineage(
                by_user.join(users).groupBy(BUSINESS).agg(*agg_exprs)
            )
    return businesses.withColumn("adjusted_rating", col("effect") + global_mean).drop(
        "effect"
    )


class _CachedPairs:
    """Cached user-business pairs, partitioned and sorted by one join key, with hot keys salted."""

    def __init__(self, key: str, pairs: DataFrame, pair_count: int, stack: ExitStack):
        cores = pairs.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, pair_count // MIN_PARTITION_PAIRS)
        num_partitions = max(
            1, usable_cores, math.ceil(pair_count / MAX_PARTITION_PAIRS)
        )
        self.key = SaltedKey.detect(pairs, key, pair_count, num_partitions)
        salted = self.key.split(pairs, by=BUSINESS if key == USER else USER)
        columns = self.key.columns
        partitioned = salted.repartition(num_partitions, *columns).sortWithinPartitions(
            *columns
        )
        self.pairs = stack.enter_context(cached(partitioned))

    def join(self, effects: DataFrame) -> DataFrame:
        return self.pairs.join(
            self.key.replicate(effects).hint("merge"), self.key.columns
        )
