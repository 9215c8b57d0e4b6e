"""Approximate profiling with mergeable sketches, for datasets too large to aggregate exactly.

Each scan task emits one sketch per group. Sketches are merged in two stages so that no single
task has to read the output of every other task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.functions.dates import extract_year
from starsift.functions.text import char_count, tokens
from starsift.operators.cleaning import CAP_QUANTILE
from starsift.operators.monthly import with_month
from starsift.operators.quantiles import quantiles
from starsift.operators.terms import TermRules
from starsift.runtime import cached, run_concurrently, cut_lineage
from starsift.schema import VOTE_COLUMNS

MERGE_SHARDS = 256
YEARLY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The rank error of a KLL sketch of size k has a standard deviation of about 1 / k.
KLL_DEVIATIONS = 10

# A frequent-items sketch that tracks n items overcounts by at most 2.625 / n of the total.
FREQUENT_ITEMS_ERROR = 2.625


def approx_length_caps(
    reviews: DataFrame,
    errors_permille: Sequence[int] = (50, 10, 1),
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """Return the estimated ``length_cap`` and exact ``capped_rows`` count for each rank error."""
    with cached(reviews.select(char_count("text").alias("length"))) as lengths:
        estimates = run_concurrently(
            reviews.sparkSession,
            [
                partial(quantiles, lengths, ["length"], quantile, e / 1000)
                for e in errors_permille
            ],
        )
        cap_stats = [
            struct(
                lit(error).alias("error_permille"),
                count("*").alias("row_count"),
                lit(estimate["length"]).cast("int").alias("length_cap"),
                count_if(col("length") > lit(estimate["length"])).alias("capped_rows"),
            )
            for error, estimate in zip(errors_permille, estimates)
        ]
        report = lengths.agg(array(*cap_stats).alias("levels")).select(inline("levels"))
        return cut_lineage(report.filter(col("row_count") > 0))


def approx_yearly_quantiles(reviews: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate the quartiles and 99th percentile of text length and votes per year.

    Uses KLL sketches (Karnin, Lang and Liberty, 2016), which return observed 64-bit values
    without interpolation or loss of precision.
    """
    k = math.ceil(KLL_DEVIATIONS / rank_error)
    metrics = reviews.select(
        extract_year("date").alias("year"),
        *VOTE_COLUMNS,
        char_count("text").alias("char_count"),
    )
    fields = metrics.columns[1:]
    sketches = {field: kll_sketch_agg_bigint(field, k) for field in fields}
    merged = _aggregate_sketches(
        metrics, ["year"], sketches, lambda name: kll_merge_agg_bigint(name, k)
    )
    return (
        merged.unpivot("year", fields, "field", "sketch")
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
        .filter(col("value_count") > 0)
        .withColumns(
            {
                name: kll_sketch_get_quantile_bigint("sketch", lit(quantile))
                for name, quantile in YEARLY_QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def approx_active_counts(reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct users and businesses, ignoring undated reviews.

    The default HyperLogLog sketches have a standard error of 0.8%. Cumulative counts use an
    unpartitioned window, which stays small because there is only one row per month.
    """
    id_columns = {"users": "user_id", "businesses": "business_id"}
    # Hash IDs first: the sketch skips empty strings, but an empty ID must still be counted.
    sketches = {
        name: hll_sketch_agg(when(isnotnull(key), xxhash64(key)), lg_config_k)
        for name, key in id_columns.items()
    }
    dated_reviews = with_month(reviews).filter(isnotnull("year"))
    monthly = _aggregate_sketches(
        dated_reviews, ["year", "month"], sketches, hll_union_agg
    )
    cumulative_window = Window.orderBy("year", "month")
    cumulative = {
        name: hll_union_agg(name).over(cumulative_window) for name in id_columns
    }

    def estimate_distinct(sketch: Column | str) -> Column:
        # A self-union makes the estimate depend only on the set of IDs, not on insertion order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return monthly.select(
        "year",
        "month",
        col("rows").alias("review_count"),
        *[estimate_distinct(name).alias(f"active_{name}") for name in id_columns],
        *[
            estimate_distinct(sketch).alias(f"{name}_to_date")
            for name, sketch in cumulative.items()
        ],
    )


def approx_frequent_terms(
    documents: DataFrame,
    rules: TermRules = TermRules(),
    min_share: float = 0.001,
    count_error: float = 0.0001,
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all tokens, without counting the long tail.

    The Misra-Gries sketch never undercounts, and overcounts by at most ``count_error`` times
    ``total_tokens``. There are no false negatives, but terms just below the threshold may appear.
    """
    if not 0 < 2 * count_error <= min_share:
        raise ValueError("count_error must be positive and at most half of min_share")
    max_tracked = lit(math.ceil(FREQUENT_ITEMS_ERROR / count_error))
    max_candidates = lit(math.ceil(1 / (min_share - count_error)))
    words = documents.select(explode(tokens("text", rules.separator)).alias("term"))
    terms = words.filter(~col("term").isin(*rules.excluded()))
    # Group by a constant: on empty input, a global merge fails instead of returning no rows.
    merged = _aggregate_sketches(
        terms.withColumn("everything", lit(True)),
        ["everything"],
        {"sketch": call_function("approx_top_k_accumulate", col("term"), max_tracked)},
        lambda name: call_function("approx_top_k_combine", col(name), max_tracked),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    candidates = merged.select(
        inline(top_k).alias("term", "estimated_count"),
        col("rows").alias("total_tokens"),
    )
    return candidates.filter(col("estimated_count") / col("total_tokens") >= min_share)


def _aggregate_sketches(
    df: DataFrame,
    group_keys: Sequence[str],
    sketches: Mapping[str, Column],
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Aggregate the named ``sketches`` and an exact ``rows`` count per group, in two stages."""
    shard = pmod(spark_partition_id(), lit(MERGE_SHARDS)).alias("shard")
    shard_sketches = df.groupBy(*group_keys, shard).agg(
        count("*").alias("rows"),
        *[sketch.alias(name) for name, sketch in sketches.items()],
    )
    return shard_sketches.groupBy(*group_keys).agg(
        F.sum("rows").alias("rows"), *[merge_fn(name).alias(name) for name in sketches]
    )
