import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsift.operators.profiling import describe_quartiles
from starsift.operators.quantiles import (
    quantiles,
    rank_low_cardinality_values,
    rank_values,
)
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def values():
    rng = random.Random(5)
    heavy_tailed = [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(600)]
    return heavy_tailed + [1000 + rng.random() for _ in range(100)] + [0.0] * 301


@pytest.mark.parametrize("share", [0.0, 0.07, 0.5, 0.99, 1.0])
def test_exact_quantiles_match_nearest_rank(spark, values, share):
    df = create_df(
        spark, [(value, None) for value in [*values, None]], "x double, empty double"
    )
    rank = max(math.ceil(Fraction(str(share)) * len(values)), 1)
    assert quantiles(df, ["x", "empty"], share) == {
        "x": sorted(values)[rank - 1],
        "empty": None,
    }


def test_quartile_interpolation_matches_numpy(spark, values):
    df = create_df(
        spark, [(value,) for value in [*values[:-1], None, math.nan]], "x double"
    )
    (summary,) = describe_quartiles(df).collect()
    assert summary["count"] == len(values) - 1
    expected = np.percentile(values[:-1], [25, 50, 75])
    assert [summary.p25, summary.p50, summary.p75] == pytest.approx(expected, rel=1e-12)


def test_bucketed_ranking_matches_single_sort_ranking(spark, values):
    rows = [(index % 3 or None, value, index % 2) for index, value in enumerate(values)]
    counts_df = (
        create_df(spark, rows, "g int, x double, tie int")
        .groupBy("g", "x", "tie")
        .count()
    )
    assert_same_rows(
        rank_values(counts_df, ["x", "tie"], ["g"]),
        rank_low_cardinality_values(counts_df, ["x", "tie"], ["g"]),
    )


def test_high_quantile_with_large_relative_error_returns_maximum(spark):
    df = spark.range(1, 10_001).select(col("id").alias("x"))
    assert quantiles(df, ["x"], 0.99)["x"] == 9900
    assert quantiles(df, ["x"], 0.99, relative_error=0.05)["x"] == 10_000
    assert quantiles(df, ["x"], 0.99, relative_error=0.001)["x"] == pytest.approx(
        9900, abs=10
    )


def test_probability_above_one_is_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(spark.range(1), ["id"], 99)
