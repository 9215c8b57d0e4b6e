"""Test that approximate queries stay within their error bounds relative to exact results."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, lit, when

from starsift.operators import sketches
from starsift.operators.terms import TermRules
from starsift.plans import profiling, text
from starsift.plans.shared_sql import REVIEW_MONTH, REVIEW_YEAR, USABLE_REVIEWS
from starsift.plans.text_sql import REVIEW_TOKENS
from tests.support import assert_same_rows, run_sql, to_tuples


def values_near_rank(sorted_values, quantile, rank_error):
    quantile = Fraction(str(quantile))
    rank_error = Fraction(str(rank_error))
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    return sorted_values[
        min_rank - 1 : math.ceil((quantile + rank_error) * len(sorted_values))
    ]


def assert_frequent_terms(actual, exact_counts):
    total = exact_counts.total()
    estimates = {row.term: row.estimated_count for row in actual}
    assert {row.total_tokens for row in actual} <= {total}
    assert {
        term for term, count in exact_counts.items() if count * 1000 >= total
    } <= set(estimates)
    for term, estimate in estimates.items():
        assert exact_counts[term] * 10_000 >= 9 * total
        assert abs(estimate - exact_counts[term]) * 10_000 <= total


def test_length_caps(spark, any_dir):
    sql = f"SELECT length(text) FROM {USABLE_REVIEWS} ORDER BY 1"
    lengths = run_sql(any_dir, sql).column(0).to_pylist()
    actual = profiling.approx_length_cap(spark, any_dir).collect()

    assert sorted(row.error_permille for row in actual) == (
        [1, 10, 50] if lengths else []
    )
    for row in actual:
        assert row.row_count == len(lengths)
        assert row.length_cap in values_near_rank(
            lengths, 0.99, row.error_permille / 1000
        )
        assert row.capped_rows == sum(length > row.length_cap for length in lengths)


def test_yearly_quartiles(spark, any_dir):
    fields = "useful, funny, cool, char_count"
    sql = f"""
        SELECT year, name, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT *, {REVIEW_YEAR} AS year, length(text) AS char_count FROM reviews)
              ON {fields})
        GROUP BY ALL"""
    exact = {
        (year, field): values
        for year, field, values in to_tuples(run_sql(any_dir, sql))
    }
    actual = profiling.approx_yearly_quartiles(spark, any_dir).collect()

    assert len(actual) == len(exact)
    for row in actual:
        values = exact[row.year, row.field]
        assert row.value_count == len(values)
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for name, quantile in sketches.YEARLY_QUANTILES.items():
            assert row[name] in values_near_rank(values, quantile, 0.005)


def test_yearly_quartiles_when_input_exceeds_sketch_capacity(spark):
    size, base = 300_000, 2**60
    reviews = spark.range(size).selectExpr(
        f"{base} + id AS useful",
        "id AS funny",
        "id AS cool",
        "'' AS text",
        "'2020-01-01' AS date",
    )
    row = sketches.approx_yearly_quantiles(reviews).filter("field = 'useful'").first()
    for name, quantile in sketches.YEARLY_QUANTILES.items():
        assert row[name] in values_near_rank(range(base, base + size), quantile, 0.005)


def test_active_counts(spark, any_dir):
    sql = f"""
        SELECT {REVIEW_YEAR} AS year, {REVIEW_MONTH}, count(*), list(user_id), list(business_id)
        FROM {USABLE_REVIEWS} WHERE year IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    exact = to_tuples(run_sql(any_dir, sql))
    actual = (
        profiling.approx_active_counts(spark, any_dir)
        .orderBy("year", "month")
        .collect()
    )

    assert [tuple(row)[:3] for row in actual] == [exact_row[:3] for exact_row in exact]
    seen_ids = defaultdict(set)
    for row, exact_row in zip(actual, exact):
        for name, ids in zip(("users", "businesses"), exact_row[3:]):
            active_ids = set(ids) - {None}
            seen_ids[name] |= active_ids
            assert row[f"active_{name}"] == pytest.approx(
                len(active_ids), rel=0.05, abs=2
            )
            assert row[f"{name}_to_date"] == pytest.approx(
                len(seen_ids[name]), rel=0.05, abs=2
            )


def test_active_counts_ignore_duplicates_and_row_order(spark):
    reviews = spark.range(90_000, numPartitions=1).selectExpr(
        "concat('u', id) AS user_id",
        "if(id % 2 = 0, '', NULL) AS business_id",
        "concat('2020-0', id % 3 + 1, '-01') AS date",
    )
    baseline = sketches.approx_active_counts(reviews)
    with_duplicates = sketches.approx_active_counts(
        reviews.union(reviews).repartition(5)
    )

    assert_same_rows(
        baseline.drop("review_count"), with_duplicates.drop("review_count")
    )
    for row in baseline.collect():
        assert row.users_to_date == pytest.approx(30_000 * row.month, rel=0.05)
        assert row.active_businesses == 1


def test_frequent_terms(spark, any_dir):
    token_lists = run_sql(any_dir, REVIEW_TOKENS).column("filtered").to_pylist()
    exact_counts = Counter(term for terms in token_lists for term in terms)
    assert_frequent_terms(
        text.approx_frequent_terms(spark, any_dir).collect(), exact_counts
    )


def test_frequent_terms_when_rare_terms_exceed_sketch_capacity(spark):
    term = (
        when(col("id") % 3 == 1, "everywhere")
        .when(col("id") % 1500 == 0, "too_rare")
        .when(col("id") % 999 == 2, "borderline")
        .otherwise(concat(lit("w"), "id"))
    )
    documents = spark.range(600_000, numPartitions=3).select(term.alias("text"))
    actual = sketches.approx_frequent_terms(documents, TermRules([])).collect()

    assert {row.term for row in actual} == {"everywhere", "borderline"}
    assert_frequent_terms(actual, Counter(documents.toArrow().column(0).to_pylist()))
