import math
import re
import sys
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from starsift.functions.dates import (
    parse_date,
    to_month_index,
    extract_month,
    from_month_index,
    extract_year,
)
from starsift.functions.draws import deterministic_uniform
from starsift.functions.literals import complex_literal
from starsift.functions.numbers import (
    clip_upper,
    log_bucket,
    nan_to_null,
    quantile_rank,
)
from starsift.functions.text import char_count, tokens, remove_words, word_count
from tests.support import draw, create_df, to_tuples

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in to_tuples(df.select(expression))]


def test_parse_date_requires_valid_iso_date_prefix(spark):
    valid = ["2020-02-29", "2020-02-29 23:59:59", "2020-02-29T01:00", "2020-02-29junk"]
    invalid = [None, "", "2020", "2020-2-9", "2020-2-9 10", " 2020-02-09", "2019-02-29"]
    invalid += ["0000-01-01", "٢٠٢٠-٠١-٠١"]

    assert set(evaluate(spark, parse_date("x"), valid, "string")) == {date(2020, 2, 29)}
    assert set(
        evaluate(spark, extract_year("x") * 100 + extract_month("x"), valid, "string")
    ) == {202002}
    assert set(evaluate(spark, parse_date("x"), invalid, "string")) == {None}


def test_month_index_rolls_over_at_year_end(spark):
    months_df = create_df(spark, [(2019, 11), (2019, 12)], "year int, month int")
    assert to_tuples(months_df.select(*from_month_index(to_month_index() + 1))) == [
        (2019, 12),
        (2020, 1),
    ]


def test_word_count_splits_on_same_whitespace_as_python(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff", chr(sys.maxunicode)]
    counts = evaluate(spark, word_count("x"), [f"a{c}b" for c in characters], "string")
    assert counts == [2 if character.isspace() else 1 for character in characters]


@few_examples
@given(st.lists(st.text(), min_size=1, max_size=30))
def test_lengths_and_tokens_match_python(spark, texts):
    metrics = struct(char_count("x"), word_count("x"), tokens("x"))
    actual = [tuple(row.values()) for row in evaluate(spark, metrics, texts, "string")]
    assert actual == [
        (len(t), len(t.split()), re.findall("[a-z0-9_]+", t.lower())) for t in texts
    ]


def test_word_count_propagates_null_regardless_of_ansi_mode(spark, set_conf):
    for ansi in ("true", "false"):
        set_conf({"spark.sql.ansi.enabled": ansi})
        assert evaluate(spark, word_count("x"), [None, " "], "string") == [None, 0]


@pytest.mark.parametrize(
    ("unwanted", "kept"), [(["b"], ["c", "a", "c"]), ([], list("cbabc"))]
)
def test_remove_words_preserves_order_and_duplicates(spark, unwanted, kept):
    assert evaluate(
        spark, remove_words("x", unwanted), [list("cbabc")], "array<string>"
    ) == [kept]


def test_clip_upper_preserves_nulls_and_values_within_bound(spark):
    values = [None, -5, 3, 4]
    assert evaluate(spark, clip_upper(col("x"), 3), values, "int") == [None, -5, 3, 3]
    assert evaluate(spark, clip_upper(col("x"), None), values, "int") == values


def test_nan_becomes_null(spark):
    assert evaluate(spark, nan_to_null("x"), [math.nan, None, 1.5], "double") == [
        None,
        None,
        1.5,
    ]


@pytest.mark.parametrize("share", [0.0, 0.07, 0.8, 0.99, 1.0, Fraction(5, 6)])
def test_quantile_rank_is_exact(spark, share):
    totals = [1, 6, 100, 101, 10**12]
    expected = [max(math.ceil(Fraction(str(share)) * total), 1) for total in totals]
    assert evaluate(spark, quantile_rank(col("x"), share), totals, "bigint") == expected


@few_examples
@given(st.lists(st.floats(allow_nan=False), min_size=2, max_size=50))
def test_log_bucket_is_monotonic(spark, values):
    buckets = evaluate(spark, log_bucket(col("x")), sorted(values), "double")
    assert buckets == sorted(buckets)


def test_deterministic_uniform_depends_on_salt_and_keys(spark):
    keys = [("a", 2020), (None, 1), ("é😋", None)]
    df = create_df(spark, keys, "id string, year int")
    actual_df = df.select(
        deterministic_uniform(["id", "year"], "split"),
        deterministic_uniform(["id"], "sample"),
    )
    assert to_tuples(actual_df) == [
        (draw("split", *key), draw("sample", key[0])) for key in keys
    ]


def test_complex_literal_preserves_exact_values(spark):
    numbers = [0.1 + 0.2, 1e-300, math.pi]
    words = ['"', "\\", "é😋"]
    literals = [
        complex_literal(numbers, "array<double>"),
        complex_literal(words, "array<string>"),
    ]
    assert to_tuples(spark.range(1).select(*literals)) == [(numbers, words)]
