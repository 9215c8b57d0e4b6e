"""Test operators against hand-calculated results for eight sample reviews."""

import math

import pytest

from starsift.operators import monthly, profiling
from starsift.operators.cleaning import (
    get_applied_cap,
    cap_outliers,
    clean_reviews,
    clean_with_cap,
)
from starsift.operators.drift import distribution_drift
from starsift.operators.ratings import index_labels
from starsift.operators.rows import preview, union_batches
from starsift.operators.terms import tokenize
from starsift.operators.users import update_profiles, standardise, user_profiles
from tests.support import (
    assert_same_rows,
    create_df,
    make_review,
    create_reviews_df,
    to_tuples,
)

REVIEWS = [
    ("r1", "u1", "b1", 5.0, 2, 0, 1, "Great food, great staff!", "2019-11-03 12:00:00"),
    ("r2", "u2", "b1", 4.0, None, 1, 0, "Good food", "2019-11-30 23:59:59"),
    (
        "r3",
        "u1",
        "b1",
        1.0,
        7,
        None,
        None,
        "The café wasn't good",
        "2019-12-01 00:00:00",
    ),
    ("r4", "u3", "b1", 5.0, 0, 0, 0, "  not\tbad  ", "2020-03-15 08:30:00"),
    ("r5", "u2", "b2", 4.7, 1, 3_000_000_000, 0, "", "2020-03-16 09:00:00"),
    ("r6", "u3", "b2", math.nan, 0, 0, 0, "No rating", "2020-04-01 10:00:00"),
    ("r7", "u4", "b2", 3.0, 0, 0, 0, None, "2020-05-01 10:00:00"),
    ("r8", "u1", "b3", 5.0, 0, 0, 3, "Great", "junk"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_reviews_df(spark, REVIEWS)


@pytest.fixture(scope="module")
def cleaned(raw):
    return clean_reviews(raw)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning(raw, set_conf, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    assert_same_rows(
        clean_reviews(raw).select(
            "review_id", "stars", "useful", "funny", "review_length"
        ),
        [
            ("r1", 5, 2, 0, 24.0),
            ("r2", 4, 0, 1, 9.0),
            ("r3", 1, 7, 0, 20.0),
            ("r4", 5, 0, 0, 11.0),
            ("r5", 4, 1, None, 0.0),
            ("r8", 5, 0, 0, 5.0),
        ],
    )


def test_caps_review_length_without_truncating_text(raw, cleaned):
    capped = clean_reviews(raw, cap_share=0.5)
    assert sorted(to_tuples(capped.select("review_length"))) == [
        (0,),
        (5,),
        (9,),
        (9,),
        (9,),
        (9,),
    ]
    assert get_applied_cap(capped) == 9
    assert_same_rows(capped.select("text"), cleaned.select("text"))


def test_five_percent_relative_error_leaves_lengths_uncapped(spark):
    raw = create_reviews_df(
        spark, [make_review(text="x" * length) for length in range(1, 201)]
    )
    assert get_applied_cap(clean_reviews(raw)) == 198
    assert_same_rows(clean_reviews(raw, relative_error=0.05), clean_with_cap(raw, None))


def test_cap_outliers_is_idempotent(cleaned):
    capped_once = cap_outliers(
        cleaned.select("useful", "funny"), ["useful", "funny"], share=0.6
    )
    assert capped_once.filter("was_capped").count() == 3
    capped_twice = cap_outliers(capped_once, ["useful", "funny"], share=0.6)
    assert capped_twice.filter("was_capped").isEmpty()
    assert_same_rows(capped_twice.drop("was_capped"), capped_once.drop("was_capped"))


def test_star_summary_statistics(raw):
    (summary,) = to_tuples(profiling.describe_quartiles(raw, ["stars"]))
    assert summary[1:] == pytest.approx(
        (7, 3.957143, 1.498730, 1, 5, 3.5, 4.7, 5), abs=1e-6
    )


def test_missing_values_include_nan(raw):
    column_profiles = {
        row.field: row for row in profiling.column_profile(raw).collect()
    }
    assert tuple(column_profiles["stars"]) == ("stars", "double", 8, 7, 1)
    assert tuple(column_profiles["date"]) == ("date", "string", 8, 8, 0)


def test_distributions_are_sorted(raw):
    assert to_tuples(profiling.reviews_per_year(raw)) == [
        (None, 1),
        (2019, 3),
        (2020, 4),
    ]
    star_counts = [(None, 1), (1, 1), (3, 1), (4, 1), (4.7, 1), (5, 3)]
    assert to_tuples(profiling.star_distribution(raw)) == star_counts


def test_last_histogram_bin_includes_upper_bound(raw):
    bins = profiling.histogram(profiling.text_lengths(raw), "word_count", bins=2)
    assert to_tuples(bins) == [(0, 0, 2, 2), (1, 2, 4, 5)]


def test_histogram_of_constant_column_widens_range_and_keeps_empty_bins(spark):
    bins = profiling.histogram(create_df(spark, [(7,), (7,)], "x int"), "x", bins=2)
    assert to_tuples(bins) == [(0, 6.5, 7, 0), (1, 7, 7.5, 2)]


def test_drift_is_zero_for_identical_data_and_large_for_shifted_data(spark):
    history = spark.range(1000).selectExpr("id AS steady", "id AS moved")
    recent = history.selectExpr("steady", "moved + 500 AS moved")
    bins = distribution_drift(history, recent, ["steady", "moved"], bins=4)
    drift = dict(to_tuples(bins.select("field", "drift")))
    assert drift["steady"] == 0
    assert drift["moved"] > 0.25
    assert_same_rows(
        bins.filter("field = 'moved'").select("up_to", "history_rows", "recent_rows"),
        [(249.0, 250, 0), (499.0, 250, 0), (749.0, 250, 250), (None, 250, 750)],
    )


def test_labels_are_indexed_by_descending_frequency(cleaned):
    assert_same_rows(index_labels(cleaned), [(5, 0.0, 3), (4, 1.0, 2), (1, 2.0, 1)])


def test_label_frequency_ties_are_broken_lexicographically(spark):
    labels = index_labels(create_df(spark, [(2,), (10,)], "stars int"))
    assert_same_rows(labels, [(10, 0.0, 1), (2, 1.0, 1)])


def test_user_profiles(cleaned):
    expected = [("u1", 3, 11 / 3, 49 / 3), ("u2", 2, 4.0, 4.5), ("u3", 1, 5.0, 11.0)]
    assert_same_rows(user_profiles(cleaned), expected)
    history = cleaned.filter("review_id < 'r4'")
    new_reviews = cleaned.filter("review_id >= 'r4'")
    assert_same_rows(update_profiles(user_profiles(history), new_reviews), expected)


def test_constant_feature_standardises_to_zero(spark):
    df = create_df(spark, [(0.1,)] * 21, "x double").repartition(7)
    assert set(to_tuples(standardise(df, {"x": "z"}))) == {(0.1, 0.0)}


def test_lag_features_use_previous_observed_month(cleaned):
    assert_same_rows(
        monthly.forecast_features(monthly.monthly_stats(cleaned)),
        [("b1", 2019, 12, 1.0, 1, 4.5, 2), ("b1", 2020, 3, 5.0, 1, 1.0, 1)],
    )


def test_calendar_features_fill_missing_months(cleaned):
    series = monthly.calendar_features(monthly.monthly_stats(cleaned))
    assert_same_rows(
        series.filter("business_id = 'b1' AND year = 2020").drop("business_id", "year"),
        [(1, None, 0, 1.0, 1), (2, None, 0, None, 0), (3, 5.0, 1, None, 0)],
    )


def test_tokenize_removes_default_stop_words(cleaned):
    tokens_by_review = dict(
        to_tuples(tokenize(cleaned).select("review_id", "filtered"))
    )
    assert tokens_by_review == {
        "r1": ["great", "food", "great", "staff"],
        "r2": ["good", "food"],
        "r3": ["caf", "wasn", "good"],
        "r4": ["bad"],
        "r5": [],
        "r8": ["great"],
    }


def test_preview_sorts_nulls_last(raw):
    assert to_tuples(preview(raw, 8, ["useful"]).select("useful"))[-3:] == [
        (2,),
        (7,),
        (None,),
    ]
    assert preview(raw, 5).count() == 5


def test_union_batches_resolves_columns_by_name(spark):
    batches = [
        create_df(spark, [(1, "x")] * 2, "a int, b string"),
        create_df(spark, [("y",)], "b string"),
    ]
    assert_same_rows(union_batches(batches), [(1, "x"), (1, "x"), (None, "y")])
