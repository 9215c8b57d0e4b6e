"""Test reports against hand-calculated results for small sets of synthetic reviews."""

import math
from datetime import date

import pytest

from starsift.plans import (
    businesses,
    cleaning,
    forecast,
    profiling,
    rating,
    text,
    users,
)
from tests.support import assert_same_rows, draw, make_review, write_dataset

NAN = float("nan")


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, reviews, expected):
        data_dir = write_dataset(tmp_path, reviews=reviews, stop_words=[("the",)])
        assert_same_rows(query(spark, data_dir), expected)

    return assert_query_result


def test_row_can_fail_multiple_validation_rules(check):
    reviews = [
        make_review("a"),
        make_review("a", stars=4.5, useful=None, funny=-1),
        make_review("A", stars=NAN, cool=2**31, date="2021-02-29"),
        make_review(None, stars=None, text=None, date=None),
        make_review(None, stars=0.0, text="", cool=2**31 - 1, date="2020-02-29T10"),
        make_review("b", user_id=""),
    ]
    failures = {
        "missing_id": 3,
        "repeated_id": 2,
        "missing_stars": 2,
        "bad_stars": 2,
        "missing_votes": 1,
        "bad_votes": 2,
        "missing_text": 1,
        "bad_date": 2,
    }
    check(
        cleaning.validate_reviews,
        reviews,
        [(*failure, 6) for failure in failures.items()],
    )


def test_overview_ignores_missing_values_and_reports_earliest_peak_year(check):
    reviews = [
        make_review(stars=1.5, date="2021-01-01", useful=-3),
        make_review(stars=2.5, date="2021-05-01", useful=2**40),
        make_review(stars=3.5, date="2019-01-01", text=None),
        make_review(stars=NAN, date="2019-12-31"),
        make_review(stars=None, date="2010-06-01"),
        *[
            make_review(stars=None, date=bad_date)
            for bad_date in (None, "soon", "2030-13-01")
        ],
    ]
    check(profiling.dataset_overview, reviews, [(8, 2.5, 1.0, 2**40, 2010, 2021, 2019)])


def test_most_useful_reviews_break_ties_by_id_with_nulls_last(check):
    votes = [
        ("a", 7),
        ("B", 7),
        (None, 7),
        ("a", 7),
        ("c", None),
        ("d", 2**31),
        ("e", -1),
        ("f", 9),
    ]
    reviews = [make_review(review_id, useful=useful) for review_id, useful in votes]
    ranked = [
        ("f", 9),
        ("B", 7),
        ("a", 7),
        ("a", 7),
        (None, 7),
        ("c", 0),
        ("e", -1),
        ("d", None),
    ]
    expected = [
        (n, review_id, "b", 5, useful, "Good soup")
        for n, (review_id, useful) in enumerate(ranked, 1)
    ]
    check(
        profiling.most_useful_reviews,
        [*reviews, make_review(useful=99, text=None)],
        expected,
    )


def test_yearly_star_distribution_truncates_stars_and_keeps_null_year(check):
    reviews = [make_review(stars=stars) for stars in (4.9, 4.0, 4.0, 2.0, None)]
    expected = [
        (2020, 4, 3, 0.75, 3.5),
        (2020, 2, 1, 0.25, 3.5),
        (None, 1, 1, 1.0, 1.0),
    ]
    check(
        profiling.yearly_star_mix,
        [*reviews, make_review(stars=1.0, date="?")],
        expected,
    )


def test_lengths_are_capped_and_overflowing_votes_are_ignored(check):
    # The 99th percentile of the 100 lengths is 9, so the outlier length of 500 is capped at 9.
    reviews = [
        make_review(stars=1.0, text="", useful=None, funny=2**31, cool=2**31),
        make_review(stars=1.0, text="😀é", useful=-2, funny=2**31, cool=3),
        make_review(stars=1.9, text="five!", useful=4, funny=2**31, cool=3),
        make_review(stars=1.0, text="x" * 500, useful=4, funny=2**31, cool=0),
        *[make_review()] * 96,
    ]
    expected = [(1, 4, 4.0, 3.5, 1.5, None, 2.0), (5, 96, 9.0, 9.0, 0.0, 0.0, 0.0)]
    check(profiling.length_and_votes_by_stars, reviews, expected)


def test_activity_distribution_groups_null_ids_as_one_user(check):
    rows = [
        ("u", 1, "ab"),
        ("U", 5, "abcd"),
        (None, 2, "a"),
        (None, 2, "a"),
        (None, 5, "abcd"),
    ]
    reviews = [
        make_review(user_id=user_id, stars=stars, text=body)
        for user_id, stars, body in rows
    ]
    expected = [(1, 2, 3.0, 3.0, 2 / 3, 0.4), (3, 1, 3.0, 2.0, 1.0, 1.0)]
    check(users.user_activity_distribution, reviews, expected)


def test_rating_movers_break_ties_by_review_count_then_id(check):
    march = {
        "up": [5],
        "Down": [1],
        None: [5],
        "busy": [1, 1],
        **{f"s{n}": [3] for n in range(7)},
    }
    reviews = [
        make_review(business_id=business, stars=3.0, date="2019-11-30")
        for business in march
    ]
    reviews += [
        make_review(business_id=business, stars=stars, date="2020-03-01")
        for business, ratings in {**march, "new": [5]}.items()
        for stars in ratings
    ]
    ranked = [("busy", 2, 1.0), ("Down", 1, 1.0), ("up", 1, 5.0), (None, 1, 5.0)]
    ranked += [(f"s{n}", 1, 3.0) for n in range(6)]
    expected = [(2020, 3, n, *row, 3.0, row[2] - 3) for n, row in enumerate(ranked, 1)]
    check(businesses.business_rating_movers, reviews, expected)


def test_bias_is_split_between_business_and_its_only_user(check):
    # With five rows each and mean 3, each iteration maps bias b (first 1) to (2 - (2 - b) / 2) / 2.
    bias = 2 / 3 + 1 / 3 / 4**9
    reviews = [make_review(user_id="fan", business_id="b", stars=5.0)] * 5
    reviews += [make_review(user_id="critic", business_id="B", stars=1.0)] * 5
    reviews += [
        make_review(user_id=None, stars=1.0),
        make_review(user_id="fan", business_id=None),
    ]
    expected = [("b", 5, 5.0, 3 + bias), ("B", 5, 1.0, 3 - bias)]
    check(businesses.bias_adjusted_ratings, reviews, expected)


def test_history_features_exclude_same_day_reviews(check):
    reviews = [
        make_review("morning", stars=1.0, date="2020-01-01 08:00:00"),
        make_review("evening", stars=4.0, date="2020-01-01 20:00:00", business_id=None),
        make_review("nobody", stars=3.0, date="2020-01-02", user_id=None),
        make_review("later", stars=5.0, date="2020-01-03"),
        make_review(
            "nowhere", stars=2.0, date="2020-01-04", user_id=None, business_id=None
        ),
        make_review("undated", stars=2.0, date="?"),
    ]
    expected = [
        ("morning", "u", "b", date(2020, 1, 1), 1, 0, None, 0, None),
        ("evening", "u", None, date(2020, 1, 1), 4, 0, None, 0, None),
        ("nobody", None, "b", date(2020, 1, 2), 3, 0, None, 1, 1.0),
        ("later", "u", "b", date(2020, 1, 3), 5, 2, 2.5, 2, 2.0),
        ("nowhere", None, None, date(2020, 1, 4), 2, 0, None, 0, None),
        ("undated", "u", "b", None, 2, 0, None, 0, None),
    ]
    check(rating.review_history_features, reviews, expected)


def test_term_rating_profile_counts_each_term_once_per_review(check):
    reviews = [make_review(stars=1.0, text="The COLD cold soup")] * 4
    reviews += [make_review(stars=5.0, text="the cold")] + [
        make_review(stars=5.0, text="")
    ] * 5
    expected = [("cold", 1, 4, 0.8, 2.0, 1.8), ("cold", 5, 1, 0.2, 1 / 3, 1.8)]
    check(text.term_rating_profile, reviews, expected)


def test_top_terms_break_ties_alphabetically_and_are_limited_to_five(check):
    # Terms a to f each appear in five of eleven reviews, so each has an IDF of ln(12 / 6).
    reviews = [make_review(business_id="b", text="f e d c b a the")] * 4
    reviews += [make_review(business_id=None, text="F f f e e d c b a rare")]
    reviews += [make_review(business_id="silent", text="the")] * 6
    ranked = {"b": zip("abcde", [4] * 5), None: zip("feabc", [3, 2, 1, 1, 1])}
    expected = [
        (business, rank, term, count, count * math.log(2))
        for business, terms in ranked.items()
        for rank, (term, count) in enumerate(terms, 1)
    ]
    check(text.business_top_terms, reviews, expected)


def test_baseline_rmse_weights_test_months_equally(check):
    test, train = (
        [
            key
            for key in map(str, range(40))
            if (draw("split", key, 2020, 3) >= 0.8) == is_test
        ]
        for is_test in (True, False)
    )
    ratings = {
        train[0]: (5, [1]),
        train[1]: (5, [3] * 4),
        test[0]: (2, [5] * 9),
        test[1]: (5, [1]),
    }
    reviews = [
        make_review(business_id=key, stars=january)
        for key, (january, _) in ratings.items()
    ]
    reviews += [
        make_review(business_id=key, stars=stars, date="2020-03-01")
        for key, (_, march) in ratings.items()
        for stars in march
    ]
    expected = [
        ("previous_month", 2, math.sqrt(25 / 2)),
        ("training_mean", 2, math.sqrt(10 / 2)),
    ]
    check(forecast.forecast_baseline_rmse, reviews, expected)
