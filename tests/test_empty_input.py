"""Test that model queries return no rows when the training and scoring inputs are empty."""

import pytest

from starsift.plans import forecast, rating, streams, users

ROW_QUERIES = [
    rating.predict_ratings,
    rating.view_rating_predictions,
    rating.rating_confusion_matrix,
    rating.rating_class_report,
    rating.rating_term_importance,
    rating.score_new_reviews,
    streams.stream_rating_accuracy,
    users.segment_users,
    users.segment_users_scaled,
    users.view_user_segments,
    users.segment_sizes,
    users.assign_user_segments,
    users.segment_transitions,
    users.refine_user_centres,
    forecast.forecast_ratings,
    forecast.forecast_ratings_tuned,
    forecast.forecast_ratings_by_time,
    forecast.forecast_next_month,
    forecast.forecast_error_by_year,
    forecast.view_forecasts,
]


@pytest.mark.parametrize("query", ROW_QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "search",
    [
        rating.rating_grid_search,
        users.segment_count_search,
        forecast.forecast_grid_search,
    ],
)
def test_grid_search_returns_null_scores_and_selects_smallest_candidate(
    spark, empty_dir, search
):
    first, *others = [tuple(trial)[-2:] for trial in search(spark, empty_dir).collect()]
    assert first == (None, True)
    assert set(others) == {(None, False)}
