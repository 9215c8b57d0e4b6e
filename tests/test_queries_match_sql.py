"""Every query that SQL can state returns the same columns, types and rows as DuckDB."""

from functools import partial

import pytest

from starsift.plans import (
    businesses,
    businesses_sql,
    cleaning,
    cleaning_sql,
    files,
    files_sql,
    forecast,
    forecast_sql,
    profiling,
    profiling_sql,
    rating,
    rating_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    users,
    users_sql,
)
from starsift.runtime import run_concurrently
from tests.support import DATASETS, assert_same_rows, run_sql

SQL_BY_QUERY = {
    files.land_review_files: files_sql.LANDED_FILE_SIZES,
    files.read_review_files: files_sql.PARSED_REVIEWS,
    files.infer_review_schema: files_sql.FIELD_TYPES,
    files.audit_review_files: files_sql.LINE_AUDIT,
    files.clean_review_files: files_sql.CLEANED_FILES,
    files.run_all_jobs: files_sql.OUTPUT_ROW_COUNTS,
    cleaning.validate_reviews: cleaning_sql.RULE_FAILURES,
    cleaning.clean_reviews: cleaning_sql.CLEANED_TABLE,
    cleaning.cap_vote_outliers: cleaning_sql.CAPPED_VOTES,
    cleaning.union_review_batches: cleaning_sql.COMBINED_BATCHES,
    cleaning.sample_reviews: cleaning_sql.REVIEW_SAMPLE,
    cleaning.split_reviews: cleaning_sql.REVIEW_SPLIT,
    cleaning.upsert_cleaned_reviews: cleaning_sql.MERGED_TABLE,
    profiling.explore_reviews: profiling_sql.EXPLORATION_REPORT,
    profiling.profile_reviews: profiling_sql.PROFILE_REPORT,
    profiling.schema_profile: profiling_sql.COLUMN_PROFILE,
    profiling.describe_quartiles: profiling_sql.NUMERIC_SUMMARY,
    profiling.reviews_per_year: profiling_sql.YEAR_COUNTS,
    profiling.star_distribution: profiling_sql.STAR_COUNTS,
    profiling.word_count_histogram: profiling_sql.WORD_COUNT_BINS,
    profiling.dataset_overview: profiling_sql.DATASET_OVERVIEW,
    profiling.review_text_lengths: profiling_sql.TEXT_LENGTHS,
    profiling.most_useful_reviews: profiling_sql.MOST_USEFUL_REVIEWS,
    profiling.yearly_star_mix: profiling_sql.YEARLY_STAR_DISTRIBUTION,
    profiling.length_and_votes_by_stars: profiling_sql.LENGTH_AND_VOTES_BY_STARS,
    profiling.arrival_drift: profiling_sql.DISTRIBUTION_DRIFT,
    users.user_profiles: users_sql.USER_PROFILES,
    users.scaled_user_profiles: users_sql.SCALED_PROFILES,
    users.user_activity_distribution: users_sql.ACTIVITY_DISTRIBUTION,
    users.rating_group_silhouette: users_sql.RATING_GROUP_SILHOUETTE,
    businesses.business_monthly_stats: businesses_sql.MONTHLY_STATS,
    businesses.forecast_features: businesses_sql.FORECAST_FEATURES,
    businesses.calendar_month_features: businesses_sql.CALENDAR_FEATURES,
    businesses.business_rating_movers: businesses_sql.RATING_MOVERS,
    businesses.bias_adjusted_ratings: businesses_sql.BIAS_ADJUSTED_RATINGS,
    businesses.refresh_forecast_features: businesses_sql.REFRESHED_FEATURES,
    text.review_tokens: text_sql.REVIEW_TOKENS,
    text.review_vocabulary: text_sql.VOCABULARY,
    text.review_tf_idf: text_sql.TF_IDF_WEIGHTS,
    text.heldout_term_counts: text_sql.HELD_OUT_TERM_COUNTS,
    text.term_rating_profile: text_sql.TERM_RATING_PROFILE,
    text.business_top_terms: text_sql.BUSINESS_TOP_TERMS,
    rating.star_label_index: rating_sql.STAR_LABELS,
    rating.review_history_features: rating_sql.HISTORY_FEATURES,
    rating.rating_baseline_accuracy: rating_sql.BASELINE_ACCURACY,
    forecast.forecast_baseline_rmse: forecast_sql.BASELINE_RMSE,
    streams.stream_clean_review_files: streams_sql.CLEANED_LINES,
    streams.stream_monthly_stats: streams_sql.ARRIVAL_MONTHLY_STATS,
    streams.stream_user_profiles: streams_sql.UPDATED_PROFILES,
    streams.stream_daily_volume: streams_sql.DAILY_VOLUME,
    streams.stream_latest_reviews: streams_sql.LATEST_REVIEWS,
}


@pytest.fixture(scope="module", params=SQL_BY_QUERY, ids=lambda query: query.__name__)
def results(request, spark):
    """The query's and the SQL's result for each dataset, all computed side by side."""
    query = request.param
    folders = [request.getfixturevalue(dataset) for dataset in DATASETS]

    def both(folder):
        return query(spark, folder).toArrow(), run_sql(folder, SQL_BY_QUERY[query])

    return dict(
        zip(
            folders,
            run_concurrently(spark, [partial(both, folder) for folder in folders]),
        )
    )


def test_query_matches_its_sql(results, any_dir):
    actual, expected = results[any_dir]
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)


def columns(table):
    """Names and types, leaving out what the two engines call the element of a list."""
    return [
        (
            field.name,
            (
                [field.type.value_type]
                if hasattr(field.type, "value_type")
                else field.type
            ),
        )
        for field in table.schema
    ]
