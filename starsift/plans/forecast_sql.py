"""DuckDB SQL for the monthly forecast baselines."""

from starsift.plans.shared_sql import USABLE_REVIEWS, draw, lagged_monthly_stats_sql

BASELINE_RMSE = f"""
    WITH sides AS (
        SELECT *, {draw("split", "business_id", "year", "month")} >= 0.8 AS held_out
        FROM {lagged_monthly_stats_sql(USABLE_REVIEWS)}),
    test AS (
        SELECT *, (SELECT avg(avg_rating) FROM sides WHERE NOT held_out) AS mean
        FROM sides WHERE held_out)
    SELECT 'previous_month' AS baseline, count(*) AS test_rows,
           sqrt(avg((lag_avg1 - avg_rating) ^ 2)) AS rmse FROM test
    UNION ALL SELECT 'training_mean', count(*), sqrt(avg((mean - avg_rating) ^ 2)) FROM test"""
