"""DuckDB reference SQL for the business queries."""

from starsift.plans.shared_sql import (
    MERGED_REVIEWS,
    USABLE_REVIEWS,
    lagged_monthly_stats_sql,
    monthly_stats_sql,
)


def _bias_iteration_ctes(iteration: int) -> str:
    return f"""
        business_{iteration} AS MATERIALIZED (
            SELECT business_id, sum(stars - mean - effect) / (count(*) + 5) AS effect
            FROM rated JOIN user_{iteration - 1} USING (user_id) GROUP BY business_id),
        user_{iteration} AS MATERIALIZED (
            SELECT user_id, sum(stars - mean - effect) / (count(*) + 5) AS effect
            FROM rated JOIN business_{iteration} USING (business_id) GROUP BY user_id)"""


MONTHLY_STATS = f"SELECT * FROM {monthly_stats_sql(USABLE_REVIEWS)}"

FORECAST_FEATURES = f"SELECT * FROM {lagged_monthly_stats_sql(USABLE_REVIEWS)}"

CALENDAR_FEATURES = f"""
    WITH observed AS (
        SELECT business_id, make_date(year, month, 1) AS start, avg_rating, review_count
        FROM ({MONTHLY_STATS}) WHERE year IS NOT NULL),
    calendar AS (
        SELECT business_id,
               unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start
        FROM observed GROUP BY business_id)
    SELECT c.business_id, year(c.start)::INT AS year, month(c.start)::INT AS month, avg_rating,
           coalesce(o.review_count, 0) AS review_count, lag(avg_rating) OVER series AS lag_avg1,
           lag(coalesce(o.review_count, 0)) OVER series AS lag_cnt1
    FROM calendar c LEFT JOIN observed o
        ON c.business_id IS NOT DISTINCT FROM o.business_id AND c.start = o.start
    WINDOW series AS (PARTITION BY c.business_id ORDER BY c.start)"""

RATING_MOVERS = f"""
    SELECT year, month,
           row_number() OVER (
               PARTITION BY year, month
               ORDER BY round(abs(avg_rating - lag_avg1), 9) DESC, review_count DESC,
                        business_id NULLS LAST)::INT AS position,
           business_id, review_count, avg_rating, lag_avg1, avg_rating - lag_avg1 AS rating_change
    FROM ({FORECAST_FEATURES}) QUALIFY position <= 10"""

BIAS_ADJUSTED_RATINGS = f"""
    WITH rated AS MATERIALIZED (
        SELECT user_id, business_id, stars, avg(stars) OVER () AS mean FROM {USABLE_REVIEWS}
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
    user_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS effect FROM rated),
    {",".join(_bias_iteration_ctes(iteration) for iteration in range(1, 11))}
    SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating,
           any_value(mean + effect) AS adjusted_rating
    FROM rated JOIN business_10 USING (business_id) GROUP BY business_id"""

REFRESHED_FEATURES = f"""
    SELECT fresh.*,
           CASE WHEN stored.year IS NULL THEN 'new'
                WHEN fresh IS DISTINCT FROM stored THEN 'changed' ELSE 'same' END AS row_status
    FROM {lagged_monthly_stats_sql(MERGED_REVIEWS)} AS fresh LEFT JOIN ({FORECAST_FEATURES}) AS stored
        ON fresh.business_id IS NOT DISTINCT FROM stored.business_id
           AND fresh.year = stored.year AND fresh.month = stored.month"""
