"""DuckDB SQL for the streaming output tables after the entire feed has been processed."""

from starsift.plans.shared_sql import (
    CLEANED_ARRIVALS,
    CLEANED_REVIEWS,
    PARSED_LINES,
    REVIEW_DAY,
    cleaned,
    monthly_stats_sql,
    user_profiles_sql,
    usable,
)

CLEANED_LINES = f"SELECT * FROM {cleaned(PARSED_LINES, history='reviews')}"

ARRIVAL_MONTHLY_STATS = f"SELECT * FROM {monthly_stats_sql(usable('review_arrivals'))}"

UPDATED_PROFILES = f"""
    WITH both_sources AS (FROM {CLEANED_REVIEWS} UNION ALL BY NAME FROM {CLEANED_ARRIVALS})
    SELECT * FROM {user_profiles_sql("both_sources")}"""

DAILY_VOLUME = f"""
    SELECT review_day, count(*) FILTER (delay BETWEEN 0 AND 7) AS on_time_count,
           count(*) FILTER (delay > 7) AS late_count,
           count(*) FILTER (delay < 0 OR delay IS NULL) AS misdated_count
    FROM (SELECT {REVIEW_DAY} AS review_day, arrived_at::DATE - review_day AS delay
          FROM review_arrivals)
    GROUP BY review_day"""

LATEST_REVIEWS = """
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, arrival_id,
           arrived_at, count(*) OVER (PARTITION BY review_id) AS delivery_count
    FROM review_arrivals WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY arrived_at DESC, arrival_id DESC) = 1"""
