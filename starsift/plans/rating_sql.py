"""DuckDB SQL for the labels, features and baselines of the rating model."""

from starsift.plans.shared_sql import REVIEW_DAY, USABLE_REVIEWS, draw


def _prior_stats_sql(entity: str) -> str:
    prior_window = f"""(PARTITION BY {entity}_id, review_day IS NULL ORDER BY review_day
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
    has_id_and_date = f"{entity}_id IS NOT NULL AND review_day IS NOT NULL"
    return f"""if({has_id_and_date}, count(*) OVER {prior_window}, 0) AS {entity}_prior_count,
               if({has_id_and_date}, avg(stars) OVER {prior_window}, NULL) AS {entity}_prior_avg"""


def _mode_baseline_sql(name: str, group_key: str) -> str:
    return f"""
        SELECT '{name}' AS baseline, count(*) AS test_rows,
               count(*) FILTER (stars = coalesce(guess, (FROM overall))) AS correct_rows
        FROM test LEFT JOIN (
            SELECT {group_key} AS subject, stars AS guess FROM train GROUP BY subject, stars
            QUALIFY row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, stars) = 1
        ) ON {group_key} = subject"""


STAR_LABELS = f"""
    SELECT stars, (row_number() OVER (ORDER BY count(*) DESC, stars::VARCHAR) - 1)::DOUBLE AS label,
           count(*) AS review_count
    FROM {USABLE_REVIEWS} GROUP BY stars"""

HISTORY_FEATURES = f"""
    SELECT *, {_prior_stats_sql("user")}, {_prior_stats_sql("business")}
    FROM (SELECT review_id, user_id, business_id, {REVIEW_DAY} AS review_day, stars
          FROM {USABLE_REVIEWS})"""

BASELINE_ACCURACY = f"""
    WITH sides AS (
        SELECT *, 'all' AS everyone, {draw("split", "review_id")} >= 0.8 AS held_out
        FROM {USABLE_REVIEWS}),
    train AS (FROM sides WHERE NOT held_out),
    test AS (FROM sides WHERE held_out),
    overall AS (SELECT stars FROM train GROUP BY stars ORDER BY count(*) DESC, stars LIMIT 1)
    SELECT *, correct_rows / nullif(test_rows, 0) AS accuracy
    FROM ({_mode_baseline_sql("overall_mode", "everyone")}
          UNION ALL {_mode_baseline_sql("business_mode", "business_id")}
          UNION ALL {_mode_baseline_sql("user_mode", "user_id")})"""
