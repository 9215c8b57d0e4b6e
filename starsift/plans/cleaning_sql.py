"""DuckDB reference SQL for the queries that validate, clean, union, sample and upsert reviews."""

from starsift.plans.shared_sql import (
    CLEANED_REVIEWS,
    MERGED_REVIEWS,
    REVIEW_DAY,
    USABLE_REVIEWS,
    draw,
    percentile_99,
)

RULE_FAILURES = f"""
    WITH copies AS (SELECT *, count(review_id) OVER (PARTITION BY review_id) AS n FROM reviews),
    failures AS (
        SELECT count(*) AS total_rows,
               count(*) FILTER (coalesce(review_id, '') = '' OR coalesce(user_id, '') = ''
                                OR coalesce(business_id, '') = '') AS missing_id,
               count(*) FILTER (n > 1) AS repeated_id,
               count(*) FILTER (stars IS NULL OR isnan(stars)) AS missing_stars,
               count(*) FILTER (NOT isnan(stars) AND stars NOT IN (1, 2, 3, 4, 5)) AS bad_stars,
               count(*) FILTER (useful IS NULL OR funny IS NULL OR cool IS NULL) AS missing_votes,
               count(*) FILTER (least(useful, funny, cool) < 0
                                OR greatest(useful, funny, cool) > 2147483647) AS bad_votes,
               count(*) FILTER (text IS NULL) AS missing_text,
               count(*) FILTER ({REVIEW_DAY} IS NULL) AS bad_date
        FROM copies)
    SELECT rule_name, failed_rows, total_rows
    FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (total_rows))
          INTO NAME rule_name VALUE failed_rows)"""

CLEANED_TABLE = f"SELECT * FROM {CLEANED_REVIEWS}"

CAPPED_VOTES = f"""
    WITH votes AS (SELECT review_id, useful, funny, cool FROM {USABLE_REVIEWS}),
    with_caps AS (
        SELECT *, {percentile_99("useful", "votes")} AS useful_cap,
               {percentile_99("funny", "votes")} AS funny_cap,
               {percentile_99("cool", "votes")} AS cool_cap
        FROM votes)
    SELECT review_id, if(useful > useful_cap, useful_cap, useful) AS useful,
           if(funny > funny_cap, funny_cap, funny) AS funny,
           if(cool > cool_cap, cool_cap, cool) AS cool,
           coalesce(useful > useful_cap OR funny > funny_cap OR cool > cool_cap, false)
               AS was_capped
    FROM with_caps"""

COMBINED_BATCHES = (
    "SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM review_arrivals"
)

REVIEW_SAMPLE = (
    f"SELECT * FROM {CLEANED_REVIEWS} WHERE {draw('sample', 'review_id')} < 0.05"
)

REVIEW_SPLIT = f"""
    SELECT review_id, stars, if({draw("split", "review_id")} < 0.8, 'train', 'test') AS split_name
    FROM {USABLE_REVIEWS}"""

MERGED_TABLE = f"SELECT * FROM {MERGED_REVIEWS}"
