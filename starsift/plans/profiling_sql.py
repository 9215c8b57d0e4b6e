"""DuckDB SQL for the exact profiling queries."""

from starsift.plans.shared_sql import (
    CLEANED_ARRIVALS,
    CLEANED_REVIEWS,
    REVIEW_YEAR,
    USABLE_REVIEWS,
    WORD_COUNT,
)

_RAW = "(SELECT * REPLACE (if(isnan(stars), NULL, stars) AS stars) FROM reviews)"
_NUMERIC = ("stars", "useful", "funny", "cool")
_COLUMNS = ("review_id", "user_id", "business_id", *_NUMERIC, "text", "date")
_MOMENTS = {
    "mean": "avg({})",
    "stddev": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
}
_QUARTILES = {f"p{p}": f"quantile_cont({{}}::DOUBLE, {p / 100})" for p in (25, 50, 75)}


def _measures_sql(fields: tuple[str, ...], aggregates: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{field}' AS field, '{measure}' AS measure, NULL::DOUBLE AS bucket,
                   ({aggregate.format(field)})::DOUBLE AS value FROM raw"""
        for field in fields
        for measure, aggregate in aggregates.items()
    )


COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field}' AS field,
               replace(lower(typeof(min({field}))), 'varchar', 'string') AS data_type,
               count(*) AS row_count, count({field}) AS non_null,
               count(*) - count({field}) AS "nulls" FROM {_RAW}""" for field in _COLUMNS
)

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"SELECT '{field}' AS field, count({field}) AS count, "
    + ", ".join(
        f"({aggregate.format(field)})::DOUBLE AS {measure}"
        for measure, aggregate in {**_MOMENTS, **_QUARTILES}.items()
    )
    + f" FROM {_RAW}"
    for field in _NUMERIC
)

YEAR_COUNTS = (
    f"SELECT {REVIEW_YEAR} AS year, count(*) AS reviews FROM reviews GROUP BY ALL"
)

STAR_COUNTS = f"SELECT stars, count(*) AS reviews FROM {_RAW} GROUP BY ALL"

WORD_COUNT_BINS = f"""
    WITH words AS (SELECT {WORD_COUNT} AS n FROM reviews WHERE text IS NOT NULL),
    span AS (
        SELECT (min(n) - if(min(n) = max(n), 0.5, 0))::DOUBLE AS low,
               (max(n) + if(min(n) = max(n), 0.5, 0))::DOUBLE AS high
        FROM words HAVING count(*) > 0),
    edges AS (
        SELECT unnest(range(50))::INT AS bin, low + bin * (high - low) / 50 AS lo,
               low + (bin + 1) * (high - low) / 50 AS hi
        FROM span)
    SELECT bin, lo, hi, count(n) AS reviews
    FROM edges LEFT JOIN words ON n >= lo AND (n < hi OR bin = 49) GROUP BY ALL"""

EXPLORATION_REPORT = f"""
    WITH raw AS {_RAW}
    {_measures_sql(_NUMERIC, {"count": "count({})", **_MOMENTS})}
    UNION ALL SELECT 'year', 'reviews', * FROM ({YEAR_COUNTS})
    UNION ALL SELECT 'stars', 'reviews', * FROM ({STAR_COUNTS})"""

PROFILE_REPORT = f"""
    WITH raw AS {_RAW}, bins AS ({WORD_COUNT_BINS})
    {_measures_sql(_COLUMNS, {"non_null": "count({})", "nulls": "count(*) - count({})"})}
    UNION ALL {_measures_sql(_NUMERIC, {**_MOMENTS, **_QUARTILES})}
    UNION ALL SELECT 'stars', 'reviews', * FROM ({STAR_COUNTS}) WHERE stars IS NOT NULL
    UNION ALL SELECT 'word_count', measure, bin, value
              FROM (UNPIVOT bins ON lo, hi, reviews INTO NAME measure VALUE value)"""

DATASET_OVERVIEW = f"""
    WITH raw AS (SELECT *, {REVIEW_YEAR} AS year FROM {_RAW})
    SELECT count(*) AS total_reviews, avg(stars) AS mean_stars, stddev_samp(stars) AS stddev_stars,
           max(useful) AS max_useful, min(year) AS first_year, max(year) AS last_year,
           (SELECT year FROM raw WHERE year IS NOT NULL
            GROUP BY year ORDER BY count(*) DESC, year LIMIT 1) AS peak_year
    FROM raw"""

TEXT_LENGTHS = f"""
    SELECT review_id, stars, length(text)::INT AS char_count, {WORD_COUNT} AS word_count
    FROM {_RAW}"""

MOST_USEFUL_REVIEWS = f"""
    SELECT row_number() OVER (
               ORDER BY useful DESC NULLS LAST, review_id NULLS LAST, business_id NULLS LAST,
                        stars, text)::INT AS position,
           review_id, business_id, stars, useful, text
    FROM {USABLE_REVIEWS} QUALIFY position <= 20"""

YEARLY_STAR_DISTRIBUTION = f"""
    WITH dated AS (SELECT {REVIEW_YEAR} AS year, stars FROM {USABLE_REVIEWS})
    SELECT DISTINCT year, stars, count(*) OVER (PARTITION BY year, stars) AS review_count,
           review_count / count(*) OVER (PARTITION BY year) AS year_share,
           avg(stars) OVER (PARTITION BY year) AS year_avg_rating
    FROM dated"""

LENGTH_AND_VOTES_BY_STARS = f"""
    SELECT stars, count(*) AS review_count, avg(review_length) AS avg_review_length,
           median(review_length) AS median_review_length, avg(useful) AS avg_useful,
           avg(funny) AS avg_funny, avg(cool) AS avg_cool
    FROM {CLEANED_REVIEWS} GROUP BY stars"""

DISTRIBUTION_DRIFT = f"""
    WITH both_sources AS (FROM {CLEANED_REVIEWS} UNION ALL BY NAME FROM {CLEANED_ARRIVALS}),
    figures AS (
        SELECT field, value, arrival_id IS NOT NULL AS recent
        FROM (UNPIVOT both_sources ON stars, useful, funny, cool, review_length
              INTO NAME field VALUE value)),
    edges AS (
        SELECT DISTINCT field, value AS up_to
        FROM (SELECT *, row_number() OVER (PARTITION BY field ORDER BY value) AS place,
                     count(*) OVER (PARTITION BY field) AS n
              FROM figures WHERE NOT recent)
        WHERE list_contains([(tenth * n + 9) // 10 FOR tenth IN range(1, 10)], place)),
    counts AS (
        SELECT figures.field, up_to, count(*) FILTER (NOT recent) AS history_rows,
               count(*) FILTER (recent) AS recent_rows
        FROM figures ASOF LEFT JOIN edges ON figures.field = edges.field AND value <= up_to
        GROUP BY ALL),
    shares AS (
        SELECT *, (history_rows + 0.5) / sum(history_rows + 0.5) OVER own AS p,
               (recent_rows + 0.5) / sum(recent_rows + 0.5) OVER own AS q
        FROM counts WINDOW own AS (PARTITION BY field))
    SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY field) AS drift
    FROM shares"""
