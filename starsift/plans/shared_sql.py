"""Shared DuckDB SQL fragments. Input tables are referenced as views of the same name."""

REVIEW_DAY = r"""try_cast(regexp_extract(date, '^\d{4}-\d{2}-\d{2}') AS DATE)"""
REVIEW_YEAR = f"year({REVIEW_DAY})::INT"
REVIEW_MONTH = f"month({REVIEW_DAY})::INT"

WORD_COUNT = r"len(regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+'))::INT"


def draw(salt: str, *keys: str) -> str:
    """Build SQL that hashes ``keys`` to [0, 1) for deterministic sampling and splitting."""
    key_sql = ", ".join(f"coalesce({key}::VARCHAR, '')" for key in keys)
    return f"('0x' || md5(concat_ws(':', '42', '{salt}', {key_sql}))[:8])::BIGINT / 4294967296"


def usable(source: str) -> str:
    """Build a subquery that keeps rows with text and valid stars and normalises stars and votes."""
    return f"""(
        SELECT * REPLACE (
            try_cast(trunc(stars) AS INT) AS stars,
            try_cast(coalesce(useful, 0) AS INT) AS useful,
            try_cast(coalesce(funny, 0) AS INT) AS funny,
            try_cast(coalesce(cool, 0) AS INT) AS cool)
        FROM {source}
        WHERE text IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN -2147483648 AND 2147483647)"""


def percentile_99(expr: str, source: str) -> str:
    """Build a scalar subquery for p99: the value at rank ``ceil(0.99 N)`` of N non-null values."""
    return f"""(
        SELECT {expr} FROM {source} WHERE {expr} IS NOT NULL
        QUALIFY row_number() OVER (ORDER BY {expr}) = (99 * count(*) OVER () + 99) // 100)"""


def cleaned(source: str, history: str | None = None) -> str:
    """Build a subquery that adds ``review_length`` to the valid rows of ``source``.

    Length is capped at the 99th percentile of ``history``, which defaults to ``source``.
    """
    cap = percentile_99("length(text)", usable(history or source))
    return f"(SELECT *, least(length(text), {cap})::DOUBLE AS review_length FROM {usable(source)})"


def user_profiles_sql(source: str) -> str:
    """Build a subquery that aggregates the cleaned reviews in ``source`` into user profiles."""
    return f"""(
        SELECT user_id, count(*) AS review_count, avg(stars) AS avg_rating_given,
               avg(review_length) AS avg_review_length
        FROM {source} GROUP BY ALL)"""


def monthly_stats_sql(source: str) -> str:
    """Build a subquery for the mean rating and review count per business and month.

    ``source`` must contain only valid reviews.
    """
    return f"""(
        SELECT business_id, {REVIEW_YEAR} AS year, {REVIEW_MONTH} AS month,
               sum(stars)::DOUBLE / count(*) AS avg_rating, count(*) AS review_count
        FROM {source} GROUP BY ALL)"""


def lagged_monthly_stats_sql(source: str) -> str:
    """Extend :func:`monthly_stats_sql` with lag features from the previous observed month.

    Each business's first month is dropped.
    """
    return f"""(
        SELECT *, lag(avg_rating) OVER series AS lag_avg1, lag(review_count) OVER series AS lag_cnt1
        FROM {monthly_stats_sql(source)}
        WINDOW series AS (PARTITION BY business_id ORDER BY year NULLS FIRST, month)
        QUALIFY row_number() OVER series > 1)"""


def _json_number(field: str, json_types: str, data_type: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{field}') IN ({json_types})
               THEN try_cast(record ->> '$.{field}' AS {data_type}) END AS {field}"""


USABLE_REVIEWS = usable("reviews")
CLEANED_REVIEWS = cleaned("reviews")
CLEANED_ARRIVALS = cleaned("review_arrivals", history="reviews")

LINE_RECORDS = r"""(
    SELECT file_name, regexp_full_match(line, '[ \t]*') AS blank,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM review_lines)"""

PARSED_LINES = f"""(
    SELECT file_name, record ->> '$.review_id' AS review_id, record ->> '$.user_id' AS user_id,
           record ->> '$.business_id' AS business_id,
           {_json_number("stars", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")},
           {_json_number("useful", "'BIGINT', 'UBIGINT'", "BIGINT")},
           {_json_number("funny", "'BIGINT', 'UBIGINT'", "BIGINT")},
           {_json_number("cool", "'BIGINT', 'UBIGINT'", "BIGINT")},
           record ->> '$.text' AS text, record ->> '$.date' AS date
    FROM {LINE_RECORDS} WHERE NOT blank)"""

MERGED_REVIEWS = f"""(
    WITH latest AS (
        SELECT * EXCLUDE (arrived_at) FROM {CLEANED_ARRIVALS} WHERE review_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)
    SELECT * FROM {CLEANED_REVIEWS} ANTI JOIN latest USING (review_id)
    UNION ALL BY NAME SELECT * FROM latest)"""
