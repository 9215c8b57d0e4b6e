"""DuckDB reference SQL for the raw file queries."""

from starsift.plans.shared_sql import (
    LINE_RECORDS,
    PARSED_LINES,
    cleaned,
    draw,
    lagged_monthly_stats_sql,
    usable,
)

LANDED_FILE_SIZES = """
    SELECT file_name, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS byte_count
    FROM review_lines GROUP BY ALL"""

PARSED_REVIEWS = f"SELECT * FROM {PARSED_LINES}"

CLEANED_FILES = f"SELECT * EXCLUDE (file_name) FROM {cleaned(PARSED_LINES)}"

FIELD_TYPES = f"""
    WITH objects AS (SELECT record FROM {LINE_RECORDS} WHERE record IS NOT NULL),
    kinds AS (
        SELECT entry.key AS field,
               CASE WHEN entry.type IN ('BIGINT', 'UBIGINT')
                         AND try_cast(entry.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
                    WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                    WHEN entry.type = 'BOOLEAN' THEN 'boolean'
                    WHEN entry.type = 'ARRAY' THEN 'array'
                    WHEN entry.type = 'OBJECT' THEN 'struct'
                    WHEN entry.type = 'VARCHAR' THEN 'string' END AS kind
        FROM objects, json_each(record) AS entry)
    SELECT field,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS data_type,
           count(kind) AS non_null_count, (SELECT count(*) FROM objects) AS record_count
    FROM kinds GROUP BY field"""

LINE_AUDIT = f"""
    WITH classed AS (
        SELECT file_name,
               CASE WHEN blank THEN 'blank'
                    WHEN record IS NULL THEN 'malformed'
                    WHEN (record ->> '$.text') IS NULL THEN 'text'
                    WHEN json_type(record, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         AND try_cast(record ->> '$.stars' AS DOUBLE)
                             BETWEEN -2147483648 AND 2147483647 THEN 'kept'
                    ELSE 'stars' END AS class
        FROM {LINE_RECORDS})
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (class = 'blank') AS blank_lines,
           count(*) FILTER (class = 'malformed') AS malformed_lines,
           count(*) FILTER (class = 'text') AS missing_text,
           count(*) FILTER (class = 'stars') AS missing_stars,
           count(*) FILTER (class = 'kept') AS kept_lines
    FROM classed GROUP BY file_name"""

OUTPUT_ROW_COUNTS = f"""
    WITH kept AS (SELECT * FROM {usable(PARSED_LINES)}),
    held_out_months AS (
        SELECT * FROM {lagged_monthly_stats_sql("kept")}
        WHERE {draw("split", "business_id", "year", "month")} >= 0.8)
    SELECT 'cleaned' AS output_name, count(*) AS row_count FROM kept
    UNION ALL SELECT 'rating_predictions', count(*) FROM kept
              WHERE {draw("split", "review_id")} >= 0.8
    UNION ALL SELECT 'user_segments', count(*) FROM (SELECT DISTINCT user_id FROM kept)
    UNION ALL SELECT 'forecasting_predictions', count(*) FROM held_out_months
    UNION ALL SELECT 'forecasting_predictions_tuned', count(*) FROM held_out_months"""
