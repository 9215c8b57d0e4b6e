"""Exploration and profiling reports for raw reviews.

Each report consists of JSON metadata and a few small tables ready for charting. All tables in a
report are computed from a single scan.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, to_json, when

from starsift.functions.dates import extract_year
from starsift.functions.text import word_count
from starsift.jobs.outputs import EXPLORATION, PROFILE, OutputRoot
from starsift.operators import profiling
from starsift.operators.rows import preview
from starsift.runtime import run_concurrently, create_small_dataframe
from starsift.schema import NUMERIC_COLUMNS
from starsift.sources.json_lines import read_review_files
from starsift.sources.tables import write_table

PREVIEW_ROWS = 5
WORD_COUNT_COL = "_word_count"


def explore_reviews(raw: DataFrame, root: OutputRoot) -> dict[str, DataFrame]:
    """Record schema and previews; return ``summary`` and the sorted ``years`` and ``stars``."""
    lengths = profiling.text_lengths(raw).select("stars", "char_count")
    root.record(
        EXPLORATION,
        {
            **_get_schema_and_preview(raw),
            "length_preview": _collect_preview_rows(lengths),
        },
    )
    fields = {name: name for name in NUMERIC_COLUMNS}
    counts = profiling.ValueCounts(raw, {**fields, "year": extract_year("date")})
    return {
        "summary": counts.summary(NUMERIC_COLUMNS),
        "years": counts.distribution("year", "int"),
        "stars": counts.distribution("stars"),
    }


def profile_reviews(raw: DataFrame, root: OutputRoot) -> dict[str, DataFrame]:
    """Record row count, schema and preview; return ``columns``, ``summary``, ``stars``, ``words``."""
    numeric_cols = profiling.numeric_columns(raw)
    fields = {
        name: name if name in numeric_cols else when(isnotnull(name), 1)
        for name in raw.columns
    }
    counts = profiling.ValueCounts(raw, {**fields, WORD_COUNT_COL: word_count("text")})
    root.record(
        PROFILE,
        {
            "row_count": counts.figures[WORD_COUNT_COL]["row_count"],
            **_get_schema_and_preview(raw),
        },
    )
    column_stats = create_small_dataframe(
        root.spark,
        [
            {**counts.figures[name], "data_type": data_type}
            for name, data_type in raw.dtypes
        ],
        "field string, data_type string, row_count bigint, non_null bigint",
    )
    return {
        "columns": column_stats.withColumn("nulls", col("row_count") - col("non_null")),
        "summary": counts.summary(numeric_cols, profiling.QUARTILES),
        "stars": counts.distribution("stars").filter(isnotnull("stars")),
        "words": counts.histogram(WORD_COUNT_COL),
    }


def store_exploration(raw: DataFrame, root: OutputRoot) -> dict[str, DataFrame]:
    """Run :func:`explore_reviews` and write the resulting tables."""
    return _write_tables(explore_reviews(raw, root), root, EXPLORATION)


def explore_files(
    input_paths: str | Sequence[str], root: OutputRoot
) -> dict[str, DataFrame]:
    """Run :func:`explore_reviews` on JSON Lines files and write the resulting tables."""
    return store_exploration(
        read_review_files(root.spark, input_paths).drop("file_name"), root
    )


def profile_files(
    input_paths: str | Sequence[str], root: OutputRoot
) -> dict[str, DataFrame]:
    """Run :func:`profile_reviews` on JSON Lines files and write the resulting tables."""
    raw = read_review_files(root.spark, input_paths).drop("file_name")
    return _write_tables(profile_reviews(raw, root), root, PROFILE)


def _write_tables(
    tables: dict[str, DataFrame], root: OutputRoot, report_name: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently and read them back, each sorted by its first column."""
    report_dir = root.table_path(report_name)
    write_tasks = [
        partial(write_table, df, f"{report_dir}/{name}") for name, df in tables.items()
    ]
    written_dfs = run_concurrently(root.spark, write_tasks)
    return {name: df.orderBy(df.columns[0]) for name, df in zip(tables, written_dfs)}


def _get_schema_and_preview(raw: DataFrame) -> dict:
    return {"schema": dict(raw.dtypes), "preview": _collect_preview_rows(raw)}


def _collect_preview_rows(df: DataFrame) -> list[dict]:
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return [
        json.loads(text)
        for (text,) in preview(df.select(row_json), PREVIEW_ROWS).collect()
    ]
