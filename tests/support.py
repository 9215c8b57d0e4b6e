"""Shared test data builders and assertion helpers."""

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schema import ARRIVAL_SCHEMA, LINE_SCHEMA, REVIEW_SCHEMA, STOP_WORD_SCHEMA

Rows = Iterable[Mapping | tuple]
Result = DataFrame | pa.Table | Iterable[Sequence]

# Names of the fixtures that provide a directory of input tables.
DATASETS = ["medium_dir", "awkward_dir", "single_row_dir", "empty_dir"]

TABLE_SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_arrivals": ARRIVAL_SCHEMA,
    "review_lines": LINE_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}


def make_review(review_id: str | None = "r", **values: object) -> dict:
    """Build a valid raw review, overriding the defaults with ``values``."""
    defaults = {
        "review_id": review_id,
        "user_id": "u",
        "business_id": "b",
        "stars": 5.0,
        "useful": 0,
        "funny": 0,
        "cool": 0,
        "text": "Good soup",
        "date": "2020-01-15 12:00:00",
    }
    return {**defaults, **values}


def make_arrival(
    arrival_id: int, arrival_time: str, review_id: str | None = "r", **values: object
) -> dict:
    metadata = {
        "arrival_id": arrival_id,
        "arrived_at": datetime.fromisoformat(arrival_time),
    }
    return {**make_review(review_id, **values), **metadata}


def create_df(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_reviews_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, REVIEW_SCHEMA)


def create_arrivals_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, ARRIVAL_SCHEMA)


def write_parquet(path: Path, rows: Rows, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(data_dir: Path, **tables: Rows) -> str:
    """Write the input tables to ``data_dir``. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB ``sql`` over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def draw(salt: str, *keys: object) -> float:
    """Compute the hash-based value in [0, 1) used for sampling and splits, without Spark."""
    hash_input = ":".join(
        ["42", salt, *["" if key is None else str(key) for key in keys]]
    )
    return int(hashlib.md5(hash_input.encode()).hexdigest()[:8], 16) / 2**32


def to_tuples(rows: Result) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
