"""Helpers for unioning batches and selecting the top N rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (nulls last), or arbitrary rows if omitted."""
    return (df.orderBy(*asc_nulls_last(*order_by)) if order_by else df).limit(n)


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``, assigned after the limit."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_rows_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n``
    rows per task.
    """
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
