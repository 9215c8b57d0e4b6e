"""Read and write the Parquet tables shared between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from starsift.sources.files import FileSystem

# Metadata log directory where the streaming file sink records committed files.
STREAM_LOG = "_spark_metadata"


def rebalance(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition rows evenly into ``num_partitions``, or let Spark choose the count by data size.

    Without ``num_partitions``, rows are hash-partitioned on their string and numeric columns,
    and Spark splits partitions skewed by duplicates. Round-robin partitioning would make every
    task sort its entire input first, which spills to disk.
    """
    if num_partitions:
        return rows.repartition(num_partitions)
    hash_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, StringType | NumericType)
    ]
    return rows.hint(
        "rebalance", *[f"`{name.replace('`', '``')}`" for name in hash_cols]
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    (
        rows.write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def has_table(spark: SparkSession, path: str) -> bool:
    """Return whether a committed table exists at ``path``; interrupted writes do not count."""
    fs = FileSystem(spark, path)
    return fs.is_complete(path) or fs.exists(f"{path}/{STREAM_LOG}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, raising ``FileNotFoundError`` if it is missing or incomplete."""
    if not has_table(spark, path):
        raise FileNotFoundError(
            f"No complete table at {path}; run the job that writes it"
        )
    return spark.read.parquet(path)
