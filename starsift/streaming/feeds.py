"""Streaming review sources: a live input directory, or a stored table replayed as a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession

from starsift.runtime import scratch_folder
from starsift.schema import ARRIVAL_SCHEMA
from starsift.sources.files import FileSystem
from starsift.sources.landing import read_lines, stream_lines

FILES_PER_BATCH = 1000

# Target number of micro-batches per replay, increased if a batch would exceed the size limit.
REPLAY_BATCHES = 3
REPLAY_BATCH_BYTES = 1 << 38


def stream_arrivals(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream review arrivals as Parquet files are added to ``folder``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_arrivals(
    spark: SparkSession, path: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the arrivals at ``path`` in about ``batches`` micro-batches (more for large inputs).

    Micro-batches consist of whole files. A table with enough files is streamed in place;
    otherwise it is first copied into smaller files.
    """
    arrivals_df = spark.read.schema(ARRIVAL_SCHEMA).parquet(path)
    batches = _batch_count(spark, path, batches)
    if len(arrivals_df.inputFiles()) < max(batches, 2):
        path = scratch_folder(spark, "replay")
        num_files = batches * max(arrivals_df.rdd.getNumPartitions(), 1)
        arrivals_df.write.option(
            "maxRecordsPerFile", math.ceil(arrivals_df.count() / num_files)
        ).parquet(path)
        arrivals_df = spark.read.schema(ARRIVAL_SCHEMA).parquet(path)
    return stream_arrivals(spark, path, _files_per_batch(arrivals_df, batches))


def replay_lines(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the lines in ``folder`` in about ``batches`` micro-batches (more for large inputs)."""
    batches = _batch_count(spark, folder, batches)
    return stream_lines(
        spark, folder, _files_per_batch(read_lines(spark, folder), batches)
    )


def _batch_count(spark: SparkSession, path: str, at_least: int) -> int:
    return max(
        at_least, math.ceil(FileSystem(spark, path).size(path) / REPLAY_BATCH_BYTES)
    )


def _files_per_batch(table: DataFrame, batches: int) -> int:
    return max(math.ceil(len(table.inputFiles()) / batches), 1)
