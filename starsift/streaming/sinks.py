"""Exactly-once streaming sinks.

Each query stores its checkpoint inside its output table's directory, so the two stay in sync.
Restarting a query on the same path resumes from that checkpoint.
"""

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.sources.files import FileSystem
from starsift.sources.keyed_table import COMPACTION_RATIO, KeyedTable

# Late data is always accepted, so state never expires; RocksDB keeps it on disk, off the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STATE_PARTITION_BYTES = 1 << 30

# Prevents concurrently starting queries from seeing each other's temporary session config.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, state and compaction options for a streaming query.

    ``interval`` is the trigger interval, such as ``"1 minute"``; if unset, the query processes
    all available data and stops. ``state_partitions`` applies only if the session does not
    set its shuffle partitions. ``compact_share`` is the ratio of pending changes to table size
    at which a keyed table is compacted.
    """

    interval: str | None = None
    state_partitions: int | None = None
    compact_share: float = COMPACTION_RATIO


def estimate_state_partitions(spark: SparkSession, *inputs: str) -> int:
    """Estimate the state partition count from the size of ``inputs``, with at least one per core.

    The count is fixed when a stream first starts, even if executors are added later.
    """
    input_bytes = sum(FileSystem(spark, path).size(path) for path in inputs)
    return max(
        math.ceil(input_bytes / STATE_PARTITION_BYTES),
        spark.sparkContext.defaultParallelism,
    )


def append_to_table(
    stream: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Append the rows of ``stream`` to a Parquet table through Spark's transactional file sink."""
    return _build_writer(stream, path, options).format("parquet").start(path)


def upsert_into_table(
    agg_df: DataFrame, table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Sync ``table`` with a streaming aggregation by upserting each micro-batch's updated groups.

    The table version is derived from the batch ID, so retrying a micro-batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, version=batch_id + 1)
        if table.compact(options.compact_share):
            table.discard_superseded()

    defaults = dict(STATE_DEFAULTS)
    if options.state_partitions:
        defaults["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    writer = (
        _build_writer(agg_df, table.path, options)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with _START_LOCK, _session_defaults(agg_df.sparkSession, defaults):
        return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _build_writer(
    stream: DataFrame, path: str, options: StreamOptions
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    if options.interval:
        return writer.trigger(processingTime=options.interval)
    return writer.trigger(availableNow=True)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys. Queries copy the config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
