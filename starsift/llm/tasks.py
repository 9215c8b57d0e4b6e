"""Helpers for running vectorized code on executors in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starsift.llm.arrays import row_slices, run_offsets, to_bytes
from starsift.runtime import ship_library

Model = TypeVar("Model")
Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Bytes of text per batch. Intermediate arrays take roughly 20x as much memory.
TEXT_BATCH_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to prune columns and avoid name collisions."""
    return docs.select(col("doc_id").cast("long"), sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield the DDL ``schema`` columns keyed by name."""
    ship_library(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _as_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[Model, pa.Array], Any],
    model: Model,
    return_type: str,
) -> Column:
    """Return a column that applies ``func(model, texts)`` to each row's full text.

    The model must be bounded in size. It is broadcast so that each worker deserializes it once.
    """
    ship_library(spark.sparkContext)
    broadcast_model = spark.sparkContext.broadcast(model)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = row_slices(to_bytes(texts)[1], TEXT_BATCH_BYTES)
        results = [
            _as_arrow(func(broadcast_model.value, texts[rows]), arrow_type)
            for rows in slices
        ]
        _release_memory()
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return text_udf(sanitized_text())


def text_batches(batches: Batches, limit: int = TEXT_BATCH_BYTES) -> Batches:
    """Split batches on row boundaries so that each has about ``limit`` bytes of ``text``."""
    for batch in batches:
        for rows in row_slices(to_bytes(batch["text"])[1], limit):
            yield batch[rows]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the non-null integer ``keys`` and call ``func(rows, offsets)`` on complete groups.

    Unlike ``applyInArrow``, this passes many small groups per call. Callers must limit group sizes.
    """

    def get_group_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*[rows[key].to_numpy() for key in keys])

    def process_partition(batches: Batches) -> Iterator[Columns]:
        last_group = None
        for batch in batches:
            rows = (
                batch if last_group is None else pa.concat_batches([last_group, batch])
            )
            offsets = get_group_offsets(rows)[:-1]
            last_group = rows[offsets[-1] :]
            if offsets[-1]:
                yield from func(rows[: offsets[-1]], offsets)
        if last_group is not None:
            yield from func(last_group, get_group_offsets(last_group))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _release_memory() -> None:
    """Release unused Arrow pool memory: workers outlive their tasks, and NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()


def _as_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
