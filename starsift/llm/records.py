"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A records directory contains ``shard-<number>.records`` files and the Parquet table ``index``.
Records use TFRecord framing. All numbers are little-endian::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload
    payload:  int64 doc_id | uint8 doc_id non-null flag | uint8 bytes per token id | token ids

Tasks open the shards through ``pyarrow.fs``, so the directory must be shared by all executors.
"""

import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from starsift.llm.arrays import lengths_to_offsets, row_slices, run_offsets, to_binary
from starsift.llm.checksums import masked_crc32c
from starsift.llm.joins import broadcast_if_small
from starsift.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    text_batches,
)
from starsift.llm.tokens import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, TokenEncoder
from starsift.runtime import cut_lineage
from starsift.sources.files import FileSystem
from starsift.sources.tables import read_table, write_table

LENGTH_STRUCT = struct.Struct("<Q")
CHECKSUM_STRUCT = struct.Struct("<I")
PAYLOAD_HEADER = struct.Struct("<q?B")
FRAME_OVERHEAD_BYTES = LENGTH_STRUCT.size + 2 * CHECKSUM_STRUCT.size

READ_BYTES = 8 << 20

INDEX_SCHEMA = (
    "shard int, offset long, size long, doc_id long, n_tokens long, shard_start long"
)
RECORD_SCHEMA = "doc_id long, start long, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def frame_records(payloads: Sequence[bytes]) -> bytes:
    """Frame each payload with its length and checksums, and concatenate the frames."""
    lengths = [LENGTH_STRUCT.pack(len(payload)) for payload in payloads]
    checksums = [
        map(CHECKSUM_STRUCT.pack, masked_crc32c(buffers).tolist())
        for buffers in (lengths, payloads)
    ]
    return b"".join(
        chain.from_iterable(zip(lengths, checksums[0], payloads, checksums[1]))
    )


def unframe_records(frames: Sequence[bytes | memoryview]) -> list[bytes | memoryview]:
    """Validate each frame's length and both checksums, and return the payloads."""
    for frame in frames:
        if (
            len(frame) < FRAME_OVERHEAD_BYTES
            or LENGTH_STRUCT.unpack_from(frame)[0] != len(frame) - FRAME_OVERHEAD_BYTES
        ):
            raise CorruptRecordError("A record is not as long as its frame says")
    lengths = [frame[: LENGTH_STRUCT.size] for frame in frames]
    payloads = [
        frame[LENGTH_STRUCT.size + CHECKSUM_STRUCT.size : -CHECKSUM_STRUCT.size]
        for frame in frames
    ]
    for buffers, checksum_offset in (
        (lengths, LENGTH_STRUCT.size),
        (payloads, -CHECKSUM_STRUCT.size),
    ):
        stored_checksums = [
            CHECKSUM_STRUCT.unpack_from(frame, checksum_offset)[0] for frame in frames
        ]
        if masked_crc32c(buffers).tolist() != stored_checksums:
            raise CorruptRecordError("A record does not match its checksum")
    return payloads


def write_records(
    docs: DataFrame, encoder: TokenEncoder, records_dir: str, shards: int | None = None
) -> None:
    """Tokenise each document and write it as one record, sorted by ``doc_id`` across the shards.

    Defaults to one shard per input split, and at least one per core. Each shard is written to a
    temporary file and renamed on completion, so task retries are idempotent. The index is committed
    last and marks the output as complete. Raises ``FileExistsError`` if ``records_dir`` exists.

    A null or empty text yields a record containing only the end token. Null ids sort first, ties
    are broken by a hash of the text, and duplicate rows yield duplicate records. Other columns are
    dropped. Empty input produces an empty index and no shards.
    """
    spark = docs.sparkSession
    driver_fs = FileSystem(spark, records_dir)
    if driver_fs.exists(records_dir):
        raise FileExistsError(records_dir)
    driver_fs.make_folder(records_dir)
    uri = driver_fs.qualified(records_dir)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    token_dtype = np.dtype("<u2") if encoder.max_id() < 1 << 16 else TOKEN_ID_DTYPE

    def write_shard(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        filesystem, root = _resolve_filesystem(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
        bytes_written = tokens_written = 0
        with filesystem.open_output_stream(temp_path) as file:
            for batch in text_batches(
                chain([first_batch], batches), ENCODE_BATCH_BYTES
            ):
                token_ids, token_offsets = broadcast_encoder.value.encode(batch["text"])
                payloads = _encode_payloads(
                    batch["doc_id"], token_ids.astype(token_dtype), token_offsets
                )
                file.write(frame_records(payloads))
                byte_offsets = lengths_to_offsets(
                    [len(payload) + FRAME_OVERHEAD_BYTES for payload in payloads]
                )
                yield {
                    "shard": np.full(len(payloads), shard_id),
                    "offset": bytes_written + byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(token_offsets),
                    "shard_start": tokens_written + token_offsets[:-1],
                }
                bytes_written, tokens_written = (
                    bytes_written + byte_offsets[-1],
                    tokens_written + token_offsets[-1],
                )
        filesystem.move(temp_path, shard_path(root, shard_id))

    texts_df = select_id_and_text(docs)
    shards = shards or max(
        texts_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    sorted_df = (
        texts_df.withColumn("tie", xxhash64("text"))
        .repartitionByRange(shards, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    write_table(
        map_batches(sorted_df, write_shard, INDEX_SCHEMA), f"{records_dir}/index"
    )


def read_index(spark: SparkSession, records_dir: str) -> DataFrame:
    """Return each record's ``shard``, byte ``offset`` and ``size``, ``doc_id`` and ``n_tokens``.

    Also adds ``start``, the record's global token offset. Fails if the directory is incomplete.
    """
    index_df = read_table(spark, f"{records_dir}/index")
    shard_totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("shard")) - col("total")
    shard_offsets_df = cut_lineage(
        shard_totals_df.select("shard", preceding_tokens.alias("before"))
    )
    return (
        index_df.join(broadcast_if_small(shard_offsets_df), "shard")
        .withColumn("start", col("before") + col("shard_start"))
        .drop("before", "shard_start")
    )


def read_records(
    spark: SparkSession, records_dir: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as ``doc_id``, ``start`` and ``ids``, in file order or shuffled by a seed."""
    index_df = read_index(spark, records_dir)
    sort_keys = [col("shard"), col("offset")]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), "start"))
    n_partitions = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    sorted_df = index_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return fetch_records(sorted_df, records_dir)


def fetch_records(index_df: DataFrame, records_dir: str) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, in order, reading only their bytes.

    ``doc_id`` and ``ids`` (little-endian uint32) are read from the shards. A corrupt record fails
    the task with :class:`CorruptRecordError`.
    """
    uri = FileSystem(index_df.sparkSession, records_dir).qualified(records_dir)

    def fetch_batches(batches: Batches) -> Iterator[Columns]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            for chunk in row_slices(
                lengths_to_offsets(batch["size"].to_numpy()), READ_BYTES
            ):
                doc_ids, token_ids = _decode_payloads(
                    unframe_records(_read_frames(filesystem, root, batch[chunk]))
                )
                yield {
                    "doc_id": doc_ids,
                    "start": batch["start"][chunk],
                    "ids": token_ids,
                }

    return map_batches(
        index_df.select("shard", "offset", "size", "start"),
        fetch_batches,
        RECORD_SCHEMA,
    )


def shard_path(records_dir: str, shard_id: int) -> str:
    return f"{records_dir}/shard-{shard_id:07d}.records"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_payloads(
    doc_ids: pa.Array, token_ids: np.ndarray, token_offsets: np.ndarray
) -> list[bytes]:
    return [
        PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, token_ids.itemsize) + body
        for doc_id, body in zip(
            doc_ids.to_pylist(), to_binary(token_ids, token_offsets).to_pylist()
        )
    ]


def _decode_payloads(
    payloads: Sequence[memoryview],
) -> tuple[list[int | None], pa.Array]:
    doc_ids, token_ids = [], []
    for payload in payloads:
        doc_id, has_doc_id, bytes_per_token = PAYLOAD_HEADER.unpack_from(payload)
        doc_ids.append(doc_id if has_doc_id else None)
        token_ids.append(
            np.frombuffer(payload, f"<u{bytes_per_token}", offset=PAYLOAD_HEADER.size)
        )
    return doc_ids, to_binary(
        np.concatenate(token_ids, dtype=TOKEN_ID_DTYPE),
        lengths_to_offsets(list(map(len, token_ids))),
    )


def _read_frames(
    filesystem: fs.FileSystem, root: str, entries: pa.RecordBatch
) -> list[memoryview]:
    """Read the frame of each index entry, opening each shard once and coalescing adjacent reads."""
    shards, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "size")
    )
    end_offsets = offsets + sizes
    frames = [memoryview(b"")] * len(shards)
    file_order = np.lexsort([offsets, shards])
    for shard_rows in np.split(file_order, run_offsets(shards[file_order])[1:-1]):
        gap_idx = (
            np.flatnonzero(offsets[shard_rows[1:]] > end_offsets[shard_rows[:-1]]) + 1
        )
        with filesystem.open_input_file(
            shard_path(root, shards[shard_rows[0]])
        ) as file:
            for contiguous_rows in np.split(shard_rows, gap_idx):
                start_offset = offsets[contiguous_rows[0]]
                data = memoryview(
                    file.read_at(
                        end_offsets[contiguous_rows[-1]] - start_offset, start_offset
                    )
                )
                for row in contiguous_rows:
                    frames[row] = data[
                        offsets[row] - start_offset : end_offsets[row] - start_offset
                    ]
    return frames
