"""Inverted file (IVF) index of rotated vectors, stored in column blocks so scans can terminate early."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64

from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.literals import complex_literal
from starsift.llm.arrays import chunk_rows, run_offsets, iter_slices, to_binary
from starsift.llm.tasks import Batches, Columns, map_batches
from starsift.llm.vectors import (
    MAX_SAMPLE_VALUES,
    VectorDataset,
    sample_vectors,
    squared_distances,
    to_matrix,
    filter_valid_vectors,
)
from starsift.runtime import cut_lineage

SAMPLE_ROWS_PER_LIST = 32
COLUMN_BLOCKS = 4
MAX_BLOCK_DIMENSIONS = 32
RANKING_BATCH_SIZE = 256

# Each inverted list is split into shards (the join unit), and each shard into segments (the scan unit).
SEGMENT_VALUES = 1 << 17
SEGMENT_SCHEMA = (
    "list int, shard long, ids binary, blocks array<binary>, originals binary"
)


@dataclass(frozen=True)
class Quantiser:
    """Coarse quantiser holding the list centroids and a random rotation about the data's ``origin``."""

    origin: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(vectors - self.origin, self.centroids)

    def nearest_list(self, vectors: np.ndarray) -> np.ndarray:
        slices = iter_slices(len(vectors), RANKING_BATCH_SIZE)
        return np.concatenate(
            [self.distances(vectors[row_slice]).argmin(axis=1) for row_slice in slices]
        )

    def list_ranks(self, vectors: np.ndarray) -> np.ndarray:
        """Return the zero-based distance rank of every list for each vector."""
        sorted_list_ids = (
            self.distances(vectors[row_slice]).argsort(axis=1, kind="stable")
            for row_slice in iter_slices(len(vectors), RANKING_BATCH_SIZE)
        )
        return np.concatenate(
            [list_ids.argsort(axis=1).astype(np.uint16) for list_ids in sorted_list_ids]
        )

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = (vectors - self.origin) @ self.rotation
        block_width = min(
            math.ceil(len(self.origin) / COLUMN_BLOCKS), MAX_BLOCK_DIMENSIONS
        )
        return [
            rotated[:, column_slice]
            for column_slice in iter_slices(len(self.origin), block_width)
        ]


@dataclass(frozen=True)
class VectorIndex:
    """IVF index that stores each valid vector in the ``segments`` of its nearest list."""

    vectors: VectorDataset
    quantiser: Broadcast
    list_sizes: np.ndarray
    shard_rows: int
    segments: DataFrame


def build_index(
    df: DataFrame,
    *,
    max_lists: int = 4096,
    shard_values: int = 1 << 22,
    seed: int = DEFAULT_SEED,
) -> VectorIndex:
    """Build an IVF index with about ``sqrt(rows)`` lists, capped at ``max_lists``.

    Every row that passes :func:`filter_valid_vectors` is indexed. Sampling is only used to fit the
    centroids, with ``SAMPLE_ROWS_PER_LIST`` rows per list. Lists are never truncated; they are
    split into shards of about ``shard_values`` values.
    """
    vectors = filter_valid_vectors(df)
    dimension = vectors.dimension
    shard_rows = math.ceil(shard_values / vectors.dimension)
    num_lists = min(
        math.isqrt(vectors.count),
        max_lists,
        MAX_SAMPLE_VALUES // (4 * dimension),
        0xFFFF,
    )
    _, sample = sample_vectors(vectors, SAMPLE_ROWS_PER_LIST * num_lists, seed)
    quantiser = df.sparkSession.sparkContext.broadcast(
        _fit_quantiser(sample, num_lists, seed)
    )

    def assign_lists(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            list_ids = quantiser.value.nearest_list(
                to_matrix(batch["embedding"], dimension)
            )
            yield {
                "list": list_ids,
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
            }

    def pack_segments(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shard_offsets = run_offsets(
                batch["list"].to_numpy(), batch["shard"].to_numpy()
            )
            segment_offsets, _ = chunk_rows(
                shard_offsets, max(SEGMENT_VALUES // max(dimension, 32), 1)
            )
            originals = to_matrix(batch["embedding"], dimension)
            blocks = [
                to_binary(
                    block.astype(np.float32), segment_offsets * block.shape[1]
                ).to_pylist()
                for block in quantiser.value.column_blocks(originals)
            ]
            yield {
                "list": batch["list"].take(segment_offsets[:-1]),
                "shard": batch["shard"].take(segment_offsets[:-1]),
                "ids": to_binary(batch["vec_id"].to_numpy(), segment_offsets),
                "blocks": list(zip(*blocks)),
                "originals": to_binary(originals, segment_offsets * dimension),
            }

    schema = "list int, vec_id long, embedding array<double>"
    assigned = cut_lineage(map_batches(vectors.rows, assign_lists, schema))
    list_sizes = np.zeros(len(quantiser.value.centroids), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        list_sizes[list_id] = size
    shard = pmod(
        xxhash64(monotonically_increasing_id()), shard_count(list_sizes, shard_rows)
    )
    partitioned = assigned.withColumn("shard", shard).repartition("list", "shard")
    segments = map_batches(
        partitioned.sortWithinPartitions("list", "shard"), pack_segments, SEGMENT_SCHEMA
    )
    return VectorIndex(
        vectors, quantiser, list_sizes, shard_rows, cut_lineage(segments)
    )


def shard_count(list_sizes: np.ndarray, shard_rows: int) -> Column:
    """Return the number of shards in the row's ``list``."""
    return complex_literal((list_sizes // shard_rows + 1).tolist(), "array<long>")[
        col("list")
    ]


def _fit_quantiser(
    sample: np.ndarray, num_lists: int, seed: int, iterations: int = 8
) -> Quantiser:
    """Run Lloyd's k-means, seeded with distinct sample rows, and generate a uniformly random rotation."""
    rng = np.random.default_rng(seed)
    dimension = sample.shape[1]
    sample = sample if len(sample) else np.zeros((1, dimension))
    origin = np.median(sample, axis=0)
    rotation = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
    centroids = rng.permutation(np.unique(sample, axis=0))[: max(num_lists, 1)] - origin
    quantiser = Quantiser(origin, rotation, centroids)
    for _ in range(iterations):
        list_ids = quantiser.nearest_list(sample)
        sums = np.zeros_like(centroids)
        counts = np.bincount(list_ids, minlength=len(centroids))
        np.add.at(sums, list_ids, sample - origin)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return quantiser
