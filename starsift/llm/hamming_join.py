"""Multi-index Hamming join on b-bit MinHash signatures for linking similar shingle sets.

Only the connected components are needed, and a cluster of near-duplicates has far more pairs than
it takes to connect it. The join therefore avoids materialising all pairs:

1. Bucket the sets by their multi-index keys, and drop those that appear only in singleton buckets.
2. Partition the remaining sets into blocks by shared bucket, and link them within each block. This
   connects most of each cluster at a cost linear in its size.
3. In buckets that still span several components, compare signatures across components to find the
   block pairs with a match within the Hamming radius. Linking those completes the join. The buckets
   of a large component are merged first, so that its sets are not compared once per key.

Candidate pairs are verified on the full shingle sets, and each task emits only a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from starsift.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    to_binary,
    to_bytes,
    to_lists,
)
from starsift.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_roots,
    with_component,
)
from starsift.llm.joins import TILE_KEY, broadcast_if_small, with_tiles
from starsift.llm.signatures import (
    SYMBOL_DTYPE,
    MultiIndex,
    intersection_sizes,
    minhash,
    shingle_sets,
)
from starsift.llm.tasks import Batches, Columns, map_batches, map_groups, text_batches
from starsift.runtime import cut_lineage

Counts = TypeVar("Counts", Column, np.ndarray)

KEYS_PER_TASK = 1_000_000
ALL_BATCHES = -1

# Fixed per-row overhead, in shingles, added to a row's shingle count when sizing blocks.
ROW_WEIGHT = 256

# A component counts as large in a bucket if its rows there exceed this fraction of a block.
LARGE_CLASS_SHARE = 0.25

KEY_SCHEMA = "key long, delegate long, set_id long"
SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)


@dataclass(frozen=True)
class HammingJoin:
    """Configuration and stages of the Hamming join."""

    index: MultiIndex
    similarity: Fraction
    shingle_words: int
    block_rows: int

    def sketch(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's shingle count, 128-bit shingle set digest and MinHash signature."""
        for batch in text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], self.shingle_words)
            signatures = minhash(shingles, offsets, self.index.symbols)
            sets = (shingles[start:end] for start, end in zip(offsets, offsets[1:]))
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
                "signature": to_binary(
                    signatures, self.index.symbols * np.arange(len(offsets))
                ),
            }

    def links(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges that span each component, between the representative docs of ``sets``."""
        members = self._bucket_members(sets)
        candidates = self._deal_into_blocks(sets, members)
        candidate_keys = broadcast_if_small(
            candidates.select("doc_id", "text_hash", "set_id")
        )
        set_texts = texts.join(candidate_keys, ["doc_id", "text_hash"]).select(
            "set_id", "text"
        )
        signatures = sets.select("set_id", "signature")
        contents = cut_lineage(
            set_texts.dropDuplicates(["set_id"])
            .join(candidates, "set_id")
            .join(signatures, "set_id")
        )
        overlapping_tiles = explode(array_distinct(array("home", "next_home"))).alias(
            "tile"
        )
        initial_components = connected_components(
            self._confirm(
                contents.select(
                    "*", overlapping_tiles, col("doc_id").alias("component")
                )
            )
        )
        labelled = cut_lineage(
            with_component(candidates, initial_components).select(
                "set_id", "home", "component"
            )
        )
        members = members.select("key", "set_id").join(
            broadcast_if_small(labelled), "set_id"
        )
        tiles = self._open_tiles(
            self._unresolved(members, contents).join(signatures, "set_id")
        )
        return initial_components.toDF("a", "b").union(
            self._confirm(tiles.join(contents, "set_id"))
        )

    def _bucket_members(self, sets: DataFrame) -> DataFrame:
        """Return ``key``, ``set_id`` and the minimum set id (``leader``) for multi-set buckets.

        The keys are shuffled once. Each batch emits one representative (``delegate``) per bucket,
        and its other sets with that key are grouped separately by the representative's id, so a
        hot bucket never lands in a single task.
        """
        num_partitions = sets.count() * self.index.symbols // KEYS_PER_TASK + 1
        signatures = sets.select("set_id", "signature").repartition(
            num_partitions, "set_id"
        )
        keys = map_batches(signatures, self._delegate_keys, KEY_SCHEMA)
        collisions = cut_lineage(
            map_groups(
                keys,
                ["key", "delegate"],
                _filter_multi_set_groups,
                f"{KEY_SCHEMA}, leader long",
            )
        )
        is_cross_batch = col("delegate") == ALL_BATCHES
        cross_batch = collisions.filter(is_cross_batch).selectExpr(
            "key", "set_id AS delegate", "leader"
        )
        within_batch = collisions.filter(~is_cross_batch).drop("leader")
        return cut_lineage(
            within_batch.join(cross_batch, ["key", "delegate"], "full").select(
                "key",
                *[
                    coalesce(name, "delegate").alias(name)
                    for name in ("set_id", "leader")
                ],
            )
        )

    def _delegate_keys(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            keys = self.index.keys(self._signatures(batch))
            keys, ids = keys.ravel(), np.repeat(batch["set_id"], keys.shape[1])
            order = np.argsort(keys)
            offsets = run_offsets(keys[order])
            delegates = np.empty_like(ids)
            delegates[order] = np.minimum.reduceat(ids[order], offsets[:-1])[
                offsets_to_row_indices(offsets)
            ]
            is_delegate = ids == delegates
            collisions = order[(np.diff(offsets) > 1)[offsets_to_row_indices(offsets)]]
            yield {
                "key": keys[collisions],
                "delegate": delegates[collisions],
                "set_id": ids[collisions],
            }
            sentinels = np.full(is_delegate.sum(), ALL_BATCHES)
            yield {
                "key": keys[is_delegate],
                "delegate": sentinels,
                "set_id": ids[is_delegate],
            }

    def _deal_into_blocks(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Partition sets by their minimum ``leader`` into ``home`` blocks of bounded weight.

        Each set is also assigned to ``next_home``, so that a large group's blocks overlap and
        can be connected.
        """
        leaders = members.groupBy("set_id").agg(F.min("leader").alias("leader"))
        sets_with_leader = cut_lineage(
            leaders.join(sets.drop("digest", "signature"), "set_id")
        )
        weight = F.sum(col("n_shingles") + ROW_WEIGHT) / (ROW_WEIGHT * self.block_rows)
        large_groups = cut_lineage(
            sets_with_leader.groupBy("leader")
            .agg(ceil(weight).alias("blocks"))
            .filter(col("blocks") > 1)
        )
        n_blocks = coalesce("blocks", lit(1))
        block = pmod(xxhash64("set_id"), n_blocks)
        return cut_lineage(
            sets_with_leader.join(
                broadcast_if_small(large_groups), "leader", "left"
            ).select(
                "set_id",
                "doc_id",
                "text_hash",
                xxhash64("leader", block).alias("home"),
                xxhash64("leader", least(block + 1, n_blocks - 1)).alias("next_home"),
            )
        )

    def _unresolved(self, members: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the ``members`` of buckets that span several components, with the bucket sizes.

        A passage shared by many documents creates a hot bucket of otherwise dissimilar sets.
        Comparing them would take quadratic time, so sets that provably cannot match are pruned
        first. Large buckets with the same largest component are then merged.
        """
        bucket_sizes = _find_multi_class_buckets(members)
        unresolved = members.join(broadcast_if_small(bucket_sizes), "key")
        is_hot = col("fringe_rows") > self.block_rows
        is_large = is_hot | (col("core_rows") > LARGE_CLASS_SHARE * self.block_rows)
        if bucket_sizes.filter(is_large).isEmpty():
            return unresolved
        unresolved = cut_lineage(unresolved)
        large_buckets = unresolved.filter(is_large & ~is_hot)
        if not bucket_sizes.filter(is_hot).isEmpty():
            hot_sets = (
                unresolved.filter(is_hot).select("set_id", "component").distinct()
            )
            candidate_ids = self._sharing_enough(
                hot_sets.join(contents.select("set_id", "text"), "set_id")
            )
            candidates = unresolved.filter(is_hot).join(
                broadcast_if_small(candidate_ids), "set_id"
            )
            large_buckets = large_buckets.unionByName(candidates)
        merged = _merge_overlapping_buckets(
            large_buckets.select(*members.columns, col("core").alias("pool"))
        )
        return unresolved.filter(~is_large).unionByName(merged)

    def _sharing_enough(self, hot_sets: DataFrame) -> DataFrame:
        """Return ids of sets whose overlap with all other components combined allows a match."""

        def explode_shingles(batches: Batches) -> Iterator[Columns]:
            for batch in text_batches(batches):
                shingles, offsets = shingle_sets(batch["text"], self.shingle_words)
                rows = offsets_to_row_indices(offsets)
                id_columns = {
                    name: batch[name].take(rows) for name in ("set_id", "component")
                }
                yield {
                    **id_columns,
                    "size": np.diff(offsets)[rows],
                    "shingle": shingles.view(np.int64),
                }

        postings = map_batches(
            hot_sets,
            explode_shingles,
            "set_id long, component long, size long, shingle long",
        )
        is_shared = F.min("component") < F.max("component")
        shared_shingles = cut_lineage(
            postings.groupBy("shingle").agg(is_shared.alias("common")).filter("common")
        )
        overlaps = (
            postings.join(broadcast_if_small(shared_shingles), "shingle")
            .groupBy("set_id", "size")
            .count()
        )
        candidates = overlaps.filter(self._reaches(col("count"), col("size")))
        return cut_lineage(candidates.select("set_id"))

    def _open_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each set to the ``home`` block pairs (``tile``) in which it has a candidate match.

        A candidate match is a set from another component within the Hamming radius. A bucket's
        largest component is not compared with itself.
        """
        tiled = with_tiles(
            members, "set_id", col("component") == col("core"), self.block_rows
        )
        id_names = ["set_id", "home", "component"]

        def find_neighbour_blocks(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> Iterator[Columns]:
            blocks, codes = np.unique(batch["home"].to_numpy(), return_inverse=True)
            row_block_pairs = [
                np.unique(
                    np.append(a * len(blocks) + codes[b], b * len(blocks) + codes[a])
                )
                for a, b in self._close_pairs(batch, offsets)
            ]
            row_indices, neighbour_codes = np.divmod(
                np.concatenate(row_block_pairs), len(blocks)
            )
            row_offsets = run_offsets(row_indices)
            id_columns = {
                name: batch[name].take(row_indices[row_offsets[:-1]])
                for name in id_names
            }
            yield {
                **id_columns,
                "others": to_lists(blocks[neighbour_codes], row_offsets),
            }

        schema = "set_id long, home long, component long, others array<long>"
        neighbour_blocks = array_distinct(flatten(collect_list("others"))).alias(
            "others"
        )
        tile = xxhash64(least("home", "other"), greatest("home", "other")).alias("tile")
        return (
            map_groups(
                tiled.drop("core", "block"),
                ["key", *TILE_KEY],
                find_neighbour_blocks,
                schema,
            )
            .groupBy(*id_names)
            .agg(neighbour_blocks)
            .withColumn("other", explode("others"))
            .select("set_id", "component", tile)
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify the pairs within the Hamming radius and return a spanning forest per ``tile``."""

        def verify_pairs(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> Iterator[Columns]:
            roots = np.arange(batch.num_rows)
            for pairs in self._close_pairs(batch, offsets):
                if pairs.size:
                    nodes, inverse = np.unique(pairs, return_inverse=True)
                    a, b = inverse.reshape(2, -1)
                    is_match = self._are_similar(batch["text"].take(nodes), a, b)
                    roots[nodes] = nodes[
                        find_local_roots(a[is_match], b[is_match], len(nodes))
                    ]
            yield {"a": batch["component"], "b": batch["component"].take(roots)}

        tiles = candidates.select("tile", "component", "signature", "text")
        return map_groups(tiles, ["tile"], verify_pairs, EDGE_SCHEMA)

    def _are_similar(self, texts: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        overlaps = intersection_sizes(shingles, offsets, a, b)
        sizes = np.diff(offsets)
        return self._reaches(overlaps, sizes[a] + sizes[b] - overlaps)

    def _reaches(self, overlap: Counts, total: Counts) -> Counts:
        """Check ``overlap / total >= similarity`` using integer arithmetic."""
        return (
            overlap * self.similarity.denominator >= total * self.similarity.numerator
        )

    def _close_pairs(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per group, the row indices of cross-component pairs within the Hamming radius."""
        signatures = self._signatures(batch)
        components = batch["component"].to_numpy()
        for start, end in zip(offsets, offsets[1:]):
            yield start + self.index.close_pairs(
                signatures[start:end], components[start:end]
            )

    def _signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            to_bytes(batch["signature"])[0]
            .view(SYMBOL_DTYPE)
            .reshape(-1, self.index.symbols)
        )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Return ``members`` with bucket sizes, merging a ``pool``'s buckets if that saves comparisons.

    Near-duplicates share most of their keys, so their buckets overlap heavily. Sets that shared
    any bucket of a pool still share a bucket after the merge.
    """
    pooled = cut_lineage(members.withColumn("key", col("pool")).distinct())
    bucket_sizes = _find_multi_class_buckets(members, "pool")
    pool_sizes = _find_multi_class_buckets(pooled, "pool")
    n_pairs = col("fringe_rows") * (col("fringe_rows") / 2 + col("core_rows"))
    costs = pool_sizes.join(
        bucket_sizes.groupBy("pool").agg(F.sum(n_pairs).alias("pairs_apart")), "pool"
    )
    pool_sizes = cut_lineage(
        costs.filter(n_pairs < col("pairs_apart")).drop("pairs_apart")
    )
    bucket_sizes = cut_lineage(bucket_sizes.join(pool_sizes, "pool", "anti"))
    merged = pooled.drop("pool").join(broadcast_if_small(pool_sizes), "key")
    unmerged = members.drop("pool").join(broadcast_if_small(bucket_sizes), "key")
    return merged.unionByName(unmerged).drop("pool")


def _find_multi_class_buckets(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Find multi-component buckets, and count rows in and outside their largest one (``core``)."""
    return cut_lineage(
        members.groupBy("key", *extra_keys, "component")
        .count()
        .groupBy("key", *extra_keys)
        .agg(
            max_by("component", "count").alias("core"),
            F.max("count").alias("core_rows"),
            (F.sum("count") - F.max("count")).alias("fringe_rows"),
        )
        .filter(col("fringe_rows") > 0)
    )


def _filter_multi_set_groups(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Drop singleton groups, and add each remaining group's minimum ``set_id`` as ``leader``."""
    groups = offsets_to_row_indices(offsets)
    leaders = np.minimum.reduceat(batch["set_id"].to_numpy(), offsets[:-1])
    is_multi_set = (np.diff(offsets) > 1)[groups]
    filtered = batch.filter(is_multi_set)
    yield {
        **dict(zip(filtered.column_names, filtered.columns)),
        "leader": leaders[groups[is_multi_set]],
    }
