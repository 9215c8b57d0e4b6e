"""Approximate nearest-neighbour graph for cosine similarity, using NN-descent (Dong et al., 2011).

The graph has one row per vector. Each iteration compares a sample of every node's neighbours and
reverse neighbours pairwise, and each of them keeps its best candidates. Random hyperplane LSH
provides the initial candidates. Both steps assign vectors to small groups and compare within each
group. Group size is bounded, so neither high-degree nodes nor dense regions can skew a task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from starsift.llm.arrays import lengths_to_offsets, iter_slices, to_lists
from starsift.llm.components import find_local_roots
from starsift.llm.joins import TILE_KEY, broadcast_if_small, with_tiles
from starsift.llm.tasks import Batches, Columns, map_batches, map_groups
from starsift.llm.vectors import to_matrix, l2_normalize_rows
from starsift.runtime import cut_lineage

# ``linked`` is computed in double precision; ``cosine`` is only used for ranking.
NEIGHBOURS_TYPE = "array<struct<linked: boolean, cosine: float, id: long>>"

NO_COSINE_FLOOR = -2.0
COSINE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class NNDescent:
    """Parameters and steps of the NN-descent algorithm.

    A graph has the columns ``vec_id``, ``embedding``, ``copies``, ``neighbours`` (most similar
    first), ``links`` (the number of neighbours that meet the threshold), ``floor`` (the similarity
    a new candidate must beat) and ``roots`` (nodes known to be in the same component, which
    preserve connectivity when a neighbour list is truncated).
    """

    dimension: int
    threshold: float
    neighbours: int
    max_neighbours: int
    leaf_rows: int
    seed: int

    def leaf_bits(self, num_vectors: int) -> int:
        return max(math.ceil(math.log2(max(num_vectors, 1) / self.leaf_rows)), 1)

    def tables_for(self, num_vectors: int, miss_rate: float) -> int:
        """Return the LSH table count needed to miss at most ``miss_rate`` of pairs at threshold."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.leaf_bits(
            num_vectors
        )
        return math.ceil(
            math.log(miss_rate) / math.log1p(-min(collision_prob, 1 - miss_rate))
        )

    def is_full(self) -> Column:
        """Return whether a node has reached ``max_neighbours`` links. A full node stays full."""
        return col("links") >= self.max_neighbours

    def empty_graph(self, nodes_df: DataFrame) -> DataFrame:
        return nodes_df.withColumns(
            {
                "neighbours": array().cast(NEIGHBOURS_TYPE),
                "links": lit(0),
                "floor": lit(NO_COSINE_FLOOR),
                "roots": array().cast("array<long>"),
            }
        )

    def leaves(
        self, graph_df: DataFrame, num_vectors: int, tables: range, sample: np.ndarray
    ) -> tuple[DataFrame, DataFrame | None]:
        """Bucket vectors into leaves by random hyperplanes that split ``sample`` at the median.

        Oversized leaves are salted into several groups, which fills neighbour lists cheaply in
        dense regions. Returns the group assignments and the rows of the salted leaves (None if
        there are none), for use with :meth:`reunions`.
        """
        bits = self.leaf_bits(num_vectors)
        rng = np.random.default_rng([self.seed, tables.start])
        planes = rng.normal(size=(self.dimension, len(tables) * bits))
        medians = np.median(sample @ planes, axis=0)

        def assign_leaves(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                hash_bits = (
                    l2_normalize_rows(to_matrix(batch["embedding"], self.dimension))
                    @ planes
                    > medians
                )
                codes = hash_bits.reshape(-1, len(tables), bits) @ (
                    1 << np.arange(bits)
                )
                leaf_ids = codes + (np.array(tables) << bits)
                yield {
                    "leaf": leaf_ids.ravel(),
                    "vec_id": np.repeat(batch["vec_id"], len(tables)),
                }

        leaves_df = map_batches(
            graph_df.select("vec_id", "embedding"),
            assign_leaves,
            "leaf long, vec_id long",
        )
        num_parts = ceil(count("*") / (2 * self.leaf_rows)).alias("parts")
        oversized_df = cut_lineage(
            leaves_df.groupBy("leaf").agg(num_parts).filter(col("parts") > 1)
        )
        salt = pmod(xxhash64("leaf", "vec_id"), coalesce("parts", lit(1)))
        leaves_df = leaves_df.join(broadcast_if_small(oversized_df), "leaf", "left")
        salted_df = (
            None
            if oversized_df.isEmpty()
            else leaves_df.filter(col("parts") > 1).drop("parts")
        )
        return (
            leaves_df.select(xxhash64("leaf", salt).alias("group"), "vec_id"),
            salted_df,
        )

    def reunions(self, graph_df: DataFrame, salted_df: DataFrame) -> DataFrame:
        """Build groups covering all pairs in each salted leaf, excluding nodes with full lists."""
        members_df = cut_lineage(
            salted_df.join(graph_df.filter(~self.is_full()).select("vec_id"), "vec_id")
        )
        sizes_df = cut_lineage(
            members_df.groupBy("leaf").agg(count("*").alias("fringe_rows"))
        )
        members_df = members_df.join(broadcast_if_small(sizes_df), "leaf").withColumn(
            "core_rows", lit(0)
        )
        tiles_df = with_tiles(members_df, "vec_id", lit(False), self.leaf_rows)
        return tiles_df.select(xxhash64("leaf", *TILE_KEY).alias("group"), "vec_id")

    def neighbourhoods(self, graph_df: DataFrame, iteration: int) -> DataFrame:
        """Group each node's neighbours and reverse neighbours, resampled on every iteration."""

        def sample_hash(neighbour_id: Column) -> Column:
            return xxhash64(lit(self.seed + iteration), "vec_id", neighbour_id).alias(
                "draw"
            )

        hashed = transform(
            "neighbours.id", lambda x: struct(sample_hash(x), x.alias("id"))
        )
        edges_df = graph_df.select(
            "vec_id", inline(F.slice(sort_array(hashed), 1, self.neighbours))
        )
        incoming_rank = row_number().over(
            Window.partitionBy("id").orderBy("draw", "vec_id")
        )
        return (
            edges_df.withColumn("arrival", incoming_rank)
            .filter(col("arrival") <= self.neighbours)
            .selectExpr("stack(2, vec_id, id, id, vec_id) AS (group, vec_id)")
        )

    def refine(self, graph_df: DataFrame, groups_df: DataFrame) -> DataFrame:
        """Compare vectors within each group, merge the candidates into the graph and checkpoint it.

        When a neighbour list fills up with links, its capacity doubles, up to ``max_neighbours``.
        """
        members_df = groups_df.join(
            graph_df.select("vec_id", "embedding", "floor"), "vec_id"
        )
        schema = f"vec_id long, neighbours {NEIGHBOURS_TYPE}, roots array<long>"
        candidates_df = map_groups(members_df, ["group"], self._local_join, schema)

        # Duplicates are adjacent after sorting; ``array_distinct`` would compare all pairs.
        def is_first_occurrence(neighbour: Column, index: Column) -> Column:
            return ~neighbour["id"].eqNullSafe(get("met", index - 1)["id"])

        num_links = F.size(
            F.filter("neighbours", lambda neighbour: neighbour["linked"])
        )
        doublings = greatest(ceil(log2((col("links") + 1) / self.neighbours)), lit(0))
        capacity = least(
            self.neighbours * F.pow(2, doublings), lit(self.max_neighbours)
        )
        last_neighbour = try_element_at("neighbours", capacity.cast("int"))
        return cut_lineage(
            graph_df.unionByName(candidates_df, allowMissingColumns=True)
            .repartition("vec_id")
            .groupBy("vec_id")
            .agg(
                first("embedding", ignorenulls=True).alias("embedding"),
                F.max("copies").alias("copies"),
                sort_array(flatten(collect_list("neighbours")), asc=False).alias("met"),
                array_distinct(flatten(collect_list("roots"))).alias("roots"),
            )
            .withColumn("neighbours", F.filter("met", is_first_occurrence))
            .drop("met")
            .withColumn("links", least(num_links, lit(self.max_neighbours)))
            .withColumn(
                "floor", coalesce(last_neighbour["cosine"], lit(NO_COSINE_FLOOR))
            )
            .withColumn("neighbours", F.slice("neighbours", 1, capacity.cast("int")))
        )

    def _local_join(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        """Compare all pairs in each group, batching equal-sized groups into one matrix product."""
        unit_vectors = l2_normalize_rows(to_matrix(batch["embedding"], self.dimension))
        ids = batch["vec_id"].to_numpy()
        floors = batch["floor"].to_numpy()
        sizes = np.diff(offsets)
        for size in np.unique(sizes[sizes > 1]):
            starts = offsets[:-1][sizes == size]
            for chunk in iter_slices(len(starts), COSINE_BATCH_SIZE // size**2):
                rows = starts[chunk, None] + np.arange(size)
                rows = np.take_along_axis(rows, ids[rows].argsort(axis=1), axis=1)
                cosines = unit_vectors[rows] @ unit_vectors[rows].transpose(0, 2, 1)
                cosines[ids[rows][:, :, None] == ids[rows][:, None]] = -np.inf
                yield self._finds(
                    cosines.reshape(-1, size), ids[rows.ravel()], floors[rows.ravel()]
                )

    def _finds(
        self, cosines: np.ndarray, ids: np.ndarray, floors: np.ndarray
    ) -> Columns:
        """Select each node's links and top candidates from its row of cosine similarities."""
        size = cosines.shape[1]
        group_starts = np.arange(len(ids)) // size * size
        kth_indices = [max(size - k, 1) for k in (self.max_neighbours, self.neighbours)]
        capacity_cutoffs, top_k_cutoffs = np.partition(cosines, kth_indices, axis=1)[
            :, kth_indices
        ].T
        cutoffs = np.maximum(
            np.minimum(np.maximum(floors, top_k_cutoffs), self.threshold),
            capacity_cutoffs,
        )

        rows, columns = np.nonzero(cosines >= self.threshold)
        roots = find_local_roots(rows, group_starts[rows] + columns, len(ids))
        has_root = roots != np.arange(len(ids))
        rows, columns = np.nonzero(cosines >= cutoffs[:, None])
        scores = cosines[rows, columns]
        neighbours = pa.StructArray.from_arrays(
            [
                scores >= self.threshold,
                scores.astype(np.float32),
                ids[group_starts[rows] + columns],
            ],
            ["linked", "cosine", "id"],
        )
        matched_rows, counts = np.unique(rows, return_counts=True)
        return {
            "vec_id": ids[matched_rows],
            "neighbours": to_lists(neighbours, lengths_to_offsets(counts)),
            "roots": to_lists(
                ids[roots[has_root]], lengths_to_offsets(has_root[matched_rows])
            ),
        }
