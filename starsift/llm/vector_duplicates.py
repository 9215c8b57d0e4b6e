"""Find near-duplicate embeddings using an NN-descent graph with a cosine threshold and recall audit."""

import logging
import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.llm.arrays import iter_slices
from starsift.llm.components import connected_components
from starsift.llm.descent import COSINE_BATCH_SIZE, NNDescent
from starsift.llm.joins import TILE_KEY, broadcast_if_small, with_tiles
from starsift.llm.tasks import Batches, Columns, map_batches, map_groups
from starsift.llm.vectors import (
    VectorDataset,
    sample_vectors,
    to_matrix,
    l2_normalize_rows,
    filter_valid_vectors,
)
from starsift.runtime import cut_lineage

logger = logging.getLogger(__name__)

# Fraction of pairs exactly at the threshold that hyperplane seeding misses and NN-descent must find.
SEED_MISS_RATE = 0.02
TABLES_PER_PASS = 8

# NN-descent has converged when a pass adds at most this fraction of the edges in non-full lists.
CONVERGENCE_THRESHOLD = 0.005

BLOCK_ROWS = 1024

# Approximate number of values per page when comparing dense-group centroids with all nodes.
PAGE_VALUES = 1 << 20

# Allows for rounding error in angles, always in favour of comparing a pair.
ANGLE_TOLERANCE = 1e-6


class RecallAudit(NamedTuple):
    """The ``recall`` of sampled nodes, and how many have a true neighbour in another component."""

    recall: float
    separated: int

    def meets(self, min_recall: float) -> bool:
        return self.recall >= min_recall and not self.separated


def cluster_vector_duplicates(
    table: DataFrame,
    *,
    threshold: float = 0.95,
    neighbours: int = 10,
    max_neighbours: int = 80,
    leaf_rows: int = 256,
    min_recall: float = 0.99,
    audit_rows: int = 2048,
    max_passes: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the audited ``recall`` per row.

    A candidate pair becomes an edge only if its double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component; that row is kept.

    Identical vectors are deduplicated into one node. Neighbour lists start at ``neighbours`` entries
    and grow when full. For a node that fills even ``max_neighbours``, all incident edges are computed
    exactly: they count towards both endpoints and merge components, but are not stored in the lists.

    The audit compares up to ``audit_rows`` random nodes with full lists, and as many with non-full
    lists, against all other nodes. ``recall`` is the mean fraction of their true edges counted in
    ``n_links``, for the worse of the two strata. Iteration stops once the graph has converged,
    ``recall`` reaches ``min_recall`` and every audited node shares a component with all its true
    neighbours. Otherwise it stops after ``max_passes`` and logs a warning.

    Rows rejected by :func:`filter_valid_vectors` have no edges and are kept; a null id has a null
    component. Each input row produces one output row. Rows that share an id count as one, using
    their smallest vector. Other columns are ignored, and an empty table gives an empty result.
    """
    vectors = filter_valid_vectors(table)
    deduplicated = cut_lineage(
        vectors.rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    node_aggs = F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    nodes = cut_lineage(deduplicated.groupBy("embedding").agg(*node_aggs))
    descent = NNDescent(
        vectors.dimension, threshold, neighbours, max_neighbours, leaf_rows, seed
    )
    distinct_vectors = VectorDataset(nodes, vectors.dimension, nodes.count())
    components, edge_counts, recall = _run_nn_descent(
        descent, distinct_vectors, min_recall, audit_rows, max_passes
    )

    duplicate_nodes = nodes.filter(col("copies") > 1).select(
        "embedding", col("vec_id").alias("node")
    )
    id_to_node = cut_lineage(
        deduplicated.join(duplicate_nodes, "embedding").select("vec_id", "node")
    )
    component = coalesce("component", "node")
    return (
        table.select(col("vec_id").cast("long"))
        .join(broadcast_if_small(id_to_node), "vec_id", "left")
        .withColumn("node", coalesce("node", "vec_id"))
        .join(broadcast_if_small(edge_counts), "node", "left")
        .join(broadcast_if_small(components), "node", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            equal_null("vec_id", component).alias("kept"),
            lit(recall).alias("recall"),
        )
    )


def _run_nn_descent(
    descent: NNDescent,
    nodes: VectorDataset,
    min_recall: float,
    audit_rows: int,
    max_passes: int,
) -> tuple[DataFrame, DataFrame, float]:
    """Return components, edge counts and recall, adding hyperplanes if the graph converges too early."""
    graph = descent.empty_graph(nodes.rows)
    if nodes.count < 2:
        return *_resolve_components(descent, graph), 1.0
    sample = l2_normalize_rows(sample_vectors(nodes, audit_rows, descent.seed)[1])
    pending_tables = range(descent.tables_for(nodes.count, SEED_MISS_RATE))
    split_leaves = None
    num_edges = 0
    non_full_edge_sum = F.sum(when(descent.is_full(), 0).otherwise(col("links")))
    for iteration in range(max_passes):
        candidate_groups = (
            [descent.neighbourhoods(graph, iteration)] if iteration else []
        )
        if split_leaves is not None:
            candidate_groups.append(descent.reunions(graph, split_leaves))
            split_leaves = None
        if pending_tables:
            leaves, split_leaves = descent.leaves(
                graph, nodes.count, pending_tables[:TABLES_PER_PASS], sample
            )
            candidate_groups.append(leaves)
            pending_tables = pending_tables[TABLES_PER_PASS:]
        graph = descent.refine(graph, reduce(DataFrame.union, candidate_groups))
        prev_edges = num_edges
        num_edges, non_full_edges = graph.agg(F.sum("links"), non_full_edge_sum).first()
        logger.info(
            "Pass %d: %d links are listed, %d in lists with room",
            iteration,
            num_edges,
            non_full_edges,
        )
        if (
            iteration
            and not pending_tables
            and split_leaves is None
            and num_edges - prev_edges <= CONVERGENCE_THRESHOLD * non_full_edges
        ):
            components, edge_counts = _resolve_components(descent, graph)
            audit = _audit_recall(descent, graph, components, edge_counts, audit_rows)
            if audit.meets(min_recall):
                return components, edge_counts, audit.recall
            pending_tables = range(
                pending_tables.stop, pending_tables.stop + TABLES_PER_PASS
            )
    components, edge_counts = _resolve_components(descent, graph)
    audit = _audit_recall(descent, graph, components, edge_counts, audit_rows)
    logger.warning(
        "Stopped after %d passes: recall %.3f, and %d audited nodes are cut off from a partner",
        max_passes,
        *audit,
    )
    return components, edge_counts, audit.recall


def _audit_recall(
    descent: NNDescent,
    graph: DataFrame,
    components: DataFrame,
    edge_counts: DataFrame,
    audit_rows: int,
) -> RecallAudit:
    """Validate the ``components`` and ``edge_counts`` of sampled nodes against a brute-force search.

    Nodes with full and non-full lists are sampled and scored separately, so neither masks the other.
    """
    samples = []
    for is_full, count in graph.groupBy(descent.is_full()).count().collect():
        stratum_df = graph.filter(descent.is_full() == is_full).select(
            "vec_id", "embedding"
        )
        stratum = VectorDataset(stratum_df, descent.dimension, count)
        samples.append(sample_vectors(stratum, audit_rows, descent.seed))
    sample_ids, sample = map(np.concatenate, zip(*samples))
    sample = l2_normalize_rows(sample)

    def count_true_edges(batches: Batches) -> Iterator[Columns]:
        true_counts = np.zeros(len(sample_ids), np.int64)
        limits = np.iinfo(np.int64)
        min_component = np.full(len(sample_ids), limits.max)
        max_component = np.full(len(sample_ids), limits.min)
        for batch in batches:
            unit_vectors = l2_normalize_rows(
                to_matrix(batch["embedding"], descent.dimension)
            )
            node_ids, copies, component_ids = (
                batch[c].to_numpy() for c in ("node", "copies", "component")
            )
            for row_slice in iter_slices(
                batch.num_rows, COSINE_BATCH_SIZE // len(sample_ids)
            ):
                is_similar = sample @ unit_vectors[row_slice].T >= descent.threshold
                sample_idx, neighbour_idx = np.nonzero(
                    is_similar & (sample_ids[:, None] != node_ids[row_slice])
                )
                np.add.at(true_counts, sample_idx, copies[row_slice][neighbour_idx])
                np.minimum.at(
                    min_component, sample_idx, component_ids[row_slice][neighbour_idx]
                )
                np.maximum.at(
                    max_component, sample_idx, component_ids[row_slice][neighbour_idx]
                )
        matched = true_counts > 0
        yield {
            "node": sample_ids[matched],
            "links": true_counts[matched],
            "low": min_component[matched],
            "high": max_component[matched],
        }

    nodes = _nodes_with_components(descent, graph, components)
    ground_truth = (
        map_batches(
            nodes, count_true_edges, "node long, links long, low long, high long"
        )
        .groupBy("node")
        .agg(
            F.sum("links").alias("links"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    found_edges = coalesce("n_links", lit(0)) - (col("copies") - 1)
    is_separated = (col("low") != col("component")) | (col("high") != col("component"))
    stratum_metrics = (
        nodes.join(broadcast(cut_lineage(ground_truth)), "node")
        .join(edge_counts, "node", "left")
        .groupBy("full")
        .agg(
            avg(found_edges / col("links")).alias("recall"),
            count_if(is_separated).alias("apart"),
        )
        .collect()
    )
    recall = min((stratum.recall for stratum in stratum_metrics), default=1.0)
    return RecallAudit(recall, sum(stratum.apart for stratum in stratum_metrics))


def _nodes_with_components(
    descent: NNDescent, graph: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each ``node`` with its vector, its ``component`` and whether its list is ``full``."""
    nodes = graph.select(
        col("vec_id").alias("node"),
        "embedding",
        "copies",
        descent.is_full().alias("full"),
    )
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _resolve_components(
    descent: NNDescent, graph: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``component`` and the per-copy edge count ``n_links`` of each ``node`` with edges.

    Edges between two non-full nodes come from the neighbour lists; all others are computed exactly.
    """
    adjacency = graph.withColumnRenamed("vec_id", "node")
    components = connected_components(
        adjacency.select("node", explode("roots")).toDF("a", "b")
    )
    edges = (
        adjacency.filter(~descent.is_full())
        .select("node", inline("neighbours"))
        .filter("linked")
    )
    duplicate_nodes = cut_lineage(
        adjacency.filter(col("copies") > 1).select("node", "copies")
    )
    edge_counts = duplicate_nodes.select("node", (col("copies") - 1).alias("n_links"))
    full_nodes = adjacency.filter(descent.is_full()).select(col("node").alias("id"))
    if not full_nodes.isEmpty():
        dense_counts = cut_lineage(
            _count_dense_edges(
                descent, _nodes_with_components(descent, graph, components)
            )
        )
        components = connected_components(
            components.union(dense_counts.select("node", "component")).toDF("a", "b")
        )
        edge_counts = edge_counts.union(dense_counts.select("node", "n_links"))
        edges = edges.join(broadcast_if_small(full_nodes), "id", "left_anti")
    edges = edges.selectExpr("stack(2, node, id, id, node) AS (node, other)").distinct()
    weighted_edges = edges.join(
        broadcast_if_small(duplicate_nodes.toDF("other", "copies")), "other", "left"
    )
    edge_counts = edge_counts.union(
        weighted_edges.select("node", coalesce("copies", lit(1)))
    )
    return components, cut_lineage(
        edge_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )


def _count_dense_edges(descent: NNDescent, nodes: DataFrame) -> DataFrame:
    """Count edges incident to a full node, as ``n_links`` per ``node`` and ``component`` it reaches.

    The full nodes of a component form a group. By the triangle inequality, members within half the
    threshold angle of its centroid form a clique. The remaining members, and the candidates from
    :func:`_find_external_candidates`, are compared with every member in tiles that emit only counts.
    """
    centroids, members = _compute_centroids_and_angles(
        descent, nodes.filter(col("full")).drop("full")
    )
    in_core = col("angle") <= math.acos(descent.threshold) / 2 - ANGLE_TOLERANCE
    group_stats = cut_lineage(
        members.groupBy("component").agg(
            count_if(in_core).alias("core_rows"),
            count_if(~in_core).alias("fringe_rows"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
            F.max("angle").alias("radius"),
        )
    )
    group_stats = broadcast_if_small(group_stats)
    candidates = _find_external_candidates(
        descent, nodes, cut_lineage(centroids.join(group_stats, "component"))
    )
    members = members.join(group_stats, "component")
    candidates = candidates.join(group_stats, "component")

    def count_tile_edges(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        unit_vectors = l2_normalize_rows(
            to_matrix(batch["embedding"], descent.dimension)
        )
        blocks, copies, low_block, high_block = (
            batch[name].to_numpy() for name in ("block", "copies", *TILE_KEY)
        )
        edge_counts = np.zeros(batch.num_rows, np.int64)
        for tile in np.split(np.arange(batch.num_rows), offsets[1:-1]):
            left = tile[blocks[tile] == low_block[tile]]
            right = tile[blocks[tile] == high_block[tile]]
            is_edge = (
                unit_vectors[left] @ unit_vectors[right].T >= descent.threshold
            ) & (left[:, None] != right)
            edge_counts[left], edge_counts[right] = (
                is_edge @ copies[right],
                copies[left] @ is_edge,
            )
        yield {
            "node": batch["node"],
            "component": batch["component"],
            "n_links": edge_counts,
        }

    columns = "node", "embedding", "copies", "component", "block", *TILE_KEY
    tiles = with_tiles(members, "node", in_core, BLOCK_ROWS).select(*columns)
    tiles = tiles.union(_build_candidate_tiles(members, candidates).select(*columns))
    schema = "node long, component long, n_links long"
    tile_counts = map_groups(tiles, ["component", *TILE_KEY], count_tile_edges, schema)
    other_core_copies = col("core_copies") - col("copies")
    return (
        tile_counts.union(
            members.filter(in_core).select("node", "component", other_core_copies)
        )
        .filter(col("n_links") > 0)
        .groupBy("node", "component")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _compute_centroids_and_angles(
    descent: NNDescent, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each component's centroid (``centre``) and the ``members`` with their ``angle`` to it."""

    def sum_unit_vectors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            components, component_idx = np.unique(
                batch["component"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(components), descent.dimension))
            np.add.at(
                sums,
                component_idx,
                l2_normalize_rows(to_matrix(batch["embedding"], descent.dimension)),
            )
            yield {"component": components, "sums": list(sums)}

    def compute_angles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors = l2_normalize_rows(
                to_matrix(batch["embedding"], descent.dimension)
            )
            cosines = (
                unit_vectors
                * l2_normalize_rows(to_matrix(batch["centre"], descent.dimension))
            ).sum(axis=1)
            yield dict(
                zip(batch.column_names, batch.columns),
                angle=np.arccos(cosines.clip(-1, 1)),
            )

    sums = (
        map_batches(members, sum_unit_vectors, "component long, sums array<double>")
        .select("component", posexplode("sums"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vector_sum = array_sort(collect_list(struct("pos", "total")))["total"]
    # The bounds hold for any direction, so use an arbitrary one when the vectors sum to zero.
    fallback_direction = array_repeat(lit(1.0), descent.dimension)
    centroid = when(exists(vector_sum, lambda x: x != 0), vector_sum).otherwise(
        fallback_direction
    )
    centroids = cut_lineage(sums.groupBy("component").agg(centroid.alias("centre")))
    schema = f"{_node_schema(members)}, angle double"
    return centroids, cut_lineage(
        map_batches(members.join(centroids, "component"), compute_angles, schema)
    )


def _find_external_candidates(
    descent: NNDescent, nodes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return nodes outside a group that may match a member, labelled with the group's ``component``.

    Candidates lie within the group's radius plus the threshold angle of its centroid. Full nodes
    only match groups with a smaller component id, so an edge between two groups is counted once.
    """
    margin = math.acos(descent.threshold) + ANGLE_TOLERANCE

    def match_centroids(page: pa.Table, batches: Batches) -> Iterator[Columns]:
        group_ids = page["component"].to_numpy()
        max_angles = page["radius"].to_numpy() + margin
        centroids = l2_normalize_rows(
            to_matrix(page["centre"].combine_chunks(), descent.dimension)
        )
        min_cosines = np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)
        for batch in batches:
            for row_slice in iter_slices(
                batch.num_rows, COSINE_BATCH_SIZE // len(group_ids)
            ):
                chunk = batch[row_slice]
                cosines = (
                    l2_normalize_rows(to_matrix(chunk["embedding"], descent.dimension))
                    @ centroids.T
                )
                is_full, component_ids = (
                    np.asarray(chunk[name])[:, None] for name in ("full", "component")
                )
                node_idx, group_idx = np.nonzero(
                    (cosines >= min_cosines) & (~is_full | (component_ids > group_ids))
                )
                for pair_slice in iter_slices(len(node_idx), BLOCK_ROWS):
                    candidates = dict(
                        zip(
                            chunk.column_names, chunk.take(node_idx[pair_slice]).columns
                        )
                    )
                    yield candidates | {"component": group_ids[group_idx[pair_slice]]}

    num_pages = math.ceil(groups.count() * descent.dimension / PAGE_VALUES)
    page_results = []
    for page_idx in range(num_pages):
        page = groups.filter(
            pmod(xxhash64("component"), lit(num_pages)) == page_idx
        ).toArrow()
        if page.num_rows:
            page_results.append(
                cut_lineage(
                    map_batches(
                        nodes, partial(match_centroids, page), _node_schema(nodes)
                    )
                )
            )
    return reduce(DataFrame.union, page_results)


def _build_candidate_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build tiles that cover each candidate-member pair once. Candidate blocks have negative ids."""
    candidate_counts = cut_lineage(
        candidates.groupBy("component").agg(F.count("*").alias("guest_rows"))
    )
    member_blocks = ceil((col("core_rows") + col("fringe_rows")) / BLOCK_ROWS)
    candidate_blocks = ceil(col("guest_rows") / BLOCK_ROWS)
    is_candidate = isnull("angle")
    node_hash = xxhash64("node")
    block = when(is_candidate, -1 - pmod(node_hash, candidate_blocks)).otherwise(
        pmod(node_hash, member_blocks)
    )
    paired_blocks = when(is_candidate, sequence(lit(0), member_blocks - 1))
    return (
        members.unionByName(candidates, allowMissingColumns=True)
        .join(broadcast_if_small(candidate_counts), "component")
        .withColumn("block", block)
        .withColumn(
            "partner",
            explode(paired_blocks.otherwise(sequence(-candidate_blocks, lit(-1)))),
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _node_schema(nodes: DataFrame) -> str:
    embedding_type = nodes.schema["embedding"].dataType.simpleString()
    return f"node long, embedding {embedding_type}, copies long, component long"
