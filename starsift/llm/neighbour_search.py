"""Nearest neighbour search on an IVF index with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the leading dimensions of a difference vector are an unbiased sample of
all its dimensions. Each inverted list stores its rotated vectors in column blocks. A scan reads
one block at a time, then applies a hypothesis test to prune candidates whose partial distance is
too large. Exact distances are computed on the original vectors for the remaining candidates only.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    lit,
    row_number,
    sequence,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.literals import complex_literal
from starsift.llm.arrays import (
    chunk_rows,
    offsets_to_row_indices,
    run_offsets,
    iter_slices,
    to_binary,
)
from starsift.llm.joins import broadcast_if_small
from starsift.llm.tasks import Batches, Columns, map_batches
from starsift.llm.vector_index import (
    SEGMENT_VALUES,
    Quantiser,
    VectorIndex,
    shard_count,
)
from starsift.llm.vectors import (
    VectorDataset,
    sample_vectors,
    squared_distances,
    to_matrix,
    filter_valid_vectors,
)
from starsift.runtime import cut_lineage

QUERY_BLOCK_ROWS = 256
QUERIES_PER_TASK = 8192

# Bound on the float32 rounding error of a rotated vector, relative to its norm.
ROUNDING_TOLERANCE = 1e-6

PROBE_SCHEMA = "list int, query_ids binary, queries binary, radii binary"
MATCH_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    min_recall: float = 0.95,
    confidence: float = 2.1,
    audit_queries: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has columns ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` and ``recall``.
    The score is the exact Euclidean distance, and ties are broken by the smaller id.

    A sample of ``audit_queries`` queries is also searched by brute force. This ground truth sets
    the number of lists to probe and is used to measure the ``recall`` reported on every row. If
    recall is below ``min_recall``, the search is widened and retried. A higher ``confidence``
    prunes less aggressively; 2.1 prunes incorrectly about once in a thousand tests.

    Rows rejected by :func:`filter_valid_vectors` are excluded, and extra columns are ignored. A
    query never matches its own id, and matches all other rows if there are at most ``k``. Indexed
    rows with duplicate ids are separate candidates; queries are deduplicated by id, keeping the
    smallest vector. The result is empty if there are no queries or no candidates.
    """
    valid_queries = filter_valid_vectors(queries, index.vectors.dimension)
    deduplicated_df = cut_lineage(
        valid_queries.rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    valid_queries = VectorDataset(
        deduplicated_df, valid_queries.dimension, deduplicated_df.count()
    )
    ground_truth = _brute_force_search(
        index, *sample_vectors(valid_queries, audit_queries, seed), k
    )
    required_probes = [row.list_rank + 1 for row in ground_truth] or [1]
    num_probes = int(
        np.quantile(required_probes, 1 - (1 - min_recall) / 3, method="higher")
    )
    while True:
        neighbours_df = cut_lineage(
            search_index(index, valid_queries, k, num_probes, confidence)
        )
        recall = _compute_recall(neighbours_df, ground_truth)
        if recall >= min_recall or confidence == math.inf:
            return neighbours_df.withColumn("recall", lit(recall))
        confidence = 2 * confidence if num_probes < len(index.list_sizes) else math.inf
        num_probes *= 2


def search_index(
    index: VectorIndex,
    queries: VectorDataset,
    k: int,
    num_probes: int,
    confidence: float,
) -> DataFrame:
    """Scan each query's ``num_probes`` nearest lists, or more if they contain too few rows.

    The nearest eighth are scanned first to get a per-query search radius, which is then used to
    prune candidates in the remaining lists.
    """
    min_probes = int(np.searchsorted(np.cumsum(np.sort(index.list_sizes)), k + 1)) + 1
    initial_probes = max(math.ceil(num_probes / 8), min_probes)
    scan = partial(_scan_lists, index, queries.count, k, confidence)
    initial_matches_df = _top_k_per_query(
        scan(queries.rows.withColumn("radius", lit(math.inf)), range(initial_probes)), k
    )
    if initial_probes >= num_probes:
        return initial_matches_df
    initial_matches_df = cut_lineage(initial_matches_df)
    radii_df = initial_matches_df.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS radius"
    )
    queries_with_radius_df = queries.rows.join(
        broadcast_if_small(radii_df), "vec_id", "left"
    )
    remaining_matches_df = scan(
        queries_with_radius_df.fillna({"radius": math.inf}),
        range(initial_probes, num_probes),
    )
    return _top_k_per_query(
        initial_matches_df.drop("rank").union(remaining_matches_df), k
    )


def prune_candidate_pairs(
    queries: list[np.ndarray],
    blocks: list[np.ndarray],
    radii: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every radius test.

    Queries and candidates are both split into column blocks. The first block is evaluated with a
    single matrix product; later blocks are read only for pairs that have not been pruned.
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in queries])
    dim_fractions = cumulative_dims / cumulative_dims[-1]
    error_margins = np.append(
        confidence * np.sqrt((1 - dim_fractions[:-1]) / cumulative_dims[:-1]), 0
    )
    radius_factors = np.minimum(np.sqrt(dim_fractions) * (1 + error_margins), 1)
    tolerance = ROUNDING_TOLERANCE * (
        np.linalg.norm(np.hstack(queries), axis=1) + radii
    )
    thresholds = (radius_factors[:, None] * radii + tolerance) ** 2

    partial_distances = squared_distances(queries[0], blocks[0].astype(np.float64))
    query_idx, candidate_idx = np.nonzero(
        (partial_distances <= thresholds[0][:, None]) | ~np.isfinite(partial_distances)
    )
    partial_distances = partial_distances[query_idx, candidate_idx]
    for query_block, block, threshold in zip(queries[1:], blocks[1:], thresholds[1:]):
        for pair_slice in iter_slices(len(query_idx), 1 << 14):
            diffs = (
                query_block[query_idx[pair_slice]] - block[candidate_idx[pair_slice]]
            )
            partial_distances[pair_slice] += np.einsum("ij,ij->i", diffs, diffs)
        keep_mask = (partial_distances <= threshold[query_idx]) | ~np.isfinite(
            partial_distances
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        partial_distances = partial_distances[keep_mask]
    return query_idx, candidate_idx


def _scan_lists(
    index: VectorIndex,
    count: int,
    k: int,
    confidence: float,
    queries: DataFrame,
    ranks: range,
) -> DataFrame:
    """Join query blocks to their lists at ``ranks`` and return each segment's top matches."""
    quantiser = index.quantiser
    dimension = index.vectors.dimension

    def assign_queries_to_lists(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            query_matrix = to_matrix(batch["embedding"], dimension)
            for list_id, list_ranks in enumerate(
                quantiser.value.list_ranks(query_matrix).T
            ):
                query_idx = np.flatnonzero(
                    (list_ranks >= ranks.start) & (list_ranks < ranks.stop)
                )
                block_offsets, _ = chunk_rows(
                    np.array([0, len(query_idx)]), QUERY_BLOCK_ROWS
                )
                yield {
                    "list": np.full(len(block_offsets) - 1, list_id),
                    "query_ids": to_binary(
                        batch["vec_id"].to_numpy()[query_idx], block_offsets
                    ),
                    "queries": to_binary(
                        query_matrix[query_idx], block_offsets * dimension
                    ),
                    "radii": to_binary(
                        batch["radius"].to_numpy()[query_idx], block_offsets
                    ),
                }

    def scan_segments(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                [joined_row] = batch.slice(row_idx, 1).to_pylist()
                yield _scan_segment(quantiser.value, joined_row, k, confidence)

    query_blocks_df = map_batches(
        queries.repartition(count // QUERIES_PER_TASK + 1),
        assign_queries_to_lists,
        PROBE_SCHEMA,
    )
    shard_ids = sequence(lit(0), shard_count(index.list_sizes, index.shard_rows) - 1)
    # Force a sort-merge join: Spark estimates the blocks at the queries' size and would broadcast.
    query_blocks_df = query_blocks_df.withColumn("shard", explode(shard_ids)).hint(
        "merge"
    )
    return map_batches(
        query_blocks_df.join(index.segments, ["list", "shard"]),
        scan_segments,
        MATCH_SCHEMA,
    )


def _scan_segment(
    quantiser: Quantiser, joined_row: dict, k: int, confidence: float
) -> Columns:
    query_ids, candidate_ids = (
        np.frombuffer(joined_row[name], np.int64) for name in ("query_ids", "ids")
    )
    queries = np.frombuffer(joined_row["queries"]).reshape(len(query_ids), -1)
    original_vectors = np.frombuffer(joined_row["originals"]).reshape(
        len(candidate_ids), -1
    )
    candidate_blocks = [
        np.frombuffer(block, np.float32).reshape(len(candidate_ids), -1)
        for block in joined_row["blocks"]
    ]
    query_blocks = quantiser.column_blocks(queries)
    radii = np.frombuffer(joined_row["radii"]).copy()

    def select_top_k(
        query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        non_self_mask = query_ids[query_idx] != candidate_ids[candidate_idx]
        return _exact_top_k(
            queries,
            original_vectors,
            candidate_ids,
            query_idx[non_self_mask],
            candidate_idx[non_self_mask],
            k,
        )

    # Initialise each missing radius from the candidates with the smallest first-block distances.
    unbounded_idx = np.flatnonzero(radii == math.inf)
    shortlist = squared_distances(
        query_blocks[0][unbounded_idx], candidate_blocks[0]
    ).argsort(axis=1)[:, : 4 * k]
    query_idx, _, scores, ranks = select_top_k(
        np.repeat(unbounded_idx, shortlist.shape[1]), shortlist.ravel()
    )
    radii[query_idx[ranks == k - 1]] = scores[ranks == k - 1]

    query_idx, candidate_idx, scores, _ = select_top_k(
        *prune_candidate_pairs(query_blocks, candidate_blocks, radii, confidence)
    )
    return {
        "query_id": query_ids[query_idx],
        "vec_id": candidate_ids[candidate_idx],
        "score": scores,
    }


def _exact_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    candidate_ids: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Select each query's ``k`` nearest candidates among the given pairs.

    Returns the query indices, candidate indices, exact distances and ranks.
    """
    scores = np.zeros(len(query_idx))
    for pair_slice in iter_slices(len(query_idx), SEGMENT_VALUES // queries.shape[1]):
        scores[pair_slice] = np.linalg.norm(
            queries[query_idx[pair_slice]] - vectors[candidate_idx[pair_slice]], axis=1
        )
    order = np.lexsort([candidate_ids[candidate_idx], scores, query_idx])
    offsets = run_offsets(query_idx[order])
    ranks = np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)]
    top_k_idx = order[ranks < k]
    return (
        query_idx[top_k_idx],
        candidate_idx[top_k_idx],
        scores[top_k_idx],
        ranks[ranks < k],
    )


def _top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), *matches_df.columns[1:]
    )
    return ranked_df.filter(col("rank") <= k)


def _brute_force_search(
    index: VectorIndex, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[Row]:
    """Collect the exact neighbours of a bounded set of queries, each with the rank of its list."""
    if not len(query_ids):
        return []
    quantiser = index.quantiser
    dimension = index.vectors.dimension
    list_ranks = quantiser.value.list_ranks(queries)

    def search_batches(batches: Batches) -> Iterator[Columns]:
        origin = quantiser.value.origin
        for batch in batches:
            candidate_ids = batch["vec_id"].to_numpy()
            vectors = to_matrix(batch["embedding"], dimension)
            non_self_mask = query_ids[:, None] != candidate_ids
            approx_distances = np.where(
                non_self_mask,
                squared_distances(queries - origin, vectors - origin),
                np.inf,
            )
            thresholds = np.partition(
                approx_distances, min(k, len(candidate_ids)) - 1, axis=1
            )[:, min(k, len(candidate_ids)) - 1]
            thresholds += ROUNDING_TOLERANCE * (
                np.abs(thresholds)
                + ROUNDING_TOLERANCE * ((queries - origin) ** 2).sum(axis=1)
            )
            shortlist = np.nonzero(
                non_self_mask & ~(approx_distances > thresholds[:, None])
            )
            query_idx, candidate_idx, scores, _ = _exact_top_k(
                queries, vectors, candidate_ids, *shortlist, k
            )
            if len(query_idx):
                yield {
                    "query_id": query_ids[query_idx],
                    "vec_id": candidate_ids[candidate_idx],
                    "score": scores,
                    "list_rank": list_ranks[
                        query_idx, quantiser.value.nearest_list(vectors[candidate_idx])
                    ],
                }

    matches_df = map_batches(
        index.vectors.rows, search_batches, f"{MATCH_SCHEMA}, list_rank int"
    )
    return _top_k_per_query(matches_df, k).collect()


def _compute_recall(neighbours_df: DataFrame, ground_truth: list[Row]) -> float:
    expected_pairs = {(row.query_id, row.vec_id) for row in ground_truth}
    if not expected_pairs:
        return 1.0
    audit_query_ids = complex_literal(
        sorted({query_id for query_id, _ in expected_pairs}), "array<long>"
    )
    retrieved_df = neighbours_df.filter(
        array_contains(audit_query_ids, col("query_id"))
    ).select("query_id", "vec_id")
    return len(expected_pairs.intersection(map(tuple, retrieved_df.collect()))) / len(
        expected_pairs
    )
