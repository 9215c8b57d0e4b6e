import math

import numpy as np
import pytest

from starsift.llm.neighbour_search import find_nearest_neighbours, prune_candidate_pairs
from starsift.llm.vector_index import Quantiser, build_index
from tests.llm.corpus import create_embeddings_df, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids[:k], 1)
        ]
    return neighbours


def search_every_nth_vector(
    spark, vectors: np.ndarray, step: int, shard_values: int = 1 << 22, **search_kwargs
):
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_values=shard_values)
    assert index.list_sizes.sum() == len(vectors)
    return to_tuples(
        find_nearest_neighbours(
            index, embeddings_df.filter(f"vec_id % {step} = 0"), **search_kwargs
        )
    )


@pytest.mark.parametrize("spread", [0.0, 3.0], ids=["uniform", "clustered"])
def test_recall_generalises_to_unaudited_queries_and_scores_are_exact(spark, spread):
    rng = np.random.default_rng(0)
    centres = spread * rng.normal(size=(30, 48)) + 100
    vectors = (
        centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 48))
    ).astype("f4")
    neighbours = search_every_nth_vector(spark, vectors, 10, audit_queries=40)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 3000, 10)
        )
    }
    assert len(neighbours) == 3000
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _, _ in neighbours}
    ) >= 0.93 * len(ground_truth)
    for query_id, _, vec_id, score, recall in neighbours:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        assert recall >= 0.95


def test_skewed_inverted_list_is_sharded_and_ties_break_by_smallest_id(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 8)).astype("f4")
    vectors[::3] = vectors[0]
    neighbours = search_every_nth_vector(
        spark, vectors, 20, shard_values=16 * 8, min_recall=1.0
    )
    assert_same_rows(
        [row[:4] for row in neighbours],
        brute_force_neighbours(vectors, range(0, 600, 20)),
    )


def test_search_is_widened_when_pruning_is_too_aggressive(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 32)).astype("f4")
    assert (
        search_every_nth_vector(spark, vectors, 10, confidence=0.4, min_recall=0.99)[0][
            -1
        ]
        >= 0.99
    )


def test_partial_distances_prune_most_candidates_but_few_true_neighbours():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 128)) / np.arange(1, 129)
    quantiser = Quantiser(
        np.zeros(128), np.linalg.qr(rng.normal(size=(128, 128)))[0], vectors[:1]
    )
    distances = np.linalg.norm(vectors[:50, None] - vectors, axis=2)
    radii = np.sort(distances, axis=1)[:, 10]
    query_blocks = quantiser.column_blocks(vectors[:50])
    candidate_blocks = quantiser.column_blocks(vectors)
    assert (
        0.99 * 550
        <= len(prune_candidate_pairs(query_blocks, candidate_blocks, radii, 2.1)[0])
        <= 550
    )
    for block in query_blocks[1:] + candidate_blocks[1:]:
        block[:] = 0
    assert (
        len(prune_candidate_pairs(query_blocks, candidate_blocks, radii, 2.1)[0])
        < 0.2 * distances.size
    )


def test_invalid_embeddings_and_null_ids_are_excluded(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 1e100]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark, [*rows, *enumerate(invalid_embeddings, 10)], "double"
        )
    )
    assert_same_rows(
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df).drop(
            "recall"
        ),
        [
            (1, 1, 2, 5.0),
            (1, 2, 2, 5.0),
            (1, 3, 3, 1e100),
            (2, 1, 1, 5.0),
            (2, 2, 3, 1e100),
        ]
        + [(3, 1, 1, 1e100), (3, 2, 2, 1e100), (3, 3, 2, 1e100)],
    )


@pytest.mark.parametrize("rows", [[], [(7, [1.0, 2.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    neighbours_df = find_nearest_neighbours(build_index(embeddings_df), embeddings_df)
    assert (
        neighbours_df.columns[:4] == ["query_id", "rank", "vec_id", "score"]
        and to_tuples(neighbours_df) == []
    )
