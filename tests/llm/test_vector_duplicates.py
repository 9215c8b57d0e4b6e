from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, expr

from starsift.llm import vector_duplicates
from starsift.llm.descent import NNDescent
from starsift.llm.vector_duplicates import cluster_vector_duplicates
from tests.llm.corpus import (
    create_embeddings_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples


def brute_force_duplicates(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = (
        matrix.astype(np.float64)
        / np.linalg.norm(matrix.astype(np.float64), axis=1)[:, None]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def make_clustered_vectors(
    clusters: list[tuple[int, float]], num_singletons: int, dimension: int = 32
) -> np.ndarray:
    """Generate random singletons plus one cluster per ``(size, noise)``, with varying norms."""
    rng = np.random.default_rng(1)
    parts = [rng.normal(size=(num_singletons, dimension))]
    for size, noise in clusters:
        parts.append(
            rng.normal(size=dimension) + noise * rng.normal(size=(size, dimension))
        )
    matrix = rng.permutation(np.concatenate(parts))
    return (matrix * rng.choice([1, 4], (len(matrix), 1))).astype(np.float32)


def make_rotated_vectors(
    degrees: float, axes: range, dimension: int = 64
) -> np.ndarray:
    """Return the first basis vector rotated by ``degrees`` towards each of ``axes``."""
    basis = np.eye(dimension)
    angle = np.radians(degrees)
    return np.cos(angle) * basis[0] + np.sin(angle) * basis[axes]


def make_near_duplicate_vectors(centre: np.ndarray, size: int) -> np.ndarray:
    """Generate distinct near-duplicates of ``centre`` by adding small Gaussian noise."""
    return centre + 1e-4 * np.random.default_rng(size).normal(
        size=(size, centre.shape[-1])
    )


def test_pairs_exact_duplicates_and_dense_clusters_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 64)
    matrix = make_clustered_vectors(
        [(2, 0.1)] * 30 + [(40, 0.12), (200, 0.0), (400, 0.15), (150, 0.05)], 600
    )
    result = cluster_vector_duplicates(
        create_embeddings_df(spark, enumerate(matrix.tolist()))
    ).toArrow()
    assert set(result["recall"].to_pylist()) == {1.0}
    assert_same_rows(result.drop_columns("recall"), brute_force_duplicates(matrix))


def test_nn_descent_recovers_edges_missed_by_seeding_without_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_duplicates, "SEED_MISS_RATE", 0.3)
    matrix = make_clustered_vectors([(6, 0.2)] * 100, 400, dimension=16)
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    expected = np.array([row[1] for row in brute_force_duplicates(matrix)])

    def compute_degrees_and_recall(**kwargs) -> tuple[np.ndarray, float]:
        result = (
            cluster_vector_duplicates(embeddings_df, leaf_rows=16, **kwargs)
            .toArrow()
            .sort_by("vec_id")
        )
        return result["n_links"].to_numpy(), result["recall"][0].as_py()

    (seeded, seed_recall), (refined, recall) = (
        compute_degrees_and_recall(max_passes=1),
        compute_degrees_and_recall(),
    )
    assert seed_recall == pytest.approx(
        (seeded[expected > 0] / expected[expected > 0]).mean()
    )
    assert seed_recall < 0.9 < 0.99 <= recall
    assert (refined <= expected).all() and refined.sum() >= 0.99 * expected.sum()


def test_dense_cluster_boundary_edges_are_counted_and_merge_components(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vector_duplicates, "PAGE_VALUES", 64)
    boundary_axes = range(2, 32)
    bridge_axes = range(1, 2)
    # A vector at 35 degrees is adjacent to only one cluster member: the one rotated 17 degrees
    # towards the same axis.
    parts = [
        make_near_duplicate_vectors(make_rotated_vectors(0, bridge_axes), 900),
        make_rotated_vectors(17, boundary_axes),
        *[make_rotated_vectors(35, boundary_axes)] * 2,
    ]
    parts += [
        make_rotated_vectors(17, bridge_axes),
        make_rotated_vectors(35, bridge_axes),
        make_near_duplicate_vectors(make_rotated_vectors(52, bridge_axes), 500),
    ]
    matrix = np.concatenate([*parts, make_clustered_vectors([], 1600, 64)]).astype(
        np.float32
    )
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = cluster_vector_duplicates(
        embeddings_df, neighbours=4, max_neighbours=8, leaf_rows=16
    )
    assert_same_rows(result_df.drop("recall"), brute_force_duplicates(matrix))


def test_dense_cluster_split_across_leaves_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TABLES_PER_PASS", 1)
    matrix = np.concatenate(
        [make_near_duplicate_vectors(np.ones(32), 200), make_clustered_vectors([], 400)]
    )
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = cluster_vector_duplicates(
        embeddings_df, max_neighbours=10, leaf_rows=16, max_passes=1
    )
    assert to_tuples(
        result_df.filter("vec_id < 200").select("component_id").distinct()
    ) == [(0,)]


def test_all_pairs_in_split_leaf_are_candidates_unless_neighbour_list_is_full(spark):
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            make_near_duplicate_vectors(np.ones(8), 60).tolist()
        )
    ]
    nodes_df = create_df(
        spark, rows, "vec_id long, embedding array<float>, copies long"
    )
    descent = NNDescent(8, 0.95, neighbours=4, max_neighbours=8, leaf_rows=4, seed=0)
    graph_df = descent.empty_graph(nodes_df).withColumn(
        "links", expr("if(vec_id < 40, 0, 8)")
    )
    _, split_leaves = descent.leaves(graph_df, 60, range(1), np.zeros((1, 8)))
    groups_df = (
        descent.reunions(graph_df, split_leaves)
        .groupBy("group")
        .agg(collect_list("vec_id"))
    )
    candidate_pairs = {
        pair for _, ids in groups_df.collect() for pair in combinations(sorted(ids), 2)
    }
    assert candidate_pairs == set(combinations(range(40), 2))


def test_dense_cluster_does_not_stop_edge_search_early(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SEED_MISS_RATE", 0.6)
    pair = np.concatenate(
        [make_rotated_vectors(degrees, range(1, 2)) for degrees in (0, 18)]
    )
    pairs = [np.roll(pair, 2 * i, axis=1) for i in range(12)]
    matrix = np.concatenate(
        [*pairs, make_clustered_vectors([(1500, 0.01)], 2700, 64)]
    ).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    result = cluster_vector_duplicates(
        embeddings_df, neighbours=4, max_neighbours=8
    ).toArrow()
    assert_same_rows(result.drop_columns("recall"), brute_force_duplicates(matrix))
    assert set(result["recall"].to_pylist()) == {1.0}


def test_recall_audit_detects_missed_bridge_between_saturated_nodes(spark):
    angles = [0] * 9 + [17, 35] + [52] * 9
    rows = [
        (vec_id, make_rotated_vectors(angle, range(1, 2))[0].tolist(), 1, 8)
        for vec_id, angle in enumerate(angles)
    ]
    graph_df = create_df(
        spark, rows, "vec_id long, embedding array<double>, copies long, links int"
    )
    components_df = graph_df.selectExpr(
        "vec_id AS node", "vec_id - vec_id % 10 AS component"
    )
    degrees_df = graph_df.selectExpr("vec_id AS node", "9L AS n_links")
    descent = NNDescent(64, 0.95, neighbours=4, max_neighbours=8, leaf_rows=16, seed=0)
    audit = vector_duplicates._audit_recall(
        descent, graph_df, components_df, degrees_df, audit_rows=20
    )
    assert audit == pytest.approx((0.99, 2))
    assert not audit.meets(0.9)


def test_saturated_neighbour_list_doubles_capacity_as_needed(spark):
    matrix = make_clustered_vectors([(10, 0.01), (30, 0.01)], 20)
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(matrix.tolist())]
    nodes_df = create_df(
        spark, rows, "vec_id long, embedding array<float>, copies long"
    )
    descent = NNDescent(32, 0.95, neighbours=4, max_neighbours=24, leaf_rows=64, seed=0)
    graph_df = descent.refine(
        descent.empty_graph(nodes_df), nodes_df.selectExpr("0L AS group", "vec_id")
    )
    neighbour_stats_df = graph_df.selectExpr(
        "links", "size(neighbours)", "floor < -1 AS has_room"
    )
    assert set(to_tuples(neighbour_stats_df)) == {
        (0, 4, False),
        (9, 9, True),
        (24, 24, False),
    }


def test_invalid_embeddings_and_null_ids_are_singletons(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [1e300, 1e298]), (3, [1e-300, 0.0]), (4, [0.0, 1.0])]
    rows += [
        (2, [1e300, 1e298]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_embeddings + invalid_embeddings, 10),
    ]
    result_df = cluster_vector_duplicates(
        with_conflicting_columns(create_embeddings_df(spark, rows, "double"))
    )
    duplicates = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 2, 1, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [4, None, *range(10, 24)]]
    assert_same_rows(result_df.drop("recall"), duplicates + singletons)


@pytest.mark.parametrize("rows", [[], [(7, [1.0, 2.0])]], ids=["empty", "single"])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = cluster_vector_duplicates(create_embeddings_df(spark, rows))
    assert to_tuples(result_df) == [
        (vec_id, 0, vec_id, True, 1.0) for vec_id, _ in rows
    ]
