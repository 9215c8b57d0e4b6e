import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from starsift.llm.components import connected_components
from starsift.llm.hamming_join import HammingJoin, _merge_overlapping_buckets
from starsift.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starsift.llm.signatures import MultiIndex, minhash, shingle_sets
from starsift.operators import joins
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    roots = reference_connected_components(
        [doc_id for doc_id, _ in doc_shingles], edges
    )
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build groups around the similarity threshold, a chain of edits, and texts sharing a passage."""
    rng = random.Random(0)

    def replace_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [
        replace_words(generate_text(1, 120), rng.randint(0, 6)) for _ in range(200)
    ]
    texts += [
        replace_words(generate_text(seed, 150), rng.randint(0, 4))
        for seed in range(2, 60)
        for _ in range(3)
    ]
    texts += [
        f"{generate_text(60, 60)} {generate_text(seed, rng.randint(5, 80))}"
        for seed in range(100, 200)
    ]
    for _ in range(40):
        texts.append(replace_words(texts[-1], 2))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("block_rows", "broadcast_rows"), [(1024, 500_000), (8, -1)])
def test_clusters_match_brute_force_regardless_of_plan(
    spark, monkeypatch, block_rows, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_rows=block_rows)
    assert_same_rows(clusters_df, brute_force_duplicates(rows))


def test_shared_passage_does_not_create_oversized_buckets(spark, monkeypatch):
    rows = [
        (seed, f"{generate_text(0, 100)} {generate_text(seed, 60)}")
        for seed in range(1, 301)
    ]
    bucket_sizes = []
    original_open_tiles = HammingJoin._open_tiles

    def spy_open_tiles(join, members_df):
        bucket_sizes.extend(
            count for _, count in members_df.groupBy("key").count().collect()
        )
        return original_open_tiles(join, members_df)

    monkeypatch.setattr(HammingJoin, "_open_tiles", spy_open_tiles)
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_rows=16)
    assert clusters_df.filter("kept").count() == len(rows)
    assert max(bucket_sizes) <= 17


def test_large_cluster_is_not_compared_once_per_key(spark, monkeypatch):
    texts = [f"{generate_text(0, 200)} ending{i}" for i in range(150)]
    texts += [
        f"{generate_text(0, 200)} {generate_text(seed, 100)}" for seed in range(1, 9)
    ]
    rows = list(enumerate(texts))
    member_counts = []
    original_open_tiles = HammingJoin._open_tiles

    def spy_open_tiles(join, members_df):
        member_counts.append(members_df.filter("component = 0").count())
        return original_open_tiles(join, members_df)

    monkeypatch.setattr(HammingJoin, "_open_tiles", spy_open_tiles)
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_rows=64)
    assert_same_rows(clusters_df, brute_force_duplicates(rows))
    assert 150 <= member_counts[0] < 300


def test_buckets_are_merged_only_when_it_reduces_candidate_pairs(spark):
    high_overlap = [
        (key, 1, member, max(member, 1)) for key in (10, 11) for member in range(4)
    ]
    low_overlap = [(key, 2, member, 2) for key in (20, 30) for member in (4, 5)]
    low_overlap += [
        (key, 2, key + offset, key + offset) for key in (20, 30) for offset in range(3)
    ]
    members_df = create_df(
        spark,
        high_overlap + low_overlap,
        "key long, pool long, set_id long, component long",
    )
    buckets_df = (
        _merge_overlapping_buckets(members_df)
        .groupBy("key", "core_rows", "fringe_rows")
        .count()
    )
    assert_same_rows(buckets_df, [(1, 2, 2, 4), (20, 2, 3, 5), (30, 2, 3, 5)])


def test_deduplication_handles_edge_case_rows_and_exact_threshold(spark):
    rows = edge_case_rows() + [
        (20, "a b c d e f g"),
        (21, "A\tb c d e f\ng H"),
        (22, "b c d e f g"),
    ]
    rows += [
        (23, "ONE "),
        (24, "É"),
        (25, "é"),
        (26, "another text with that id"),
        (27, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clusters_df = cluster_near_duplicates(docs_df)
    assert_same_rows(clusters_df, brute_force_duplicates(rows))
    assert {(21, 4, 20, False), (22, 2, 22, True), (26, 1, 3, False)} <= set(
        to_tuples(clusters_df)
    )

    deduplicated_df = drop_near_duplicates(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = {
        doc_id for doc_id, _, _, is_kept in brute_force_duplicates(rows) if is_kept
    }
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in [*expected_ids, None]],
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", "a"), (1, "same", "b"), (2, None, "a"), (2, "", "a")]
    clusters_df = create_df(
        spark, [(row[0], True) for row in rows], "doc_id long, kept boolean"
    )

    def deduplicate(input_rows):
        docs_df = create_df(
            spark, input_rows, "doc_id long, text string, source string"
        ).coalesce(1)
        docs_df = docs_df.withColumn("tags", create_map(lit("from"), "source"))
        return to_tuples(drop_near_duplicates(docs_df, clusters_df).drop("tags"))

    baseline = deduplicate(rows)
    assert sorted(row[0] for row in baseline) == [1, 2]
    assert_same_rows(deduplicate(rows[::-1]), baseline)


def test_empty_table_has_no_clusters(spark):
    assert to_tuples(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    "index", [MultiIndex(26), MultiIndex(6, 8, 2), MultiIndex(9, 3, 0)]
)
def test_signatures_within_radius_share_a_key_regardless_of_mismatch_positions(index):
    rng = np.random.default_rng(0)
    for _ in range(50):
        signature = rng.integers(1 << 16, size=(1, index.symbols), dtype=np.uint16)
        ranks = rng.permuted(
            np.tile(np.arange(index.chunk_symbols), (index.chunks, 1)), axis=1
        )
        errors = (ranks <= index.chunk_errors).ravel()
        assert errors.sum() == index.radius + 1
        assert not (index.keys(signature) == index.keys(signature ^ errors)).any()
        errors[rng.choice(np.flatnonzero(errors))] = False
        for error_mask in (errors, rng.permutation(errors)):
            assert (index.keys(signature) == index.keys(signature ^ error_mask)).any()


def test_signature_distances_match_binomial_distribution_used_for_radius():
    pair_words = [
        [f"w{pair_id}-{position}" for position in range(70)] for pair_id in range(2000)
    ]
    texts = [
        " ".join(part) for words in pair_words for part in (words[:60], words[7:67])
    ]
    signatures = minhash(*shingle_sets(pa.array(texts), 1), 130)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    jaccard_distance = 1 - 53 / 67
    assert distances.mean() == pytest.approx(130 * jaccard_distance, rel=0.02)
    assert distances.var() == pytest.approx(
        130 * jaccard_distance * (1 - jaccard_distance), rel=0.1
    )
    assert MultiIndex.for_similarity(0.75).miss_rate(0.75) <= 1e-4


def test_connected_components_contracts_paths_and_hubs_over_multiple_levels(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(-50, 150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(5000, leaf) for leaf in range(4800, 5000)] + [(7000, 7001), (7001, 7000)]
    edges_df = create_df(
        spark, [*edges, (9, 9), (9, None)], "a long, b long"
    ).repartition(3)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        connected_components(edges_df, links_per_task=60), expected.items()
    )
