"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from starsift.llm.arrays import splitmix64_finalize
from starsift.llm.joins import broadcast_if_small
from starsift.llm.tasks import Batches, Columns, map_batches
from starsift.runtime import cut_lineage

EDGES_PER_TASK = 1_000_000

EDGE_SCHEMA = "a long, b long"
LABEL_SCHEMA = "node long, label long, priority long"


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes ``0`` to ``num_nodes - 1`` to the smallest node in their connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest id in its ``component``.

    The graph is contracted recursively: each task merges the nodes connected by its own edges,
    and edge endpoints are relabelled with their representatives. Representatives are chosen at
    random, so any topology shrinks by a constant factor per level, and the edges of high-degree
    nodes are contracted within their partitions. No task holds much more than ``links_per_task``
    edges, and each level is checkpointed. Self-loops and edges with a null endpoint are ignored.
    """
    edges_df = cut_lineage(edges_df.filter(col("a") != col("b")).select("a", "b"))
    if edges_df.count() <= links_per_task:
        final_labels_df = map_batches(
            edges_df.coalesce(1), partial(_merge, limit=links_per_task), LABEL_SCHEMA
        )
        return cut_lineage(
            final_labels_df.select("node", col("label").alias("component"))
        )

    local_labels_df = map_batches(
        edges_df, partial(_merge, limit=links_per_task, level=level), LABEL_SCHEMA
    )
    labels_df = cut_lineage(
        local_labels_df.groupBy("node").agg(min_by("label", "priority").alias("label"))
    )
    for endpoint in ("a", "b"):
        labelled_df = edges_df.join(
            labels_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = labelled_df.drop(endpoint).withColumnRenamed("label", endpoint)
    next_level_df = connected_components(
        edges_df.distinct(), links_per_task, level + 1
    ).toDF("label", "top")
    roots_df = cut_lineage(
        labels_df.join(next_level_df, "label", "left").select(
            "node", coalesce("top", "label").alias("top")
        )
    )
    min_nodes_df = cut_lineage(
        roots_df.groupBy("top").agg(F.min("node").alias("component"))
    )
    return cut_lineage(roots_df.join(min_nodes_df, "top").select("node", "component"))


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``doc_id``, defaulting to the id itself if it has no edges."""
    lookup_df = broadcast_if_small(components_df.withColumnRenamed("node", "doc_id"))
    component = coalesce("component", "doc_id")
    return df.join(lookup_df, "doc_id", "left").withColumn("component", component)


def _merge(batches: Batches, limit: int, level: int | None = None) -> Iterator[Columns]:
    """Label the local components of each chunk of about ``limit`` edges.

    Representatives are chosen by a hash seeded with ``level``, or by smallest id if it is None.
    """
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= limit:
            yield _label_local_components(pa.concat_batches(buffer), level)
            buffer, num_rows = [], 0
    if buffer:
        yield _label_local_components(pa.concat_batches(buffer), level)


def _label_local_components(edges: pa.RecordBatch, level: int | None) -> Columns:
    nodes = priorities = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    if level is not None:
        priorities = splitmix64_finalize(
            splitmix64_finalize(nodes.view(np.uint64)) + np.uint64(level)
        ).view(np.int64)
    priorities, first_idx, inverse = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    roots = find_local_roots(*inverse.reshape(2, -1), len(first_idx))
    return {
        "node": nodes[first_idx],
        "label": nodes[first_idx[roots]],
        "priority": priorities[roots],
    }
