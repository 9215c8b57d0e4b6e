"""A random forest classifier whose cost scales with the number of non-zero feature values.

MLlib's random forest stores every row densely during training. This implementation keeps rows
sparse: tasks build class histograms per node, feature and bin, Spark sums them, and counts for
zero-valued features are derived by subtraction. Only histograms of pending nodes are collected.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    row_number,
    unwrap_udt,
    when,
)

from starsift.runtime import (
    cached,
    scratch_folder,
    ship_library,
    create_small_dataframe,
)
from starsift.sources.files import FileSystem

Batches = Iterator[pa.RecordBatch]

# Converts a batch's features to (feature index, row index, value) arrays, sorted by feature.
Unpack = Callable[[pa.Array], tuple[np.ndarray, ...]]

# Maximum histogram cells per task. Nodes that do not fit are deferred to a later pass.
COUNTS_PER_PASS = 4_000_000

# Binned blocks are small, so each task aggregates several partitions before the shuffle.
PARTITIONS_PER_TASK = 8

# Each node scans every block, so batches are coalesced up to this size. Row indices are 16-bit.
BLOCK_BYTES = 1 << 22
BLOCK_ROWS = 1 << 16

# A block stores its non-zero entries in CSC format, plus each row's bootstrap count per tree.
BLOCK_TYPES = {
    "starts": np.int64,
    "rows": np.uint16,
    "bins": np.uint16,
    "labels": np.int32,
    "weights": np.float64,
    "draws": np.uint8,
}

TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass
class Node:
    """A tree node. ``place`` is its heap index: the root is 1, and n has children 2n and 2n + 1."""

    tree: int
    place: int
    class_weights: np.ndarray | None = None
    feature: int = -1
    last_left_bin: int = -1
    gain: float = -1.0
    children: Sequence["Node"] = ()

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def split(self, features: np.ndarray, histogram: np.ndarray) -> None:
        """Apply the split with the highest Gini gain, if that gain is positive.

        ``histogram`` is indexed by feature, bin and class. Bin 0 holds the node's class totals.
        """
        total = self.class_weights = histogram[0, 0].copy()
        right_weights = np.cumsum(histogram[:, :0:-1], axis=1)[:, ::-1]
        child_weights = np.stack([total - right_weights, right_weights])
        child_sizes = child_weights.sum(axis=-1)
        is_valid = child_sizes.min(axis=0) > 0
        if not is_valid.any():
            return
        child_impurity = child_sizes / total.sum() * _gini_impurity(child_weights)
        gains = np.where(
            is_valid, _gini_impurity(total) - child_impurity[0] - child_impurity[1], 0
        )
        feature_idx, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature_idx, bin_idx] > 0:
            self.feature, self.last_left_bin = int(features[feature_idx]), int(bin_idx)
            self.gain = float(gains[feature_idx, bin_idx])
            self.children = [
                Node(
                    self.tree,
                    2 * self.place + side,
                    child_weights[side, feature_idx, bin_idx].copy(),
                )
                for side in (0, 1)
            ]

    def prune(self) -> None:
        """Merge sibling leaves that predict the same class, as MLlib does."""
        for child in self.children:
            child.prune()
        predictions = {child.class_weights.argmax() for child in self.children}
        if len(predictions) == 1 and not any(child.children for child in self.children):
            self.feature, self.gain, self.children = -1, -1.0, ()


class SparseForestClassifier(RandomForestClassifier):
    """Fit Gini trees on all rows of sparse, non-negative vectors, returning a standard MLlib model.

    Supports ``numTrees``, ``maxDepth``, ``maxBins``, ``bootstrap``, ``seed`` and the column name
    params; all others use MLlib's defaults. The label metadata must declare the number of classes.
    The input is scanned twice and should be cached. Bootstrap sampling is seeded per partition.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        column = self.getFeaturesCol()
        num_features = dataset.select(column).first()[0].size
        return self.fit_packed(
            dataset.withColumn(column, unwrap_udt(column)),
            num_features,
            _unpack_vectors,
        )

    def fit_packed(
        self, dataset: DataFrame, num_features: int, unpack: Unpack
    ) -> RandomForestClassificationModel:
        """Fit the same model as :meth:`fit` from features in any format ``unpack`` can decode."""
        spark = dataset.sparkSession
        ship_library(spark.sparkContext)
        classes = dataset.schema[self.getLabelCol()].metadata["ml_attr"]["num_vals"]
        weight = col(self.getWeightCol()) if self.isSet(self.weightCol) else lit(1)
        rows = dataset.select(
            col(self.getFeaturesCol()).alias("features"),
            col(self.getLabelCol()).alias("label"),
            weight.cast("double").alias("weight"),
        )
        thresholds = _compute_bin_thresholds(
            rows, unpack, num_features, self.getMaxBins()
        )
        bagging_params = self.getNumTrees(), self.getBootstrap(), self.getSeed()
        build_blocks = partial(_build_blocks, unpack, thresholds, *bagging_params)
        blocks = rows.mapInArrow(
            build_blocks, ", ".join(f"{name} binary" for name in BLOCK_TYPES)
        )
        num_tasks = dataset.rdd.getNumPartitions() // PARTITIONS_PER_TASK
        with cached(blocks):
            blocks.count()
            coalesced = blocks.coalesce(
                max(num_tasks, spark.sparkContext.defaultParallelism)
            )
            roots = self._grow(coalesced, num_features, classes)
        return self._model(spark, roots, thresholds, classes)

    def _grow(self, blocks: DataFrame, num_features: int, classes: int) -> list[Node]:
        """Grow all trees together, sampling a random feature subset for each node."""
        roots = [Node(tree, 1) for tree in range(self.getNumTrees())]
        subset_size = (
            math.ceil(math.sqrt(num_features)) if len(roots) > 1 else num_features
        )
        shape = (subset_size, self.getMaxBins(), classes)
        nodes_per_pass = max(COUNTS_PER_PASS // math.prod(shape), 1)
        last_level_start = 2 ** self.getMaxDepth()
        pending = roots
        while pending:
            nodes, pending = pending[:nodes_per_pass], pending[nodes_per_pass:]
            rngs = [_make_rng(self.getSeed(), node.tree, node.place) for node in nodes]
            features = [
                np.sort(rng.choice(num_features, subset_size, replace=False))
                for rng in rngs
            ]
            build_histograms = partial(_count, roots, nodes, features, shape)
            cells = blocks.mapInArrow(build_histograms, "cell long, weight double")
            totals = (
                cells.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
            )
            histograms = np.zeros((len(nodes), *shape))
            histograms.flat[totals["cell"].to_numpy()] = totals["weight"].to_numpy()
            for node, subset, histogram in zip(nodes, features, histograms):
                node.split(
                    subset,
                    histogram if node.place < last_level_start else histogram[:, :1],
                )
                impure = [
                    child
                    for child in node.children
                    if _gini_impurity(child.class_weights) > 0
                ]
                pending += [child for child in impure if child.place < last_level_start]
        for root in roots:
            root.prune()
        return roots

    def _model(
        self,
        spark: SparkSession,
        roots: Sequence[Node],
        thresholds: np.ndarray,
        classes: int,
    ) -> RandomForestClassificationModel:
        """Write the trees to a temporary directory and load them as an MLlib model.

        Loading is the only way to construct an MLlib model from existing trees.
        """

        def build_metadata(model_type: str, params: dict) -> str:
            return json.dumps(
                {
                    "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                    "timestamp": 0,
                    "sparkVersion": spark.version,
                    "uid": self.uid,
                    "paramMap": {"impurity": "gini", **params},
                    "defaultParamMap": {},
                    "numFeatures": len(thresholds),
                    "numClasses": classes,
                    "numTrees": len(roots),
                }
            )

        param_map = {
            param.name: self.getOrDefault(param)
            for param in filter(self.isSet, self.params)
        }
        tree_metadata = {"metadata": build_metadata("DecisionTree", {}), "weights": 1.0}
        trees = [{"treeID": root.tree, **tree_metadata} for root in roots]
        nodes = [
            record for root in roots for record in _serialize_tree(root, thresholds)
        ]
        tables = {
            "treesMetadata": create_small_dataframe(spark, trees, TREE_SCHEMA),
            "data": create_small_dataframe(spark, nodes, NODE_SCHEMA),
        }
        temp_dir = scratch_folder(spark, "forest")
        fs = FileSystem(spark, temp_dir)
        try:
            fs.write_text(
                f"{temp_dir}/metadata/part-00000",
                build_metadata("RandomForest", param_map),
            )
            for name, table in tables.items():
                table.write.parquet(f"{temp_dir}/{name}")
            return RandomForestClassificationModel.load(temp_dir)
        finally:
            fs.discard(temp_dir)


def _unpack_vectors(vectors: pa.StructArray) -> tuple[np.ndarray, ...]:
    features, values = (
        vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    rows = np.repeat(
        np.arange(len(vectors)), vectors.field("indices").value_lengths().to_numpy()
    )
    order = np.argsort(features, kind="stable")
    return features[order], rows[order], values[order]


def _nonzero_entries(unpack: Unpack, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the feature index, row index and value of each non-zero entry."""
    features, rows, values = unpack(batch["features"])
    is_positive = values > 0
    return features[is_positive], rows[is_positive], values[is_positive]


def _coalesce_batches(batches: Batches) -> Batches:
    """Coalesce record batches into block-sized batches, preserving row order."""
    for first_batch in batches:
        buffer = [first_batch]
        buffer_bytes = first_batch.nbytes
        while buffer_bytes < BLOCK_BYTES and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches(BLOCK_ROWS)


def _partial_value_weights(unpack: Unpack, batches: Batches) -> Batches:
    """Yield each block's partial weight sums by (feature, value), for the caller to aggregate."""
    for batch in _coalesce_batches(batches):
        features, rows, values = _nonzero_entries(unpack, batch)
        weights = batch["weight"].to_numpy().take(rows)
        entries = pa.table({"feature": features, "value": values, "weight": weights})
        groups = entries.group_by(["feature", "value"], use_threads=False)
        partial_sums = groups.aggregate([("weight", "sum")])
        yield from partial_sums.select(["feature", "value", "weight_sum"]).to_batches()


def _compute_bin_thresholds(
    rows: DataFrame, unpack: Unpack, num_features: int, bins: int
) -> np.ndarray:
    """Return each feature's bin thresholds in ascending order, padded with infinity.

    Thresholds are midpoints between observed values. Features with more distinct values than
    bins are binned by weighted quantile.
    """
    sum_weights = partial(_partial_value_weights, unpack)
    value_weights = (
        rows.mapInArrow(sum_weights, "feature int, value double, weight_sum double")
        .groupBy("feature", "value")
        .agg(F.sum("weight_sum").alias("weight"))
    )
    window = Window.partitionBy("feature")
    ordered_window = window.orderBy("value")
    quantile = (F.sum("weight").over(ordered_window) - col("weight")) / F.sum(
        "weight"
    ).over(window)
    exact_bin = when(
        count("*").over(window) < bins, row_number().over(ordered_window) - 1
    )
    edges_df = (
        value_weights.withColumn(
            "place", coalesce(exact_bin, floor(quantile * (bins - 1)))
        )
        .withColumn(
            "border", (lag("value", 1, 0.0).over(ordered_window) + col("value")) / 2
        )
        .groupBy("feature", "place")
        .agg(F.min("border"))
    )
    features, bin_indices, edges = (
        column.to_numpy() for column in edges_df.toArrow().columns
    )
    thresholds = np.full((num_features, bins - 1), np.inf)
    thresholds[features, bin_indices] = edges
    return np.sort(thresholds)


def _build_blocks(
    unpack: Unpack,
    thresholds: np.ndarray,
    trees: int,
    bootstrap: bool,
    seed: int,
    batches: Batches,
) -> Batches:
    """Yield one ``BLOCK_TYPES`` row per block. Bootstrap samples are independent of block size."""
    rng = _make_rng(seed, TaskContext.get().partitionId(), 0)
    for batch in _coalesce_batches(batches):
        features, rows, values = _nonzero_entries(unpack, batch)
        starts = np.searchsorted(features, np.arange(len(thresholds) + 1))
        columns = np.split(values, starts[1:-1])
        shape = (batch.num_rows, trees)
        block = {
            "starts": starts,
            "rows": rows,
            "bins": np.concatenate(list(map(np.searchsorted, thresholds, columns))),
            "labels": batch["label"].to_numpy(),
            "weights": batch["weight"].to_numpy(),
            "draws": (rng.poisson(size=shape) if bootstrap else np.ones(shape)).T,
        }
        yield pa.record_batch(
            {
                name: [block[name].astype(dtype).tobytes()]
                for name, dtype in BLOCK_TYPES.items()
            }
        )


def _count(
    roots: Sequence[Node],
    nodes: Sequence[Node],
    features: Sequence[np.ndarray],
    shape: tuple[int, int, int],
    batches: Batches,
) -> Batches:
    """Yield a task's non-zero histogram counts for :meth:`Node.split`.

    ``cell`` is the flat index into the histograms of all ``nodes``.
    """
    subset_size, num_bins, classes = shape
    bin_offsets = np.arange(subset_size) * num_bins
    histograms = np.zeros((len(nodes), math.prod(shape)))
    for block in (block for batch in batches for block in batch.to_pylist()):
        starts, rows, bins, labels, weights, bootstrap_counts = (
            np.frombuffer(block[name], dtype) for name, dtype in BLOCK_TYPES.items()
        )
        for tree, group in groupby(
            zip(nodes, features, histograms), lambda item: item[0].tree
        ):
            sample_counts = bootstrap_counts.reshape(len(roots), -1)[tree]
            sample_weights = weights * sample_counts
            node_indices = _route_rows_to_nodes(
                roots[tree], sample_counts > 0, starts, rows, bins
            )
            for node, subset, histogram in group:
                in_node = node_indices == node.place
                node_rows = np.flatnonzero(in_node)
                histogram[:classes] += np.bincount(
                    labels[node_rows], sample_weights[node_rows], classes
                )
                stops = starts[subset + 1]
                entry_rows = np.concatenate(
                    [rows[a:b] for a, b in zip(starts[subset], stops)]
                )
                matches = np.flatnonzero(in_node.take(entry_rows))
                ends = np.cumsum(stops - starts[subset])
                row_ids = entry_rows[matches].astype(np.intp)
                sizes = np.diff(np.searchsorted(matches, ends), prepend=0)
                cells = (
                    np.repeat(bin_offsets, sizes)
                    + bins[matches + np.repeat(stops - ends, sizes)]
                )
                histogram += np.bincount(
                    cells * classes + labels[row_ids],
                    sample_weights[row_ids],
                    len(histogram),
                )
    cells = np.flatnonzero(histograms)
    yield pa.record_batch({"cell": cells, "weight": histograms.ravel()[cells]})


def _route_rows_to_nodes(
    root: Node,
    in_bag: np.ndarray,
    starts: np.ndarray,
    rows: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Return the heap index of the node each row in a block reaches, or 0 for out-of-bag rows."""
    node_indices = in_bag.astype(
        np.min_scalar_type(max(node.place for node in root.walk()))
    )
    for node in root.walk():
        if node.children:
            column = slice(starts[node.feature], starts[node.feature + 1])
            right_rows = rows[column][bins[column] > node.last_left_bin].astype(np.intp)
            in_node = node_indices == node.place
            node_indices += node_indices * in_node
            node_indices[right_rows] += in_node[right_rows]
    return node_indices


def _serialize_tree(root: Node, thresholds: np.ndarray) -> Iterator[dict]:
    """Yield one ``NODE_SCHEMA`` record per tree node."""
    ids = {node.place: node_id for node_id, node in enumerate(root.walk())}
    for node in root.walk():
        threshold = (
            [float(thresholds[node.feature, node.last_left_bin])]
            if node.children
            else []
        )
        split = {"featureIndex": node.feature, "leftCategoriesOrThreshold": threshold}
        record = {
            "id": ids[node.place],
            "prediction": float(node.class_weights.argmax()),
            "impurity": float(_gini_impurity(node.class_weights)),
            "impurityStats": node.class_weights.tolist(),
            "rawCount": round(node.class_weights.sum()),
            "gain": node.gain,
            "leftChild": ids.get(2 * node.place, -1),
            "rightChild": ids.get(2 * node.place + 1, -1),
            "split": {**split, "numCategories": -1},
        }
        yield {"treeID": root.tree, "nodeData": record}


def _gini_impurity(class_weights: np.ndarray) -> np.ndarray:
    totals = class_weights.sum(axis=-1, keepdims=True)
    probabilities = class_weights / np.where(totals > 0, totals, 1)
    return (probabilities * (1 - probabilities)).sum(axis=-1)


def _make_rng(seed: int, *keys: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *keys])
