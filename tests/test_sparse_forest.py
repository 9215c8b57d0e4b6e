from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from starsift.models import sparse_forest
from starsift.models.sparse_forest import SparseForestClassifier
from starsift.operators.term_batches import pack_term_indices, unpack_terms


def create_labelled_df(spark, rows):
    df = spark.createDataFrame(rows, ["features", "label", "count"])
    return df.withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 3}})


def test_tree_matches_mllib_without_random_sampling(spark, monkeypatch):
    monkeypatch.setattr(sparse_forest, "COUNTS_PER_PASS", 6000)
    rng = np.random.default_rng(0)
    values = rng.poisson(0.6, (3000, 12)) * np.linspace(0, 2, 12)
    labels = np.digitize(values @ rng.normal(size=12) + rng.normal(size=3000), [-1, 1])
    vectors = [
        Vectors.sparse(12, {i: v for i, v in enumerate(x) if v or i < 2})
        for x in values
    ]
    weights = rng.integers(1, 9, 3000).tolist()
    df = create_labelled_df(spark, list(zip(vectors, map(float, labels), weights)))

    params = {"numTrees": 1, "maxDepth": 4, "bootstrap": False, "weightCol": "count"}
    estimators = SparseForestClassifier, RandomForestClassifier
    actual, expected = models = [
        estimator(**params).fit(df) for estimator in estimators
    ]

    assert actual.totalNumNodes == expected.totalNumNodes > 15
    assert np.allclose(*[model.featureImportances.toArray() for model in models])
    probabilities = [
        [row.probability for row in model.transform(df).collect()] for model in models
    ]
    assert np.allclose(*probabilities)


def test_predicts_weighted_majority_class_for_empty_vectors(spark):
    empty = Vectors.sparse(4, {})
    df = create_labelled_df(
        spark, [(empty, 0.0, 1), (empty, 0.0, 1), (empty, 2.0, 9)] * 20
    )
    assert (
        SparseForestClassifier(weightCol="count", seed=-1).fit(df).predict(empty) == 2
    )


def test_trains_on_all_rows_of_multi_block_partition(spark):
    block_size = sparse_forest.BLOCK_ROWS
    texts = spark.range(block_size + 500, numPartitions=1).selectExpr(
        f"if(id < {block_size}, 'early', 'late') AS text",
        f"double(id >= {block_size}) AS label",
    )
    packed_df = pack_term_indices(texts, ["label"], ["late"], r"\W")
    packed_df = packed_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    forest = SparseForestClassifier(numTrees=1, bootstrap=False)
    model = forest.fit_packed(packed_df, 1, partial(unpack_terms, [1.0]))
    probabilities = [
        list(model.predictProbability(Vectors.dense([count]))) for count in (0, 1)
    ]
    assert probabilities == [[1, 0], [0, 1]]
