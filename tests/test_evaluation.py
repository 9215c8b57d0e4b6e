import random

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    ClusteringEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import VectorAssembler

from starsift.models.baselines import rating_baselines
from starsift.models.evaluation import (
    accuracy,
    class_report,
    confusion_matrix,
    rmse,
    silhouette,
    silhouette_scores,
)
from starsift.models.training import SearchResult, param_grid
from starsift.operators.cleaning import filter_valid_reviews
from tests.support import (
    assert_same_rows,
    draw,
    create_df,
    make_review,
    create_reviews_df,
    to_tuples,
)


def test_accuracy_and_rmse_match_mllib_evaluators(spark):
    rng = random.Random(1)
    pairs = [(float(rng.randrange(3)), float(rng.randrange(3))) for _ in range(50)]
    df = create_df(spark, pairs, "label double, prediction double")
    expected = (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df),
        RegressionEvaluator(metricName="rmse").evaluate(df),
    )
    result = df.agg(
        accuracy("label", "prediction"), rmse("label", "prediction")
    ).first()
    assert tuple(result) == pytest.approx(expected)


def test_null_prediction_counts_as_incorrect(spark):
    df = create_df(spark, [(1, 1), (1, None)], "label int, prediction int")
    assert df.agg(accuracy("label", "prediction")).first()[0] == 0.5
    assert df.limit(0).agg(accuracy("label", "prediction")).first()[0] is None


def test_confusion_matrix_includes_zero_count_pairs(spark):
    df = create_df(
        spark, [(5, 5), (5, 5), (5, 1), (9, 5)], "stars int, predicted_stars int"
    )
    expected = [
        (5, 5, 2, 3, 2 / 3),
        (5, 1, 1, 3, 1 / 3),
        (9, 5, 1, 1, 1.0),
        (9, 1, 0, 1, 0.0),
    ]
    assert_same_rows(confusion_matrix(df, [5, 1]), expected)


def test_class_report_includes_classes_with_no_predictions(spark):
    df = create_df(
        spark,
        [(5, 5), (5, 5), (5, 1), (9, 5), (9, 5)],
        "stars int, predicted_stars int",
    )
    expected = [
        (5, 3, 4, 2, 0.5, 2 / 3, 4 / 7),
        (9, 2, 0, 0, None, 0.0, 0.0),
        (1, 0, 1, 0, 0.0, None, 0.0),
    ]
    assert_same_rows(class_report(df), expected)


def test_silhouette_scores_match_pairwise_definition(spark):
    rng = np.random.default_rng(2)
    labels = np.array([0] * 20 + [-3] * 12 + [7] * 2 + [9])
    points = rng.normal(labels[:, None], 2.0, (len(labels), 2))
    points[:8] = points[0]
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    expected = []
    for index, label in enumerate(labels[:-1]):
        intra_dist = distances[index, labels == label].sum() / (
            (labels == label).sum() - 1
        )
        nearest_dist = min(
            distances[index, labels == other].mean() for other in set(labels) - {label}
        )
        expected.append((nearest_dist - intra_dist) / max(intra_dist, nearest_dist))
    df = create_df(
        spark, zip(labels.tolist(), *points.T.tolist()), "g int, x double, y double"
    )

    result_df = silhouette_scores(df, ["x", "y"], "g").select("silhouette")

    assert [score for (score,) in to_tuples(result_df)] == pytest.approx(
        [*expected, 0.0]
    )


def test_mean_silhouette_matches_mllib_evaluator(spark):
    points = [(0, 0), (0, 1), (0, 3), (1, 10), (1, 12), (2, 30)]
    df = create_df(spark, points, "prediction int, x int")
    features_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    score = silhouette(df, ["x"], "prediction")
    assert score == pytest.approx(ClusteringEvaluator().evaluate(features_df))
    assert score == pytest.approx(0.791235)
    assert silhouette(df.filter("prediction = 0"), ["x"], "prediction") is None


def test_baselines_have_zero_accuracy_without_training_rows(spark):
    holdout_id = next(f"r{n}" for n in range(99) if draw("split", f"r{n}") >= 0.8)
    result_df = rating_baselines(
        filter_valid_reviews(create_reviews_df(spark, [make_review(holdout_id)]))
    )
    assert to_tuples(result_df.drop("baseline")) == [(1, 0, 0.0)] * 3


def test_param_grid_sorts_candidates_ascending():
    grid = param_grid(trees=[100, 50, 50], depth=[10, 5])
    assert [tuple(params.values()) for params in grid] == [
        (50, 5),
        (50, 10),
        (100, 5),
        (100, 10),
    ]
    with pytest.raises(ValueError, match="at least one value"):
        param_grid(trees=[])


@pytest.mark.parametrize(
    ("higher_is_better", "scores", "winner"),
    [
        (True, [0.2, 0.9, 0.9], 5),
        (False, [0.2, 0.1, 0.1], 5),
        (True, [None, None, -0.5], 8),
        (False, [None, None, None], 3),
    ],
)
def test_search_selects_first_candidate_with_best_score(
    higher_is_better, scores, winner
):
    search = SearchResult("score", param_grid(k=[3, 5, 8]), scores, higher_is_better)
    assert [row["k"] for row in search.report() if row["selected"]] == [winner]
