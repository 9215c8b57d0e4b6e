"""Queries for the star rating classifier."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import rating as rating_job
from starsift.jobs.outputs import RATING_PREDICTIONS
from starsift.jobs.view import view_ratings
from starsift.models.baselines import rating_baselines
from starsift.models.evaluation import class_report, confusion_matrix
from starsift.models.rating import (
    compare_sample_sizes,
    predict_stars,
    search_rating_models,
    term_importance,
)
from starsift.operators.history import history_features
from starsift.operators.ratings import index_labels
from starsift.operators.sampling import REVIEW_KEY, split_rows
from starsift.plans.workspace import Workspace
from starsift.runtime import create_small_dataframe


def star_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each star rating to a label index, ordered by descending frequency."""
    return index_labels(Workspace(spark, data_dir).usable())


def review_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior review count and mean rating of each review's user and business."""
    return history_features(Workspace(spark, data_dir).usable())


def rating_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test accuracy of three majority-class baselines that ignore the review text."""
    return rating_baselines(Workspace(spark, data_dir).usable())


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating job on all cleaned reviews and return its stored predictions."""
    workspace = Workspace(spark, data_dir)
    return rating_job.predict_ratings(
        workspace.outputs_with_cleaned(), workspace.term_rules()
    ).predictions


def rating_sample_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy after training on a 5% sample and on the full training set."""
    workspace = Workspace(spark, data_dir)
    return compare_sample_sizes(
        workspace.documents("review_id", "stars"), workspace.term_rules()
    )


def rating_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation accuracy for vocabulary sizes of 250 and 1,000 and flag the best."""
    workspace = Workspace(spark, data_dir)
    train_df, _ = split_rows(workspace.documents("review_id", "stars"), REVIEW_KEY)
    search = search_rating_models(
        train_df, workspace.term_rules(), vocabulary_sizes=[250, 1000]
    )
    schema = "vocabulary_size int, num_trees int, accuracy double, selected boolean"
    return create_small_dataframe(spark, search.report(), schema)


def view_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored rating predictions."""
    root = Workspace(spark, data_dir).outputs_with(RATING_PREDICTIONS, predict_ratings)
    return view_ratings(spark, root.table_path(RATING_PREDICTIONS))


def rating_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the stored rating predictions."""
    root = Workspace(spark, data_dir).outputs_with(RATING_PREDICTIONS, predict_ratings)
    classes = root.report(RATING_PREDICTIONS)["classes"]
    return confusion_matrix(root.table(RATING_PREDICTIONS), classes)


def rating_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision and recall for the stored rating predictions."""
    root = Workspace(spark, data_dir).outputs_with(RATING_PREDICTIONS, predict_ratings)
    return class_report(root.table(RATING_PREDICTIONS))


def rating_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's terms by feature importance, with their mean training-set rating."""
    root = Workspace(spark, data_dir).outputs_with(RATING_PREDICTIONS, predict_ratings)
    train_df, _ = split_rows(root.cleaned().read(), REVIEW_KEY)
    return term_importance(root.model(RATING_PREDICTIONS), train_df)


def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to score every incoming review that has text, including unrated ones."""
    workspace = Workspace(spark, data_dir)
    model = workspace.outputs_with(RATING_PREDICTIONS, predict_ratings).model(
        RATING_PREDICTIONS
    )
    predictions_df = predict_stars(model, workspace.arrivals())
    return predictions_df.select("arrival_id", "review_id", "predicted_stars")
