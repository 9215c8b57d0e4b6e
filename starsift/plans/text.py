"""Queries for review text analysis."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches, terms
from starsift.operators.sampling import REVIEW_KEY, split_rows
from starsift.plans.workspace import Workspace


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercase tokens, with and without stop words."""
    workspace = Workspace(spark, data_dir)
    return terms.tokenize(
        workspace.documents("review_id"), workspace.term_rules()
    ).drop("text")


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms with their counts and inverse document frequencies."""
    workspace = Workspace(spark, data_dir)
    return terms.vocabulary_table(workspace.documents(), workspace.term_rules())


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and TF-IDF weight of each vocabulary term in each review."""
    workspace = Workspace(spark, data_dir)
    documents_df = workspace.documents("review_id")
    rules = workspace.term_rules()
    weights_df = terms.tf_idf(
        documents_df, terms.fit_vocabulary(documents_df, rules), rules
    )
    return weights_df.select("review_id", "term", "term_index", "term_count", "weight")


def heldout_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse term counts and the out-of-vocabulary token count for each test review.

    The vocabulary is fitted on the training set.
    """
    workspace = Workspace(spark, data_dir)
    rules = workspace.term_rules()
    train_df, test_df = split_rows(workspace.documents("review_id"), REVIEW_KEY)
    return terms.vocabulary_coverage(
        test_df, terms.fit_vocabulary(train_df, rules), rules
    ).drop("text")


def term_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vocabulary term's rating distribution with the overall distribution."""
    workspace = Workspace(spark, data_dir)
    return terms.term_rating_profile(
        workspace.documents("stars"), workspace.term_rules()
    )


def business_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by total TF-IDF weight for each business."""
    workspace = Workspace(spark, data_dir)
    return terms.top_terms_per_business(
        workspace.documents("business_id"), workspace.term_rules()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that make up at least 0.1% of all tokens, with estimated counts."""
    workspace = Workspace(spark, data_dir)
    return sketches.approx_frequent_terms(workspace.documents(), workspace.term_rules())
