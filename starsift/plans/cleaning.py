"""Queries that validate, clean, union, sample and upsert reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from starsift.jobs.clean import clean_and_write_reviews
from starsift.jobs.merge import merge_arrivals, replace_history
from starsift.jobs.outputs import CLEANED
from starsift.operators import quality
from starsift.operators.cleaning import cap_outliers, clean_with_cap, length_cap
from starsift.operators.rows import union_batches
from starsift.operators.sampling import REVIEW_KEY, is_held_out, sample_rows
from starsift.plans.workspace import Workspace
from starsift.schema import VOTE_COLUMNS


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews that fail each key, range and date validation rule."""
    return quality.validate_reviews(Workspace(spark, data_dir).reviews())


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the historical reviews, then write and return the table that the model jobs read."""
    workspace = Workspace(spark, data_dir)
    return clean_and_write_reviews(
        workspace.reviews(), workspace.outputs().table_path(CLEANED)
    )


def cap_vote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's votes, with every vote column capped at its 99th percentile."""
    votes = Workspace(spark, data_dir).usable().select("review_id", *VOTE_COLUMNS)
    return cap_outliers(votes, VOTE_COLUMNS)


def union_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical and incoming reviews without cleaning them."""
    workspace = Workspace(spark, data_dir)
    return union_batches([workspace.reviews(), workspace.arrivals()])


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the cleaned reviews."""
    return sample_rows(Workspace(spark, data_dir).cleaned(), REVIEW_KEY)


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned review as train or test using a deterministic 80/20 split."""
    split_name = (
        when(is_held_out(REVIEW_KEY), "test").otherwise("train").alias("split_name")
    )
    return Workspace(spark, data_dir).usable().select("review_id", "stars", split_name)


def upsert_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned history, upsert the incoming reviews and return the merged table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.new_outputs("merge").cleaned()
    cap = length_cap(workspace.usable())
    replace_history(clean_with_cap(workspace.reviews(), cap), cap, table.path)
    return merge_arrivals(table, workspace.arrivals())
