"""Queries for user profiles and segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit

from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs import segments as segment_jobs
from starsift.jobs.outputs import USER_SEGMENTS
from starsift.jobs.view import view_segments
from starsift.models.centres import run_kmeans
from starsift.models.evaluation import silhouette_by_group
from starsift.models.segments import (
    describe_segments,
    search_segment_counts,
    segment_moves,
)
from starsift.models.training import validation_split
from starsift.operators import users
from starsift.operators.users import USER_FEATURES, USER_KEY
from starsift.plans.workspace import Workspace
from starsift.runtime import cut_lineage, create_small_dataframe


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's review count, mean rating and mean review length."""
    return users.user_profiles(Workspace(spark, data_dir).cleaned())


def scaled_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user profiles with features standardised to z-scores."""
    return users.scale_profiles(user_profiles(spark, data_dir))


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of reviews per user, with mean rating and length at each level."""
    return users.activity_distribution(user_profiles(spark, data_dir))


def rating_group_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouette scores of users grouped by floored mean rating, a clustering baseline."""
    profiles_df = cut_lineage(user_profiles(spark, data_dir).select(*USER_FEATURES))
    grouped_df = profiles_df.withColumn(
        "rating_group", floor("avg_rating_given").cast("int")
    )
    scores_df = silhouette_by_group(grouped_df, USER_FEATURES, "rating_group")
    return scores_df.withColumnRenamed("size", "user_count")


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each user's profile and segment."""
    root = Workspace(spark, data_dir).outputs_with_cleaned()
    return segment_jobs.segment_users(root).predictions


def segment_users_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job on scaled features and return each user's z-scores and segment."""
    root = Workspace(spark, data_dir).outputs_with_cleaned()
    return segment_jobs.segment_users(root, scaled=True).predictions


def segment_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation silhouette scores for 3, 5 and 8 segments and flag the best."""
    profiles_df = cut_lineage(user_profiles(spark, data_dir))
    fit_df, validation_df = validation_split(profiles_df, USER_KEY, DEFAULT_SEED)
    split_sizes = {
        "fit_users": fit_df.count(),
        "validation_users": validation_df.count(),
    }
    return create_small_dataframe(
        spark,
        [
            {**trial, **split_sizes}
            for trial in search_segment_counts(profiles_df).report()
        ],
        "k int, fit_users bigint, validation_users bigint, silhouette double, selected boolean",
    )


def refine_user_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three k-means centroids, initialised from users with short, medium and long reviews."""
    sort_cols = ["avg_review_length", "review_count", "avg_rating_given"]
    centroids = run_kmeans(user_profiles(spark, data_dir), USER_FEATURES, sort_cols)
    columns = ("centre_review_count", "centre_rating", "centre_length")
    rows = [
        {"segment": segment, **dict(zip(columns, centroid)), "user_count": size}
        for segment, (centroid, size) in enumerate(
            zip(centroids.positions, centroids.sizes)
        )
    ]
    schema = ", ".join(
        ["segment int", *[f"{col} double" for col in columns], "user_count bigint"]
    )
    return create_small_dataframe(spark, rows, schema).withColumn(
        "rounds", lit(centroids.iterations)
    )


def view_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored segment assignments."""
    root = Workspace(spark, data_dir).outputs_with(USER_SEGMENTS, segment_users)
    return view_segments(spark, root.table_path(USER_SEGMENTS))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean feature values of each stored segment."""
    root = Workspace(spark, data_dir).outputs_with(USER_SEGMENTS, segment_users)
    return describe_segments(
        users.user_profiles(root.cleaned().read()), root.table(USER_SEGMENTS)
    )


def assign_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's prediction and stored segment for users with incoming reviews."""
    workspace = Workspace(spark, data_dir)
    root = workspace.outputs_with(USER_SEGMENTS, segment_users)
    return segment_jobs.assign_active_users(root, workspace.arrivals())


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with incoming reviews whose segment is unchanged, changed or newly assigned."""
    return segment_moves(assign_user_segments(spark, data_dir))
