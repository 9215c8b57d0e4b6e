"""User segmentation job, and segment assignment for recently active users using its saved model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs.merge import get_history_length_cap
from starsift.jobs.outputs import (
    SCALED_USER_SEGMENTS,
    USER_SEGMENTS,
    JobResult,
    OutputRoot,
)
from starsift.models.segments import (
    SEGMENT_COUNTS,
    assign_segments,
    fit_segments,
    search_segment_counts,
)
from starsift.models.training import PARALLEL_FITS, is_fitted
from starsift.operators.cleaning import clean_with_cap
from starsift.operators.joins import join_null_safe
from starsift.operators.users import (
    SCALED_NAMES,
    SCALED_USER_FEATURES,
    USER_FEATURES,
    USER_KEY,
    active_user_profiles,
    fit_scaler,
    user_profiles,
)
from starsift.runtime import cut_lineage


def segment_users(
    root: OutputRoot,
    segment_counts: Sequence[int] = SEGMENT_COUNTS,
    scaled: bool = False,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FITS,
) -> JobResult:
    """Cluster all users in the stored cleaned reviews; save the model and segment assignments.

    The segment count with the best validation silhouette score is used to refit on all users and
    is reported as ``k``. Without scaling, review length dominates the distances. With ``scaled``,
    the three features have equal weight, the scaler is the first stage of the saved pipeline,
    and the outputs are stored under a separate name.
    """
    profiles_df = cut_lineage(user_profiles(root.cleaned().read()))
    scaler_stages = [fit_scaler(profiles_df, SCALED_NAMES)] if scaled else []
    feature_cols = SCALED_USER_FEATURES if scaled else USER_FEATURES
    features_df = (
        PipelineModel(scaler_stages)
        .transform(profiles_df)
        .select(*USER_KEY, *feature_cols)
    )

    search = search_segment_counts(
        features_df, segment_counts, feature_cols, seed, parallelism
    )
    cluster_model = fit_segments(features_df, search.best["k"], feature_cols, seed)
    assignments_df = assign_segments(cluster_model, features_df)

    name = _get_output_name(scaled)
    model = PipelineModel([*scaler_stages, *cluster_model.stages])
    root.publish(name, model, assignments_df.select(*USER_KEY, "segment"))
    report = {"fitted": is_fitted(model), **search.best, "candidates": search.report()}
    return JobResult(model, assignments_df, root.record(name, report))


def assign_active_users(
    root: OutputRoot, new_reviews_df: DataFrame, scaled: bool = False
) -> DataFrame:
    """Return the predicted and previously stored segment for each user in ``new_reviews_df``.

    Profiles combine stored and new reviews, so call this before merging the new reviews to avoid
    double counting. The saved model is used without refitting.
    """
    name = _get_output_name(scaled)
    cleaned = root.cleaned()
    profiles_df = active_user_profiles(
        cleaned.read(), clean_with_cap(new_reviews_df, get_history_length_cap(cleaned))
    )
    previous_df = root.table(name).withColumnRenamed("segment", "previous_segment")
    return assign_segments(
        root.model(name), join_null_safe(profiles_df, previous_df, USER_KEY, "left")
    )


def _get_output_name(scaled: bool) -> str:
    return SCALED_USER_SEGMENTS if scaled else USER_SEGMENTS
