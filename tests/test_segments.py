import math
from collections import Counter

import numpy as np
import pytest

from starsift.jobs.outputs import SCALED_USER_SEGMENTS, USER_SEGMENTS
from starsift.models.centres import run_kmeans
from starsift.models.segments import (
    assign_segments,
    fit_segments,
    search_segment_counts,
)
from starsift.operators.users import SCALED_USER_FEATURES, USER_FEATURES
from starsift.plans import users
from starsift.plans.shared_sql import usable
from starsift.plans.streams_sql import UPDATED_PROFILES
from starsift.plans.users_sql import SCALED_PROFILES, USER_PROFILES
from starsift.plans.workspace import Workspace
from tests.support import assert_same_rows, draw, create_df, run_sql, to_tuples

PROFILE_SCHEMA = "user_id string, review_count bigint, avg_rating_given double, avg_review_length double"


def assign_nearest_centres(points, centres):
    return (
        ((points[:, None] - np.asarray(centres)[None]) ** 2).sum(axis=2).argmin(axis=1)
    )


def assert_well_clustered(assignments, features, max_spread):
    points = assignments[list(features)].to_numpy(float)
    means = assignments.groupby("segment")[list(features)].mean()
    assert (
        means.index[assign_nearest_centres(points, means)] == assignments.segment
    ).mean() >= 0.95
    within_cluster_sse = (
        (points - means.loc[assignments.segment].to_numpy()) ** 2
    ).sum()
    assert (
        within_cluster_sse <= max_spread * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.fixture(scope="module")
def planted():
    noise = np.random.default_rng(6).normal(0, 5, 300)
    return [
        (f"{n % 3}-{n}", 1 + n % 4, 3.0, 100 + 500 * (n % 3) + noise[n])
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def segmented(spark, training_dir):
    return users.segment_users(spark, training_dir)


def test_selects_k_and_recovers_synthetic_clusters(spark, planted):
    profiles = create_df(spark, planted, PROFILE_SCHEMA)
    assert search_segment_counts(profiles).best == {"k": 3}
    assignments = assign_segments(fit_segments(profiles, 3), profiles).collect()
    pairs = {(row.user_id[0], row.segment) for row in assignments}
    assert len(pairs) == len({segment for _, segment in pairs}) == 3


def test_initialisation_yields_k_centres_despite_outliers(spark, planted):
    outliers = [("robot", 10**10, 5.0, 10.0), (None, 10**7, 3.0, 300.0)]
    profiles = create_df(spark, planted + outliers, PROFILE_SCHEMA)
    assert len(fit_segments(profiles, 5).stages[-1].clusterCenters()) == 5


def test_handles_fewer_distinct_profiles_than_segments(spark):
    profiles = create_df(
        spark, [("a", 1, 5.0, 9.0), ("b", 1, 5.0, 9.0)], PROFILE_SCHEMA
    )
    assignments = assign_segments(fit_segments(profiles, 3), profiles)
    assert to_tuples(assignments.select("segment")) == [(0,), (0,)]


def test_assigns_every_user_to_a_compact_segment(training_dir, segmented):
    assert_same_rows(segmented.drop("segment"), run_sql(training_dir, USER_PROFILES))
    assert_well_clustered(segmented.toPandas(), USER_FEATURES, max_spread=0.5)


def test_scaled_segments_are_compact_and_saved_model_includes_scaling(
    spark, training_dir
):
    assignments = users.segment_users_scaled(spark, training_dir)
    assert_same_rows(
        assignments.drop("segment"), run_sql(training_dir, SCALED_PROFILES)
    )
    assert_well_clustered(assignments.toPandas(), SCALED_USER_FEATURES, max_spread=0.8)

    saved_model = Workspace(spark, training_dir).outputs().model(SCALED_USER_SEGMENTS)
    predicate = "user_id < 'k'"
    predictions = saved_model.transform(
        users.user_profiles(spark, training_dir).where(predicate)
    )
    assert_same_rows(
        predictions.select(*assignments.columns), assignments.where(predicate)
    )


def test_search_selects_same_k_as_segmentation_job(spark, training_dir, segmented):
    trials = users.segment_count_search(spark, training_dir).collect()
    is_validation = [draw("tune", row.user_id) >= 0.8 for row in segmented.collect()]
    split_sizes = (is_validation.count(False), is_validation.count(True))
    assert [tuple(trial)[:3] for trial in trials] == [
        (k, *split_sizes) for k in (3, 5, 8)
    ]
    (best_trial,) = [trial for trial in trials if trial.selected]
    assert 0.7 < best_trial.silhouette == max(trial.silhouette for trial in trials) <= 1
    assert (
        best_trial.k
        == Workspace(spark, training_dir).outputs().report(USER_SEGMENTS)["k"]
    )


def test_segment_view_and_sizes_match_assignments(spark, training_dir, segmented):
    assignments = segmented.toPandas()
    head = assignments.sort_values("user_id").head(10)[["user_id", "segment"]]
    assert to_tuples(users.view_user_segments(spark, training_dir)) == to_tuples(
        head.to_numpy()
    )

    total = len(assignments)
    expected = [
        (
            segment,
            len(group),
            len(group) / total,
            total,
            *group[list(USER_FEATURES)].mean(),
        )
        for segment, group in assignments.groupby("segment")
    ]
    assert_same_rows(users.segment_sizes(spark, training_dir), expected)


def test_assigns_active_users_to_nearest_saved_centre(spark, training_dir):
    assignments = users.assign_user_segments(spark, training_dir)
    sql = f"""SELECT p.* FROM ({UPDATED_PROFILES}) p SEMI JOIN {usable("review_arrivals")} a
                 ON p.user_id IS NOT DISTINCT FROM a.user_id"""
    assert_same_rows(
        assignments.select("user_id", *USER_FEATURES), run_sql(training_dir, sql)
    )

    root = Workspace(spark, training_dir).outputs()
    saved_segments = dict(to_tuples(root.table(USER_SEGMENTS)))
    centres = root.model(USER_SEGMENTS).stages[-1].clusterCenters()
    for row in assignments.collect():
        assert row.is_new == (row.user_id not in saved_segments)
        assert row.previous_segment == saved_segments.get(row.user_id)
        assert (
            row.segment
            == assign_nearest_centres(
                np.array([[row[name] for name in USER_FEATURES]]), centres
            )[0]
        )


def test_transition_counts_match_assignments(spark, awkward_dir):
    assignments = users.assign_user_segments(spark, awkward_dir).collect()
    source_counts = Counter(row.previous_segment for row in assignments)
    transitions = Counter((row.previous_segment, row.segment) for row in assignments)
    assert None in source_counts
    assert_same_rows(
        users.segment_transitions(spark, awkward_dir),
        [
            (*pair, count, count / source_counts[pair[0]])
            for pair, count in transitions.items()
        ],
    )


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir", "single_row_dir"])
def test_refined_centres_match_numpy_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    profiles = [row[1:] for row in to_tuples(run_sql(data_dir, USER_PROFILES))]
    points = np.array(
        sorted(profiles, key=lambda point: (point[2], point[0], point[1]))
    )
    centres = points[[math.ceil(len(points) * sixths / 6) - 1 for sixths in (1, 3, 5)]]
    iterations, max_shift = 0, math.inf
    while iterations < 20 and max_shift > 1e-4:
        clusters = [
            points[assign_nearest_centres(points, centres) == index]
            for index in range(3)
        ]
        means = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(clusters, centres)]
        )
        max_shift, centres = np.linalg.norm(means - centres, axis=1).max(), means
        iterations += 1

    expected = [
        (n, *centres[n].tolist(), len(clusters[n]), iterations) for n in range(3)
    ]
    assert_same_rows(users.refine_user_centres(spark, data_dir), expected)


def test_empty_cluster_keeps_previous_centre(spark):
    df = create_df(spark, [(0.1,)] * 7 + [(9.0,)] * 3, "x double")
    centres = run_kmeans(df, ["x"], ["x"])
    assert (centres.positions, centres.sizes) == ([[0.1], [0.1], [9.0]], [7, 0, 3])
