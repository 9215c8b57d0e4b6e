"""Test that named queries reuse stored outputs only when the input is the same."""

from starsift.jobs.outputs import CLEANED
from starsift.plans import cleaning, users
from starsift.plans.workspace import Workspace
from starsift.runtime import shared_folder
from tests.support import make_review, to_tuples, write_dataset


def test_view_reruns_job_when_input_changes(spark, tmp_path):
    for user_id in ("first", "second"):
        data_dir = write_dataset(tmp_path, reviews=[make_review(user_id=user_id)])
        assert to_tuples(users.view_user_segments(spark, data_dir)) == [(user_id, 0)]


def test_rerunning_cleaning_overwrites_shared_table(spark, single_row_dir):
    for _ in range(2):
        cleaning.clean_reviews(spark, single_row_dir)
    root = Workspace(spark, single_row_dir).outputs()
    assert root.path.startswith(shared_folder(spark))
    assert root.table(CLEANED).count() == 1
