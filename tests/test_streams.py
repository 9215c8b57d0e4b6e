"""Test that streams match batch results regardless of batch size, arrival order and restarts."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs.clean import clean_and_write_reviews
from starsift.jobs.outputs import CLEANED
from starsift.jobs.rating import predict_ratings
from starsift.models.rating import predict_stars
from starsift.operators.cleaning import filter_valid_reviews
from starsift.plans import streams_sql
from starsift.schema import ARRIVAL_SCHEMA
from starsift.sources.dataset import Dataset
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.landing import land_lines
from starsift.streaming import feeds, sinks
from starsift.streaming.feeds import replay_arrivals
from starsift.streaming.launch import start_stream
from starsift.streaming.sinks import STATE_DEFAULTS, StreamOptions
from starsift.streaming.tables import track_monthly_stats
from tests.support import (
    make_arrival,
    assert_same_rows,
    run_sql,
    to_tuples,
    write_parquet,
)

EXPECTED_SQL = {
    "monthly-stats": streams_sql.ARRIVAL_MONTHLY_STATS,
    "user-profiles": streams_sql.UPDATED_PROFILES,
    "daily-volume": streams_sql.DAILY_VOLUME,
    "latest": streams_sql.LATEST_REVIEWS,
}


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def history(spark, root, awkward_dir):
    clean_and_write_reviews(
        Dataset(spark, awkward_dir).reviews(), root.table_path(CLEANED)
    )
    return root


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    return feed_dir


def write_arrivals_file(feed_dir, rows):
    write_parquet(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet", rows, ARRIVAL_SCHEMA
    )


def run_stream_to_completion(name, feed_dir, root):
    return start_stream(
        name, str(feed_dir), root, 1, StreamOptions(compact_share=0.005)
    ).finish()


def run_stream_with_restart(name, feed_dir, root, data_dir):
    """Stream arrivals newest first in three unevenly sized files, restarting after the second."""
    rows = pq.read_table(f"{data_dir}/review_arrivals.parquet").to_pylist()
    rows.sort(key=lambda row: row["arrived_at"], reverse=True)
    write_arrivals_file(feed_dir, rows[:1])
    write_arrivals_file(feed_dir, rows[1:60])
    run_stream_to_completion(name, feed_dir, root)
    write_arrivals_file(feed_dir, rows[60:])
    return run_stream_to_completion(name, feed_dir, root)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_resumed_stream_matches_batch_result(history, feed, awkward_dir, name):
    actual = run_stream_with_restart(name, feed, history, awkward_dir)
    assert_same_rows(actual, run_sql(awkward_dir, EXPECTED_SQL[name]))
    assert_same_rows(history.table(f"streams/{name}"), actual)


def test_resumed_predictions_match_batch_scoring(spark, history, feed, awkward_dir):
    model = predict_ratings(history).model
    expected = predict_stars(
        model, filter_valid_reviews(Dataset(spark, awkward_dir).arrivals())
    )
    actual = run_stream_with_restart("predictions", feed, history, awkward_dir).drop(
        "arrival_day"
    )
    assert_same_rows(actual, expected.select(*actual.columns))


def test_landed_files_are_cleaned_exactly_once(spark, history, feed, awkward_dir):
    lines = Dataset(spark, awkward_dir).lines()
    assert run_stream_to_completion("clean", feed, history).isEmpty()
    land_lines(lines.filter("file_name < 'a'"), str(feed))
    run_stream_to_completion("clean", feed, history)
    land_lines(lines, str(feed), skip_landed=True)
    actual = run_stream_to_completion("clean", feed, history)
    assert_same_rows(actual, run_sql(awkward_dir, streams_sql.CLEANED_LINES))
    assert_same_rows(history.table("streams/clean"), actual)


@pytest.mark.parametrize("step", ["upsert", "compact"])
def test_crash_before_or_after_write_does_not_double_count(
    root, feed, monkeypatch, step
):
    write_arrivals_file(feed, [make_arrival(1, "2022-01-01", stars=1.0)])
    run_stream_to_completion("monthly-stats", feed, root)
    write_arrivals_file(feed, [make_arrival(2, "2022-01-02", stars=4.0)])

    def simulate_crash(*args, **kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, step, simulate_crash)
        run_stream_to_completion("monthly-stats", feed, root)

    assert to_tuples(run_stream_to_completion("monthly-stats", feed, root)) == [
        ("b", 2020, 1, 2.5, 2)
    ]


def test_late_and_misdated_rows_are_quarantined_with_reason(spark, root, feed):
    dates = [
        "2022-01-10",
        "2022-01-03 00:00:00",
        "2022-01-02 23:59:59",
        "2022-01-11",
        "junk",
        None,
    ]
    write_arrivals_file(
        feed,
        [
            make_arrival(n, "2022-01-10 23:00", date=date)
            for n, date in enumerate(dates)
        ],
    )
    for _ in range(2):
        run_stream_to_completion("daily-volume", feed, root)
    quarantined_df = spark.read.parquet(
        root.table_path("streams/daily-volume-set-aside")
    )
    assert_same_rows(
        quarantined_df.select("arrival_id", "reason"),
        [(2, "late"), (3, "misdated"), (4, "misdated"), (5, "misdated")],
    )


def test_running_stream_updates_table_after_each_file(root, feed, tmp_path):
    options = StreamOptions(interval="100 milliseconds")
    stream = start_stream("latest", str(feed), root, options=options)
    try:
        for version, stars in enumerate([2.0, 4.0], start=1):
            staged = tmp_path / f"{version}.parquet"
            write_parquet(
                staged,
                [make_arrival(version, "2022-01-01", stars=stars)],
                ARRIVAL_SCHEMA,
            )
            staged.rename(feed / staged.name)
            deadline = time.monotonic() + 60
            table = KeyedTable(
                root.spark, root.table_path("streams/latest"), ["review_id"]
            )
            while table.version() < version and time.monotonic() < deadline:
                time.sleep(0.1)
            assert to_tuples(stream.read().select("stars", "delivery_count")) == [
                (stars, version)
            ]
    finally:
        stream.queries[0].stop()


def test_replay_runs_multiple_batches_and_restores_session_state(
    spark, small_dir, tmp_path
):
    arrivals = replay_arrivals(spark, Dataset(spark, small_dir).path("review_arrivals"))
    stream = track_monthly_stats(arrivals, str(tmp_path))
    stream.finish()
    assert stream.queries[0].lastProgress.batchId == 2
    assert [spark.conf.get(key, None) for key in STATE_DEFAULTS] == [None] * len(
        STATE_DEFAULTS
    )
    assert spark.streams.active == []


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "arrivals")
    Dataset(spark, awkward_dir).arrivals().repartition(5).write.parquet(table_path)
    stream = track_monthly_stats(
        replay_arrivals(spark, table_path), str(tmp_path / "monthly")
    )
    assert_same_rows(
        stream.finish(), run_sql(awkward_dir, EXPECTED_SQL["monthly-stats"])
    )
    progress = stream.queries[0].lastProgress
    assert progress.batchId == 2
    assert table_path in progress.sources[0].description


def test_state_partitions_and_batches_scale_with_input(
    spark, small_dir, tmp_path, monkeypatch
):
    path = Dataset(spark, small_dir).path("review_arrivals")
    monkeypatch.setattr(sinks, "STATE_PARTITION_BYTES", 1)
    assert (
        sinks.estimate_state_partitions(spark, path, path)
        == 2 * Path(path).stat().st_size
    )
    monkeypatch.setattr(feeds, "REPLAY_BATCH_BYTES", Path(path).stat().st_size / 4.5)
    stream = track_monthly_stats(replay_arrivals(spark, path), str(tmp_path))
    stream.finish()
    assert stream.queries[0].lastProgress.batchId == 4


def test_profile_stream_raises_if_history_was_rewritten(
    spark, history, feed, small_dir
):
    write_arrivals_file(feed, [make_arrival(1, "2022-01-01")])
    run_stream_to_completion("user-profiles", feed, history)
    clean_and_write_reviews(
        Dataset(spark, small_dir).reviews(), history.table_path(CLEANED)
    )
    with pytest.raises(ValueError, match="cleaned again"):
        run_stream_to_completion("user-profiles", feed, history)
