import pytest

from starsift.jobs import merge as merge_job
from starsift.jobs.clean import clean_and_write_reviews
from starsift.jobs.merge import (
    compact_tables,
    get_history_length_cap,
    merge_arrivals,
    refresh_monthly_tables,
)
from starsift.jobs.outputs import CLEANED, MONTHLY_STATS
from starsift.operators.monthly import MONTH_KEY, forecast_features, monthly_stats
from starsift.sources.keyed_table import KeyedTable
from tests.support import (
    make_arrival,
    create_arrivals_df,
    assert_same_rows,
    make_review,
    create_reviews_df,
    to_tuples,
)

HISTORY = [
    make_review(f"m{n}", stars=float(n), date=f"2020-0{n}-01") for n in range(1, 6)
]


@pytest.fixture
def merge(spark, root):
    """Write five monthly reviews for one business and return a function that merges in arrivals."""
    clean_and_write_reviews(create_reviews_df(spark, HISTORY), root.table_path(CLEANED))
    return lambda *rows: merge_arrivals(root.cleaned(), create_arrivals_df(spark, rows))


def refresh_and_verify(root):
    """Refresh, check both stored tables against a full rebuild, and return each month's status."""
    features_df = refresh_monthly_tables(root)
    rebuilt_df = monthly_stats(root.cleaned().read())
    monthly_table = KeyedTable(root.spark, root.table_path(MONTHLY_STATS), MONTH_KEY)
    assert_same_rows(monthly_table.read(), rebuilt_df)
    assert_same_rows(features_df.drop("row_status"), forecast_features(rebuilt_df))
    return dict(to_tuples(features_df.select("month", "row_status")))


def test_merge_keeps_latest_valid_arrival_and_applies_history_length_cap(merge):
    arrivals = [
        make_arrival(9, "2022-01-01", "m1", stars=2.0),
        make_arrival(1, "2022-01-02", "m1", stars=3.0),
        make_arrival(
            2, "2022-01-02", "m1", stars=4.0, text="Far longer than anything before"
        ),
        make_arrival(3, "2022-01-03", "m1", stars=None),
        make_arrival(4, "2022-01-03", None),
    ]
    merged_df = merge(*arrivals)
    updated_df = merged_df.filter("arrival_id IS NOT NULL").select(
        "arrival_id", "stars", "review_length"
    )
    assert to_tuples(updated_df) == [(2, 4, len("Good soup"))]
    assert merged_df.count() == len(HISTORY)
    assert_same_rows(merge(*arrivals), merged_df)


def test_update_changes_its_month_and_next_month_lag_features(root, merge):
    arrivals = [make_arrival(1, "2022-01-01", "m3", stars=1.0, date="2020-03-01")]
    arrivals += [make_arrival(2, "2022-01-01", "new", date="2020-08-01")]
    merge(*arrivals)
    assert refresh_and_verify(root) == {
        2: "same",
        3: "changed",
        4: "changed",
        5: "same",
        8: "new",
    }
    compact_tables(root, share=0)
    merge(*arrivals)
    assert set(refresh_and_verify(root).values()) == {"same"}


def test_refresh_deletes_empty_months(root, merge):
    merge(
        make_arrival(1, "2022-01-01", "m1", business_id="other"),
        make_arrival(2, "2022-01-01", "m4", business_id=None),
    )
    assert refresh_and_verify(root) == {3: "same", 5: "changed"}


def test_refresh_recovers_from_interruption_between_table_writes(
    root, merge, monkeypatch
):
    merge(make_arrival(1, "2022-01-01", "m2", stars=2.0, date="2020-09-01"))
    original_upsert = KeyedTable.upsert

    def interrupt_monthly_upsert(table, *args):
        if table.path.endswith(MONTHLY_STATS):
            raise KeyboardInterrupt
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", interrupt_monthly_upsert)
        refresh_monthly_tables(root)

    merge(make_arrival(2, "2022-01-02", "m2", stars=2.0, date="2020-02-01"))
    assert sorted(refresh_and_verify(root)) == [2, 3, 4, 5]


def test_history_rebuild_triggers_full_refresh_of_monthly_tables(spark, root, merge):
    merge(make_arrival(1, "2022-01-01", "new", date="2020-08-01"))
    refresh_monthly_tables(root)
    clean_and_write_reviews(
        create_reviews_df(spark, HISTORY[:3]), root.table_path(CLEANED)
    )
    assert refresh_and_verify(root) == {2: "same", 3: "same", 8: "new"}


def test_replayed_batch_does_not_overwrite_newer_records(root, merge):
    older = make_arrival(9, "2022-01-01", "m1", stars=2.0), make_arrival(
        5, "2022-01-01", "m2", stars=1.0
    )
    newer = make_arrival(1, "2022-01-02", "m1", stars=5.0), make_arrival(
        6, "2022-01-01", "m2", stars=4.0
    )
    for batch in (older, newer, older):
        merge(*batch)
    current_df = root.table(CLEANED).filter("arrival_id IS NOT NULL")
    assert_same_rows(current_df.select("review_id", "stars"), [("m1", 5), ("m2", 4)])


def test_clean_rerun_preserves_merged_reviews_after_interruption(
    spark, root, merge, monkeypatch
):
    merge(
        make_arrival(1, "2022-01-01", "m1", stars=5.0),
        make_arrival(2, "2022-01-01", "new"),
    )
    history_df = create_reviews_df(
        spark, [make_review("m1", stars=1.0, text="Bad"), make_review("m2", text="Ok")]
    )
    original_write_table = merge_job.write_table

    def write_then_interrupt(df, path):
        original_write_table(df, path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merge_job, "write_table", write_then_interrupt)
        clean_and_write_reviews(history_df, root.table_path(CLEANED))
    clean_and_write_reviews(history_df, root.table_path(CLEANED))
    current_df = root.table(CLEANED).select("review_id", "stars", "review_length")
    assert_same_rows(current_df, [("m1", 5, 3.0), ("m2", 5, 2.0), ("new", 5, 3.0)])


def test_length_cap_is_persisted_with_history(root, merge, monkeypatch):
    monkeypatch.delattr(KeyedTable, "read")
    assert get_history_length_cap(root.cleaned()) == len("Good soup")
