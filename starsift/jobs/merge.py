"""Incrementally update the stored tables with new, late-arriving and edited reviews."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from starsift.jobs.outputs import FORECAST_FEATURES, MONTHLY_STATS, OutputRoot
from starsift.operators.changes import (
    changed_rows,
    latest_versions,
    update_forecast_features,
    update_monthly_stats,
)
from starsift.operators.cleaning import (
    get_applied_cap,
    clean_with_cap,
    with_review_length,
)
from starsift.operators.monthly import MONTH_KEY, forecast_features, monthly_stats
from starsift.operators.sampling import REVIEW_KEY
from starsift.runtime import cut_lineage
from starsift.sources.files import SUCCESS_MARKER, FileSystem
from starsift.sources.keyed_table import COMPACTION_RATIO, KeyedTable
from starsift.sources.tables import write_table

LENGTH_CAP_FILE = "_length_cap.json"
ARRIVAL_ORDER_COLS = ("arrived_at", "arrival_id")


def replace_history(history: DataFrame, cap: float | None, path: str) -> DataFrame:
    """Overwrite ``path`` with the cleaned ``history`` and its length ``cap``, and return the table.

    Upserts to the old table are reapplied with the new cap. They are first backed up to
    ``<path>-merged``, so none are lost if the job is interrupted at any point.
    """
    spark = history.sparkSession
    cleaned_table = KeyedTable(spark, path, REVIEW_KEY)
    backup_table = KeyedTable(spark, f"{path.rstrip('/')}-merged", REVIEW_KEY)
    if (upserted_df := cleaned_table.upserted()) is not None:
        _upsert_newer(backup_table, upserted_df)
    written_df = write_table(history, path)
    FileSystem(spark, path).write_text(f"{path}/{LENGTH_CAP_FILE}", json.dumps(cap))
    if (upserted_df := backup_table.upserted()) is None:
        return written_df
    cleaned_table.upsert(with_review_length(upserted_df, cap))
    return cleaned_table.read().drop("arrived_at")


def get_history_length_cap(cleaned_table: KeyedTable) -> float | None:
    """Return the length cap used to clean the stored history, before any merges.

    The cap is inferred from the rows only if the table was written without a cap file.
    """
    cap_json = FileSystem(cleaned_table.spark, cleaned_table.path).read_text(
        f"{cleaned_table.path}/{LENGTH_CAP_FILE}"
    )
    return (
        json.loads(cap_json)
        if cap_json
        else get_applied_cap(cleaned_table.read(version=0))
    )


def get_history_fingerprint(root: OutputRoot) -> str:
    """A short text that changes when the history is cleaned again, but not with a merge."""
    return root.files.stamp(f"{root.cleaned().path}/{SUCCESS_MARKER}")


def merge_arrivals(cleaned_table: KeyedTable, arrivals: DataFrame) -> DataFrame:
    """Upsert each review's latest valid arrival into the cleaned table, and return the table.

    Only the arrivals are cleaned and written. An upserted row keeps its ``arrival_id`` and
    ``arrived_at`` and is overwritten only by a later arrival, so batches can be replayed or
    processed out of order.
    """
    latest_df = latest_versions(
        clean_with_cap(arrivals, get_history_length_cap(cleaned_table))
    )
    _upsert_newer(cleaned_table, latest_df.drop("delivery_count"))
    return cleaned_table.read().drop("arrived_at")


def refresh_monthly_tables(root: OutputRoot) -> DataFrame:
    """Propagate the cleaned table's upserts to the monthly stats and forecast feature tables.

    Returns the features with a ``row_status`` of ``new``, ``changed`` or ``same`` for the last
    refresh. Both tables are rebuilt from the history if they are missing or older than it.

    Both use the version number of the reviews they reflect. The monthly stats are committed
    last, so an interrupted refresh is recomputed on the next run.
    """
    reviews, monthly_table, features_table = _get_keyed_tables(root)
    source_metadata = {"history": get_history_fingerprint(root)}
    if root.report(MONTHLY_STATS) != source_metadata:
        _rebuild_monthly_tables(reviews, monthly_table, features_table)
        root.record(MONTHLY_STATS, source_metadata)

    for version in sorted({features_table.version(), reviews.version()}):
        if version > monthly_table.version():
            _upsert_monthly_changes(reviews, monthly_table, features_table, version)

    changed_in_last_refresh = col("changed_in") == features_table.version()
    status = when(changed_in_last_refresh, col("row_status")).otherwise("same")
    return features_table.read().withColumn("row_status", status).drop("changed_in")


def compact_tables(root: OutputRoot, share: float = COMPACTION_RATIO) -> None:
    """Compact each of the three tables if its pending upserts have reached ``share`` of its size."""
    for table in _get_keyed_tables(root):
        table.compact(share)


def _upsert_newer(table: KeyedTable, rows: DataFrame) -> None:
    """Upsert the ``rows`` newer than any prior upsert of their key, without reading the history."""
    if (upserted_df := table.upserted()) is not None:
        existing_df = upserted_df.select(
            *REVIEW_KEY, struct(*ARRIVAL_ORDER_COLS).alias("_stored")
        )
        is_newer = isnull("_stored") | (struct(*ARRIVAL_ORDER_COLS) > col("_stored"))
        rows = (
            rows.join(existing_df, list(REVIEW_KEY), "left")
            .filter(is_newer)
            .drop("_stored")
        )
    table.upsert(rows)


def _get_keyed_tables(root: OutputRoot) -> list[KeyedTable]:
    paths = [root.table_path(MONTHLY_STATS), root.table_path(FORECAST_FEATURES)]
    return [
        root.cleaned(),
        *[KeyedTable(root.spark, path, MONTH_KEY) for path in paths],
    ]


def _rebuild_monthly_tables(
    reviews: KeyedTable, monthly_table: KeyedTable, features_table: KeyedTable
) -> None:
    monthly_df = write_table(monthly_stats(reviews.read(version=0)), monthly_table.path)
    tracking_cols = {"row_status": lit("new"), "changed_in": lit(0)}
    write_table(
        forecast_features(monthly_df).withColumns(tracking_cols), features_table.path
    )


def _upsert_monthly_changes(
    reviews: KeyedTable,
    monthly_table: KeyedTable,
    features_table: KeyedTable,
    version: int,
) -> None:
    removed_df, added_df = reviews.difference(monthly_table.version(), version)
    updated_stats = cut_lineage(
        update_monthly_stats(monthly_table.read(), removed_df, added_df)
    )
    is_deleted = isnull("review_count")
    feature_changes = changed_rows(update_forecast_features(updated_stats))
    features_table.upsert(
        feature_changes.withColumn("changed_in", lit(version)), is_deleted, version
    )
    monthly_table.upsert(
        changed_rows(updated_stats).drop("row_status"), is_deleted, version
    )
