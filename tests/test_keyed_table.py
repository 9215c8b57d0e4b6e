import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, lit, raise_error

from starsift.sources import keyed_table
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import read_table, write_table
from tests.support import assert_same_rows, create_df

BASE_ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)]


def rows(spark, *pairs):
    return create_df(spark, pairs, "key string, value int").coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(rows(spark, *BASE_ROWS), path)
    return KeyedTable(spark, path, ["key"])


def test_upsert_replaces_all_rows_with_matching_key(spark, table):
    table.upsert(rows(spark, ("a", 10), (None, 40), ("c", 60)))
    assert_same_rows(
        table.read(), [("a", 10), ("b", 3), (None, 40), ("", 5), ("c", 60)]
    )
    assert_same_rows(table.read(version=0), BASE_ROWS)


def test_upsert_does_not_rewrite_base_files(spark, table):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(table.path).glob("*.parquet")
        }

    mtimes_before = get_file_mtimes()
    table.upsert(rows(spark, ("a", 10)))
    assert get_file_mtimes() == mtimes_before


def test_difference_returns_removed_and_added_rows(spark, table):
    table.upsert(rows(spark, ("a", 10), ("c", 60)))
    table.upsert(rows(spark, ("c", 61), ("b", None)), delete_when=isnull("value"))
    removed_df, added_df = table.difference(0, 2)
    assert_same_rows(removed_df, [("a", 1), ("a", 2), ("b", 3)])
    assert_same_rows(added_df, [("a", 10), ("c", 61)])


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, table):
    failing_df = spark.range(1).select(
        lit("a").alias("key"), raise_error("stop").cast("int")
    )
    with pytest.raises(PySparkException, match="stop"):
        table.upsert(failing_df.toDF("key", "value"))
    assert table.version() == 0
    assert_same_rows(table.read(), BASE_ROWS)

    assert table.upsert(rows(spark, ("b", 30))) == 1
    assert_same_rows(table.read().filter("key = 'b'"), [("b", 30)])


def test_only_latest_version_can_be_rewritten(spark, table):
    for version in (1, 2, 2):
        table.upsert(rows(spark, ("c", version)), version=version)
    with pytest.raises(ValueError, match="at version 2"):
        table.upsert(rows(spark, ("c", 9)), version=1)
    assert_same_rows(table.read(), [*BASE_ROWS, ("c", 2)])


def test_overwrite_discards_previous_upserts(spark, table):
    table.upsert(rows(spark, ("a", 10)))
    write_table(rows(spark, ("a", 7)), table.path)
    assert_same_rows(table.read(), [("a", 7)])


def test_upserts_deletes_and_compactions_match_reference_dict(spark, tmp_path):
    rng, expected = random.Random(3), {}
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for _ in range(7):
        keys = rng.sample([None, *"abcdef"], 4)
        batch = {
            key: rng.choice([None, rng.randrange(99), rng.randrange(99)])
            for key in keys
        }
        table.upsert(rows(spark, *batch.items()), delete_when=isnull("value"))
        table.compact(share=0.01)
        table.discard_superseded()
        expected = {
            key: value
            for key, value in {**expected, **batch}.items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())


def test_writer_discards_only_its_own_superseded_versions(spark, table):
    table.upsert(rows(spark, ("c", 1)))
    second_writer = KeyedTable(spark, table.path, ["key"])
    for value in (2, 3, 4):
        second_writer.upsert(rows(spark, ("c", value)))
        assert second_writer.compact(share=0)
        second_writer.discard_superseded()

    def list_suffixes(subdir):
        return sorted(path.name[-1] for path in Path(table.path, subdir).iterdir())

    assert list_suffixes("_changes") == ["1", "4"]
    assert list_suffixes("_snapshots") == ["a", "b"]
    assert not second_writer.compact(share=0)
    assert_same_rows(table.read(), [*BASE_ROWS, ("c", 4)])


def test_snapshot_count_is_bounded_across_writers(spark, table):
    for value in range(4):
        writer = KeyedTable(spark, table.path, ["key"])
        writer.upsert(rows(spark, ("c", value)))
        assert writer.compact(share=0)
    assert len(list(Path(table.path, "_snapshots").iterdir())) == 2
    assert_same_rows(KeyedTable.open(spark, table.path).read(), [*BASE_ROWS, ("c", 3)])
    assert_same_rows(table.read(version=1), [*BASE_ROWS, ("c", 0)])


def test_compaction_is_triggered_by_change_size(spark, table, monkeypatch):
    for value in range(20):
        table.upsert(rows(spark, ("c", value)))
    assert not table.compact()
    monkeypatch.setattr(keyed_table, "MIN_TABLE_BYTES", 0)
    monkeypatch.setattr(keyed_table, "MIN_VERSION_BYTES", 0)
    assert not table.compact(share=100)
    assert table.compact(share=10)


def test_read_table_requires_success_marker(spark, table):
    Path(table.path, "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="No complete table"):
        read_table(spark, table.path)
