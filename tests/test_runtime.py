from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift import runtime
from tests.support import to_tuples


def session_stub(master, conf):
    """Return a minimal SparkSession stub so that tests do not need a real cluster."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(session_stub("yarn", {}))


def test_shared_folder_reuses_temp_dir_in_local_mode():
    session = session_stub("local[2]", {})
    shared_dir = runtime.shared_folder(session)
    assert Path(shared_dir).is_dir()
    assert runtime.shared_folder(session) == shared_dir


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (runtime.scratch_folder(spark, "x") for _ in range(2))
    assert first != second
    assert first.startswith(runtime.shared_folder(spark))


def test_cached_unpersists_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), runtime.cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_nested_cached_block_preserves_outer_cache(spark):
    with runtime.cached(spark.range(9)) as df:
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        runtime.collect_at_most(spark.range(4), 3, "things")


def test_create_small_dataframe_preserves_types_and_nulls(spark):
    df = runtime.create_small_dataframe(
        spark, [{"a": 1, "b": None}, {"b": 0.5, "a": 2}], "a int, b double"
    )
    assert df.dtypes == [("a", "int"), ("b", "double")]
    assert to_tuples(df) == [(1, None), (2, 0.5)]


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert runtime.ensure_min_partitions(df) is df


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
