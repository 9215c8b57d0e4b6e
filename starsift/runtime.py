"""Spark session utilities: scratch directories, checkpointing, caching and bounded collects."""

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline

import starsift
from starsift.functions.literals import complex_literal

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_TOKEN = uuid.uuid4().hex[:8]


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster without it is
    an error, because a machine-local folder would disappear with its executor.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
        return context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/starsift-{spark.sparkContext.applicationId}-{_PROCESS_TOKEN}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit, unless the caller has already cached it."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_at_most(frame: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {what}, found more")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows and a DDL ``schema`` without starting Python workers."""
    rows_literal = complex_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition for CPU-heavy work if ``df`` would otherwise use at most half the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def run_concurrently(
    spark: SparkSession,
    tasks: Sequence[Callable[[], T]],
    parallelism: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=parallelism or max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@cache
def ship_library(context: SparkContext) -> None:
    """Zip this package and distribute it to all executors, including those added later."""
    package_dir = Path(starsift.__file__).parent
    if not package_dir.is_dir():
        return
    zip_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"starsift-{uuid.uuid4().hex}.zip"
    )
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    context.addPyFile(str(zip_path))
