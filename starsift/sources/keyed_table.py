"""Merge-on-read upserts and deletes by key for a Parquet table.

Updates are scattered across the table, so copy-on-write would rewrite nearly every file for
each batch. Instead, an upsert writes only its own rows as a numbered version, and reads merge
those changes with an anti join::

    <path>/*.parquet             version 0, as written by write_table (optional)
    <path>/_changes/_version=N   the rows upserted or deleted by version N
    <path>/_snapshots/a, b       full snapshots of two recent versions, overwritten alternately

A version becomes visible only when its Spark write commits, so an interrupted upsert has no
effect.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starsift.operators.joins import join_null_safe
from starsift.sources.files import FileSystem
from starsift.sources.tables import read_table, rebalance, write_table

CHANGES = "_changes"
SNAPSHOTS = "_snapshots"
VERSION = "_version"
DELETED = "_deleted"
KEYS = "_keys.json"

# Compact a table when its pending changes reach this fraction of its size. The minimum sizes
# account for the fixed overhead of opening a version and of running a compaction job.
COMPACTION_RATIO = 0.1
MIN_VERSION_BYTES = 1 << 20
MIN_TABLE_BYTES = 1 << 28


class KeyedTable:
    """A versioned, single-writer table with null-safe key matching."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._files = FileSystem(spark, path)
        self._written: set[int] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the table at ``path`` with its saved key columns (none before the first upsert)."""
        keys_json = FileSystem(spark, path).read_text(f"{path}/{KEYS}")
        return cls(spark, path, json.loads(keys_json or "[]"))

    def version(self) -> int:
        """Return the latest committed version, or 0 before the first upsert."""
        return max(self._versions(), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        base_version, base_path = self._base(version)
        pending_versions = self._changes_between(base_version, version)
        if not pending_versions:
            return read_table(self.spark, base_path)
        changed_keys_df, upserted_df = self._read_changes(pending_versions)
        if not self._files.is_complete(base_path):
            return upserted_df
        unchanged_df = join_null_safe(
            self.spark.read.parquet(base_path), changed_keys_df, self.keys, "anti"
        )
        return unchanged_df.unionByName(upserted_df, allowMissingColumns=True)

    def difference(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the (removed, added) rows between two versions. Updated keys appear in both."""
        changed_keys_df, upserted_df = self._read_changes(
            self._changes_between(from_version, to_version)
        )
        return (
            join_null_safe(self.read(from_version), changed_keys_df, self.keys, "semi"),
            upserted_df,
        )

    def upserted(self) -> DataFrame | None:
        """Return current upserted rows without scanning the base, or None before any upsert."""
        versions = self._versions()
        return self._read_changes(versions)[1] if versions else None

    def upsert(
        self,
        rows: DataFrame,
        delete_when: Column | None = None,
        version: int | None = None,
    ) -> int:
        """Replace all stored rows for each key in ``rows``, which must have one row per key.

        Keys matching ``delete_when`` are deleted instead. Writers that number their own batches
        can pass ``version``; retrying the latest version after an interruption is idempotent.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version < max(current_version, 1):
            raise ValueError(
                f"{self.path} is at version {current_version}; cannot write {version}"
            )
        is_deleted = (
            lit(False) if delete_when is None else coalesce(delete_when, lit(False))
        )
        if not current_version:
            self._files.write_text(f"{self.path}/{KEYS}", json.dumps(self.keys))
        write_table(rows.withColumn(DELETED, is_deleted), self._folder(version))
        self._written.add(version)
        return version

    def compact(self, share: float = COMPACTION_RATIO) -> bool:
        """Write a snapshot if the ratio of pending changes to table size reaches ``share``.

        Overwrites the older of the two snapshots and keeps the newer one for in-flight readers.
        """
        version = self.version()
        get_size = self._files.size
        base_version, base_path = self._base(version)
        pending_versions = self._changes_between(base_version, version)
        changed_bytes = sum(
            max(get_size(self._folder(v)), MIN_VERSION_BYTES) for v in pending_versions
        )
        table_bytes = (
            get_size(base_path)
            - get_size(f"{base_path}/{CHANGES}")
            - get_size(f"{base_path}/{SNAPSHOTS}")
        )
        if not pending_versions or changed_bytes < share * max(
            table_bytes, MIN_TABLE_BYTES
        ):
            return False
        _, oldest_snapshot_path = min(self._snapshots())
        self._files.write_text(f"{oldest_snapshot_path}/{VERSION}", "")
        write_table(rebalance(self.read()), oldest_snapshot_path)
        self._files.write_text(f"{oldest_snapshot_path}/{VERSION}", str(version))
        return True

    def discard_superseded(self) -> None:
        """Delete change files written by this instance that both snapshots already include.

        Earlier versions must not be read afterwards.
        """
        oldest_snapshot_version, _ = min(self._snapshots())
        for version in [
            version for version in self._written if version <= oldest_snapshot_version
        ]:
            self._files.discard(self._folder(version))
            self._written.remove(version)

    def _read_changes(self, versions: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        """Return the keys changed in ``versions`` and their latest rows, excluding tombstones."""
        reader = self.spark.read.option("basePath", f"{self.path}/{CHANGES}")
        changes_df = latest_df = reader.parquet(*[self._folder(v) for v in versions])
        if len(versions) > 1:
            max_version = F.max(VERSION).over(Window.partitionBy(*self.keys))
            latest_df = changes_df.withColumn("_newest", max_version).filter(
                col(VERSION) == col("_newest")
            )
        upserted_df = latest_df.filter(~col(DELETED)).drop(VERSION, DELETED, "_newest")
        return changes_df.select(*self.keys), upserted_df

    def _base(self, version: int) -> tuple[int, str]:
        """Return (version, path) of the latest snapshot up to ``version``, or of version 0."""
        candidates = [(v, path) for v, path in self._snapshots() if 0 < v <= version]
        return max(candidates, default=(0, self.path))

    def _snapshots(self) -> list[tuple[int, str]]:
        """Return (version, path) for both snapshots, with version 0 if missing or incomplete."""
        snapshot_paths = [f"{self.path}/{SNAPSHOTS}/{slot}" for slot in "ab"]
        return [
            (int(self._files.read_text(f"{path}/{VERSION}") or 0), path)
            for path in snapshot_paths
        ]

    def _changes_between(self, from_version: int, to_version: int) -> list[int]:
        return [
            version
            for version in self._versions()
            if from_version < version <= to_version
        ]

    def _versions(self) -> list[int]:
        names = self._files.names(f"{self.path}/{CHANGES}")
        versions = [
            int(name.partition("=")[2]) for name in names if name.startswith(VERSION)
        ]
        return sorted(v for v in versions if self._files.is_complete(self._folder(v)))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{CHANGES}/{VERSION}={version}"
