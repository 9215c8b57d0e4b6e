"""File system metadata operations using the session's Hadoop configuration; no table data I/O."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

SUCCESS_MARKER = "_SUCCESS"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List non-hidden files (``uri``, ``length``, ``modificationTime``) without opening them."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        col("_metadata.file_path").alias("uri"), "length", "modificationTime"
    )


def files_fingerprint() -> Column:
    """Return an aggregate hash over :func:`list_files` rows for detecting file changes."""
    return bit_xor(xxhash64("uri", "length", "modificationTime")).alias("stamp")


class FileSystem:
    """A thin wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_complete(self, folder: str) -> bool:
        """Return whether the Spark write to ``folder`` was committed."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def names(self, folder: str) -> list[str]:
        """Return the entry names directly under ``folder``, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it is missing."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def stamp(self, *paths: str) -> str:
        """Fingerprint the files under ``paths`` by size and modification time.

        Files inside directories are also fingerprinted by path. Directories are listed by
        Spark, which skips hidden files.
        """
        fingerprints, folders = [], []
        for path in paths:
            status = (
                self._fs.getFileStatus(self._path(path)) if self.exists(path) else None
            )
            if status is not None and status.isDirectory():
                folders.append(path)
            else:
                fingerprints.append(
                    status and f"{status.getLen()}:{status.getModificationTime()}"
                )
        if folders:
            fingerprints.append(
                list_files(self._spark, folders).agg(files_fingerprint()).first().stamp
            )
        return " ".join(map(str, fingerprints))

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def discard(self, folder: str) -> None:
        """Recursively delete a directory that the caller created earlier in this run."""
        self._fs.delete(self._path(folder), True)

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it is missing."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
