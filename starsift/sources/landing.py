"""Read and write the landing directory, which stores raw file lines before parsing.

Each source file becomes a ``file_name=<name>`` partition of text part files, so large files can
be written and read in parallel. Files are identified by base name and landed only once. If an
escaped name exceeds the directory name limit, it is Base64-encoded across two partition levels,
``file_name=~<hash>.<prefix>/rest=<suffix>``, so it can still be recovered from a part file's path.
"""

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    replace,
    substr,
    substring_index,
    translate,
    unbase64,
    url_decode,
    url_encode,
    when,
)

from starsift.sources.files import FileSystem, files_fingerprint, list_files

log = logging.getLogger(__name__)

FILE_PREFIX = "file_name="
MAX_FILTERED_NAMES = 100_000
PARALLEL_RENAMES = 32

# File systems limit directory names to 255 bytes.
MAX_FOLDER_NAME = 255
LONG_NAME_MARKER = "~"
LONG_NAME_PREFIX_LENGTH = 200

# Split on line feeds only, so carriage returns are preserved.
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# Spark's directory name placeholder for a null or empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files, directories or a landing directory as ``(file_name, line)`` rows."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return _lines_with_file_name(spark.read.options(**TEXT_OPTIONS).text(paths))


def read_source_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read source files for landing with :func:`read_lines`, rejecting duplicate file names."""
    parent_dir = regexp_replace("uri", "/[^/]*$", "")
    files_df = list_files(spark, paths).select(_file_name(col("uri")), parent_dir)
    name_counts_df = files_df.distinct().groupBy("file_name").count()
    if duplicate := name_counts_df.filter(col("count") > 1).first():
        raise ValueError(
            f"{duplicate['count']} input files are named {duplicate.file_name}; rename them"
        )
    return read_lines(spark, paths)


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream ``(file_name, line)`` rows from ``folder`` as files arrive."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _lines_with_file_name(reader.text(folder))


def land_lines(lines_df: DataFrame, folder: str, skip_landed: bool = False) -> None:
    """Write ``(file_name, line)`` rows unchanged to ``folder``, creating it if needed.

    If a file name is already landed, raise ``FileExistsError`` before writing anything, or skip
    that file if ``skip_landed`` is set. Files are staged in a hidden subdirectory and renamed
    into place, so an interrupted run never publishes a partial file.
    """
    spark = lines_df.sparkSession
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    if fs.size(folder):
        already_landed_df, lines_df = split_by_file(
            lines_df, fingerprint_landed_files(spark, folder).select("file_name")
        )
        if not skip_landed and (
            duplicate := already_landed_df.select("file_name").first()
        ):
            raise FileExistsError(
                f"{duplicate.file_name} is already landed in {folder}"
            )

    staging_dir = f"{folder}/_incoming-{uuid.uuid4().hex}"

    def publish_partition(name: str) -> None:
        is_long_name = name.startswith(FILE_PREFIX + LONG_NAME_MARKER)
        relative_path = name if is_long_name else f"{name}/rest={EMPTY_PARTITION}"
        fs.rename(f"{staging_dir}/{relative_path}", f"{folder}/{name}")

    try:
        encoded_df = lines_df.select("line", *_partition_values(col("file_name")))
        # Readers strip a byte order mark at the start of a part file, so sort those lines last.
        sort_cols = "file_name", "rest", col("line").startswith("\ufeff")
        encoded_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            "file_name", "rest"
        ).text(staging_dir)
        partition_names = [
            name for name in fs.names(staging_dir) if name.startswith(FILE_PREFIX)
        ]
        with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
            list(pool.map(publish_partition, partition_names))
    finally:
        fs.discard(staging_dir)
    log.info("Landed %d new files in %s", len(partition_names), folder)


def list_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read back landed files and return each ``line_count`` and ``byte_count`` for verification."""
    part_stats_df = (
        spark.read.options(**TEXT_OPTIONS)
        .text(folder)
        .select("_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .count()
    )
    return part_stats_df.groupBy(_file_name(col("file_path"))).agg(
        F.sum("count").alias("line_count"), F.sum("file_size").alias("byte_count")
    )


def fingerprint_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed ``file_name`` with a fingerprint (``stamp``) of its part files."""
    return (
        list_files(spark, [folder])
        .groupBy(_file_name(col("uri")))
        .agg(files_fingerprint())
    )


def split_by_file(
    lines_df: DataFrame, names_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (matched, unmatched) by whether ``file_name`` is in ``names_df``.

    Filtering by name lets Spark prune files without opening them. Above ``MAX_FILTERED_NAMES``
    names, this falls back to semi and anti joins, which scan every file.
    """
    name_rows = (
        names_df.select(F.hex("file_name")).limit(MAX_FILTERED_NAMES + 1).collect()
    )
    if len(name_rows) > MAX_FILTERED_NAMES:
        return lines_df.join(names_df, "file_name", "semi"), lines_df.join(
            names_df, "file_name", "anti"
        )
    # Build a single SQL expression, because ``isin`` makes one JVM call per name.
    literals = ", ".join(f"'{hex_name}'" for (hex_name,) in name_rows)
    is_matched = expr(f"hex(file_name) IN ({literals})") if name_rows else lit(False)
    return lines_df.filter(is_matched), lines_df.filter(~is_matched)


def _partition_values(name: Column) -> tuple[Column, Column]:
    """Encode a file name as the ``file_name`` and ``rest`` partition values.

    The length check accounts for Spark escaping ``%`` and ``*`` again on write.
    """
    url_encoded = url_encode(name)
    escaped_length = length(url_encoded) + 2 * regexp_count(url_encoded, lit("[%*]"))
    is_long_name = escaped_length > MAX_FOLDER_NAME - len(FILE_PREFIX)
    base64_name = translate(base64(name.cast("binary")), "+/=\r\n", "-_")
    prefix = left(base64_name, lit(LONG_NAME_PREFIX_LENGTH))
    long_name_value = concat(lit(LONG_NAME_MARKER), md5(name), lit("."), prefix)
    return (
        when(is_long_name, long_name_value).otherwise(url_encoded).alias("file_name"),
        when(is_long_name, substr(base64_name, lit(LONG_NAME_PREFIX_LENGTH + 1))).alias(
            "rest"
        ),
    )


def _lines_with_file_name(text: DataFrame) -> DataFrame:
    return text.select(
        _file_name(col("_metadata.file_path")), col("value").alias("line")
    )


def _file_name(uri: Column) -> Column:
    """Return the source file name for a landed part file, or the base name for any other file."""
    parent = substring_index(substring_index(uri, "/", -2), "/", 1)
    grandparent = substring_index(substring_index(uri, "/", -3), "/", 1)
    partition_value = substring_index(parent, "=", -1)
    partition_value = when(partition_value == EMPTY_PARTITION, "").otherwise(
        partition_value
    )
    is_long_name = grandparent.startswith(FILE_PREFIX + LONG_NAME_MARKER)
    base64_name = translate(
        concat(substring_index(grandparent, ".", -1), partition_value), "-_", "+/"
    )
    basename = replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    return (
        when(is_long_name, unbase64(base64_name).cast("string"))
        .when(~parent.startswith(FILE_PREFIX), url_decode(basename))
        # Escaped three times: by land_lines, as a partition value, and as part of a URI.
        .otherwise(url_decode(url_decode(url_decode(partition_value))))
        .alias("file_name")
    )
