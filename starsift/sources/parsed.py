"""Materialize parsed raw files as Parquet so downstream jobs do not have to reparse them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from starsift.functions.text import char_count
from starsift.runtime import cut_lineage, scratch_folder
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.files import FileSystem
from starsift.sources.json_lines import parse_lines
from starsift.sources.landing import read_lines, split_by_file, fingerprint_landed_files
from starsift.sources.tables import read_table, write_table

# Precomputed so the length cap can be calculated without scanning the text column.
TEXT_LENGTH = "char_count"
PARSED_SCHEMA = StructType([*REVIEW_SCHEMA, StructField(TEXT_LENGTH, IntegerType())])


@contextmanager
def parsed_files(
    spark: SparkSession, inputs: str | Sequence[str]
) -> Iterator[DataFrame]:
    """Parse JSON Lines reviews into a temporary table that is deleted on exit."""
    temp_dir = scratch_folder(spark, "parsed")
    try:
        yield write_table(_parse(read_lines(spark, inputs)), temp_dir)
    finally:
        FileSystem(spark, temp_dir).discard(temp_dir)


def parse_landed(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Incrementally parse the files in ``landing`` into ``folder`` and return all parsed reviews.

    New files are written to a new batch partition, then a manifest of all processed files is
    committed. If a processed file was modified or deleted, the table is fully rebuilt.
    """
    fs = FileSystem(spark, folder)
    lines_df = read_lines(spark, landing)
    landed_df = cut_lineage(fingerprint_landed_files(spark, landing))
    manifest_dir = f"{folder}/_files"
    committed_batch_ids = [
        int(name)
        for name in fs.names(manifest_dir)
        if fs.is_complete(f"{manifest_dir}/{name}")
    ]
    batch_id = max(committed_batch_ids, default=0)
    manifest_df = read_table(spark, f"{manifest_dir}/{batch_id}") if batch_id else None

    if manifest_df is None or not manifest_df.subtract(landed_df).isEmpty():
        batch_id = 1
        writer = (
            _parse(lines_df)
            .withColumn("batch", lit(batch_id))
            .write.partitionBy("batch")
        )
        writer.option("partitionOverwriteMode", "static").parquet(folder, "overwrite")
        write_table(landed_df, f"{manifest_dir}/{batch_id}")
    elif landed_df.count() > manifest_df.count():
        batch_id += 1
        _, new_lines_df = split_by_file(lines_df, manifest_df.select("file_name"))
        write_table(_parse(new_lines_df), f"{folder}/batch={batch_id}")
        write_table(landed_df, f"{manifest_dir}/{batch_id}")
    reader = spark.read.schema(
        StructType([*PARSED_SCHEMA, StructField("batch", IntegerType())])
    )
    return reader.parquet(folder).filter(col("batch") <= batch_id).drop("batch")


def _parse(lines_df: DataFrame) -> DataFrame:
    return (
        parse_lines(lines_df)
        .drop("file_name")
        .withColumn(TEXT_LENGTH, char_count("text"))
    )
