"""Parse JSON Lines files into typed review records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.functions.json_text import STRICT_JSON, explode_json_object, is_blank
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.landing import TEXT_OPTIONS, read_lines


def parse_lines(lines_df: DataFrame, schema: StructType = REVIEW_SCHEMA) -> DataFrame:
    """Parse each non-blank line into a row with ``file_name`` and the fields of ``schema``.

    Only top-level keys are matched, case-sensitively; extra keys are ignored. Missing fields
    and type mismatches become null. If a line is not a single JSON object, all its parsed
    fields are null. Supports both batch and streaming DataFrames.
    """
    return (
        lines_df.filter(~is_blank("line"))
        .select("file_name", explode_json_object("line", schema).alias("record"))
        .select("file_name", "record.*")
    )


def read_review_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = REVIEW_SCHEMA,
) -> DataFrame:
    """Read files, directories or a landing directory and parse them with :func:`parse_lines`.

    Pass ``schema=None`` to infer the schema and keep every field, at the cost of an extra scan.
    """
    if schema is None:
        reader = spark.read.options(**TEXT_OPTIONS, **STRICT_JSON, mode="DROPMALFORMED")
        schema = reader.json([paths] if isinstance(paths, str) else list(paths)).schema
    return parse_lines(read_lines(spark, paths), schema)
