"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.runtime import collect_at_most
from starsift.schema import ARRIVAL_SCHEMA, LINE_SCHEMA, REVIEW_SCHEMA, STOP_WORD_SCHEMA

MAX_STOP_WORDS = 100_000


def read_stop_words(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, distinct, lowercased words in a Parquet table's ``word`` column."""
    stop_words_df = spark.read.schema(STOP_WORD_SCHEMA).parquet(path)
    rows = collect_at_most(stop_words_df, MAX_STOP_WORDS, "stop words")
    return sorted({row.word.lower() for row in rows if row.word})


@dataclass(frozen=True)
class Dataset:
    """The input tables under ``folder``, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def reviews(self) -> DataFrame:
        """Read the historical reviews, parsed but not cleaned."""
        return self._read("reviews", REVIEW_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the raw JSON Lines data as one ``(file_name, line)`` row per line."""
        return self._read("review_lines", LINE_SCHEMA)

    def arrivals(self) -> DataFrame:
        """Read the new and updated reviews that arrived after the historical data."""
        return self._read("review_arrivals", ARRIVAL_SCHEMA)

    def stop_words(self) -> list[str]:
        return read_stop_words(self.spark, self.path("stop_words"))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
