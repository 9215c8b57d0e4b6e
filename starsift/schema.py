"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_COLUMNS = ("review_id", "user_id", "business_id")
VOTE_COLUMNS = ("useful", "funny", "cool")
NUMERIC_COLUMNS = ("stars", *VOTE_COLUMNS)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
        StructField("useful", LongType()),
        StructField("funny", LongType()),
        StructField("cool", LongType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
    ]
)

ARRIVAL_SCHEMA = StructType(
    [
        *REVIEW_SCHEMA.fields,
        StructField("arrival_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)

LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line", StringType())]
)

STOP_WORD_SCHEMA = StructType([StructField("word", StringType())])
