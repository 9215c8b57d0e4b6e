"""Data quality checks on raw input: validation, rejected-line audits and schema inference."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nvl2,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import StructType

from starsift.functions.dates import parse_date
from starsift.functions.json_text import (
    explode_json_object,
    is_blank,
    json_members,
    infer_json_type,
    get_last_member_value,
)
from starsift.functions.numbers import nan_to_null
from starsift.operators.cleaning import has_rating
from starsift.operators.rows import union_batches
from starsift.runtime import cut_lineage
from starsift.schema import ID_COLUMNS, INT_MAX, REVIEW_SCHEMA, VOTE_COLUMNS

VALID_STARS = (1, 2, 3, 4, 5)

# Maps each reason for rejecting a non-blank line to the audit column that counts it.
REJECTION_COLUMNS = {
    "malformed": "malformed_lines",
    "missing_text": "missing_text",
    "missing_stars": "missing_stars",
}


def validate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Count ``failed_rows`` and ``total_rows`` per ``rule_name``. A row may fail several rules."""
    stars = nan_to_null("stars")
    failure_conditions = {
        "missing_id": _any_column_matches(
            ID_COLUMNS, lambda value: value.isNull() | (value == "")
        ),
        "missing_stars": stars.isNull(),
        "bad_stars": ~stars.isin(*VALID_STARS),
        "missing_votes": _any_column_matches(VOTE_COLUMNS, isnull),
        "bad_votes": _any_column_matches(
            VOTE_COLUMNS, lambda value: ~value.between(0, INT_MAX)
        ),
        "missing_text": isnull("text"),
        "bad_date": parse_date("date").isNull(),
    }
    id_counts = raw_reviews.filter(isnotnull("review_id")).groupBy("review_id").count()
    duplicate_row_count = id_counts.filter(col("count") > 1).agg(
        coalesce(F.sum("count"), lit(0))
    )
    totals = raw_reviews.agg(
        count("*").alias("total_rows"),
        *[
            count_if(condition).alias(rule)
            for rule, condition in failure_conditions.items()
        ],
    )
    return (
        totals.withColumn("repeated_id", duplicate_row_count.scalar())
        .unpivot(
            "total_rows",
            [*failure_conditions, "repeated_id"],
            "rule_name",
            "failed_rows",
        )
        .select("rule_name", "failed_rows", "total_rows")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw non-blank lines that cleaning drops, with ``file_name`` and ``reason``."""
    required_schema = StructType([REVIEW_SCHEMA["text"], REVIEW_SCHEMA["stars"]])
    reason = (
        when(isnull("record"), "malformed")
        .when(isnull("record.text"), "missing_text")
        .when(has_rating(col("record.stars")), None)
        .otherwise("missing_stars")
    )
    return (
        lines.filter(~is_blank("line"))
        .select(
            "file_name",
            "line",
            explode_json_object("line", required_schema).alias("record"),
        )
        .select("file_name", reason.alias("reason"), "line")
        .filter(isnotnull("reason"))
    )


def audit_lines(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count blank, rejected (by reason) and kept lines per file.

    The kept count is derived by subtraction, so a materialized ``rejected`` DataFrame avoids
    parsing the lines twice.
    """
    blank_flags = lines.select("file_name", is_blank("line").alias("blank"))
    reason_col = col("reason")
    return (
        union_batches([blank_flags, rejected.select("file_name", "reason")])
        .groupBy("file_name")
        .agg(
            count("blank").alias("line_count"),
            count_if("blank").alias("blank_lines"),
            *[
                count_if(reason_col == reason).alias(name)
                for reason, name in REJECTION_COLUMNS.items()
            ],
            (count("blank") - count_if("blank") - count(reason_col)).alias(
                "kept_lines"
            ),
        )
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the top-level JSON fields in ``lines`` to detect schema drift before loading.

    Returns each ``field`` with its ``data_type``, ``non_null_count`` and the total
    ``record_count``. A mix of bigint and double widens to double; any other mix becomes string.
    """
    parsed = lines.select(
        "line", explode_json_object("line", StructType()).alias("record")
    )
    json_objects = parsed.filter(isnotnull("record")).select(
        json_members("line").alias("members")
    )
    exploded_keys = posexplode_outer(array_distinct("members.key")).alias(
        "place", "field"
    )
    entries = json_objects.select("members", exploded_keys)
    value_type = infer_json_type(get_last_member_value(col("members"), col("field")))
    type_counts = cut_lineage(
        entries.groupBy("field", value_type.alias("kind")).agg(
            count("*").alias("count"),
            count_if(coalesce("place", lit(0)) == 0).alias("records"),
        )
    )

    observed_types = array_sort(collect_set("kind"))
    common_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        type_counts.filter(isnotnull("field"))
        .groupBy("field")
        .agg(
            common_type.alias("data_type"),
            F.sum(nvl2("kind", "count", lit(0))).alias("non_null_count"),
        )
        .withColumn("record_count", type_counts.agg(F.sum("records")).scalar())
    )


def _any_column_matches(
    columns: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    return reduce(or_, [predicate(col(column)) for column in columns])
