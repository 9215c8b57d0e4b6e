"""Strict parsing of single JSON Lines records."""

import json
import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    col,
    concat,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from starsift.schema import INT_MAX

# By default Spark accepts invalid JSON ('single quotes' and NaN) and rejects valid JSON with
# long strings, long numbers or deep nesting.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(INT_MAX),
    "maxNumLen": str(INT_MAX),
    "maxNestingDepth": str(INT_MAX),
}

# Randomly generated per process so that it cannot collide with a key in the input.
END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Matches valid JSON up to and including the next bracket, comma or colon outside a string.
JSON_SEGMENT_PATTERN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\],:]++)*+[{}\[\],:]'

# Matches the first character of a number, array or object.
NON_STRING_START_PATTERN = r"[-0-9\[{]"


def is_blank(line_col: str) -> Column:
    """Check whether the line is empty or contains only spaces, tabs and carriage returns."""
    return ~col(line_col).rlike(r"[^ \t\r]")


def explode_json_object(line_col: str, schema: StructType) -> Column:
    """Generate one row per line: the parsed struct, or null unless it is exactly one JSON object.

    A type mismatch in a numeric field nulls only that field. String fields keep non-string values
    as raw JSON text. ``from_json`` alone ignores trailing content and cannot distinguish ``{}``
    from a malformed line, so the line is parsed as the first element of an array whose second
    element must be the end sentinel. Using a generator expression stops the optimizer from
    inlining the parse into every downstream filter.
    """
    wrapped_schema = ArrayType(
        StructType([*schema, StructField(END_SENTINEL, BooleanType())])
    )
    wrapped_json = concat(
        lit("["), line_col, lit(f",{json.dumps({END_SENTINEL: True})}]")
    )
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    raw_members = when(
        _may_be_reserialized(line_col, string_fields), json_members(line_col)
    )

    def build_record(items: Column, members: Column) -> Column:
        record = get(items, 0)
        fields = {name: record[name] for name in schema.names}
        for name in string_fields:
            raw_value = get_last_member_value(members, lit(name))
            is_reserialized = raw_value.rlike(f"^{NON_STRING_START_PATTERN}")
            fields[name] = when(is_reserialized, raw_value).otherwise(record[name])
        return struct(*[value.alias(name) for name, value in fields.items()])

    def extract_if_valid(items: Column) -> Column:
        record = transform(
            array(raw_members), lambda members: build_record(items, members)
        )[0]
        return when(get(items, 1)[END_SENTINEL] & get(items, 0).isNotNull(), record)

    return explode(
        transform(
            array(from_json(wrapped_json, wrapped_schema, STRICT_JSON)),
            extract_if_valid,
        )
    )


def json_members(line_col: str) -> Column:
    """Return the top-level members of a valid JSON object as structs of ``key`` and raw ``value``."""

    def scan_segment(acc: Column, segment: Column) -> Column:
        delimiter = right(segment, lit(1))
        end = acc["end"] + length(segment)
        depth_delta = (
            when(delimiter.isin("{", "["), 1)
            .when(delimiter.isin("}", "]"), -1)
            .otherwise(0)
        )
        is_top_level = greatest(acc["depth"], acc["depth"] + depth_delta) == 1
        offsets = when(is_top_level, array_append(acc["cuts"], end)).otherwise(
            acc["cuts"]
        )
        return struct(
            (acc["depth"] + depth_delta).alias("depth"),
            end.alias("end"),
            offsets.alias("cuts"),
        )

    def extract_members(acc: Column) -> Column:
        def get_text_after(delimiter_index: Column) -> Column:
            start = acc["cuts"][delimiter_index]
            end = acc["cuts"][delimiter_index + 1]
            return btrim(
                substring(line_col, start + 1, end - start - 1), lit(" \t\r\n")
            )

        def parse_member(position: Column) -> Column:
            wrapped_key = concat(lit("["), get_text_after(2 * position - 2), lit("]"))
            key = from_json(wrapped_key, "array<string>")[0]
            return struct(
                key.alias("key"), get_text_after(2 * position - 1).alias("value")
            )

        member_count = floor((size(acc["cuts"]) - 1) / 2).cast("int")
        return transform(
            F.slice(sequence(lit(0), member_count), 2, member_count), parse_member
        )

    segments = regexp_extract_all(line_col, lit(JSON_SEGMENT_PATTERN), 0)
    initial_state = expr(
        "struct(0 AS depth, 0 AS end, CAST(array() AS array<int>) AS cuts)"
    )
    return aggregate(segments, initial_state, scan_segment, extract_members)


def get_last_member_value(members: Column, key: Column) -> Column:
    """Return the raw value of the last occurrence of ``key`` in a :func:`json_members` array."""
    matches = F.filter(members, lambda member: member["key"] == key)
    return try_element_at(matches, lit(-1))["value"]


def infer_json_type(value: Column) -> Column:
    """Infer the Spark type name of a raw JSON value, returning null for JSON ``null``."""
    first_char = left(value, lit(1))
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(first_char != "n", "double")
    )


def _may_be_reserialized(line_col: str, string_fields: list[str]) -> Column:
    """Check whether a string field, or a key with escapes, appears to have a non-string value.

    ``from_json`` would reserialize such a value, turning ``1.50`` into ``1.5``. Only these rare
    lines are parsed a second time.
    """
    if not string_fields:
        return lit(False)
    key_pattern = "|".join([*map(re.escape, string_fields), r'(?<=\\).[^"\\]*+'])
    return col(line_col).rlike(
        rf'["\\](?:{key_pattern})"\s*+:\s*+{NON_STRING_START_PATTERN}'
    )
