"""Tests for landing and reading raw files. All malformed lines are synthetic."""

import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, length, lit, raise_error, repeat, when

from starsift.jobs.clean import audit_files, clean_files
from starsift.operators.quality import infer_fields
from starsift.schema import LINE_SCHEMA, REVIEW_SCHEMA
from starsift.sources import landing
from starsift.sources.files import FileSystem
from starsift.sources.json_lines import parse_lines, read_review_files
from starsift.sources.landing import (
    land_lines,
    list_landed,
    read_lines,
    read_source_files,
)
from starsift.sources.parsed import parse_landed
from starsift.streaming.feeds import replay_lines
from starsift.streaming.tables import append_cleaned_reviews
from tests.awkward import FILE_NAMES, EDGE_CASE_LINES
from tests.support import assert_same_rows, executed_plan, create_df, to_tuples

VALID_LINE = '{"review_id":"r","stars":4.7,"text":"Good soup"}'


def create_lines_df(spark, *rows):
    return create_df(spark, rows, LINE_SCHEMA)


def test_landing_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (name, line)
        for name in [*FILE_NAMES, "a*[b]{c}?#:.json"]
        for line in 2 * EDGE_CASE_LINES
    ]
    rows.insert(0, ("a.json", "\ufeff{}"))
    landing_dir = str(tmp_path / "new" / "landing")
    land_lines(create_lines_df(spark, *rows), landing_dir)
    assert_same_rows(read_lines(spark, landing_dir), rows)


def test_landing_preserves_raw_bytes(spark, tmp_path):
    content = "café\r\n\n  padded \nlone\rreturn\n".encode() + b"not utf-8 \xff\n"
    (tmp_path / "plain + one.json").write_bytes(content)
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(content))
    sources = [str(path) for path in tmp_path.iterdir()]
    landing_dir = str(tmp_path / "landing")

    land_lines(read_source_files(spark, sources), landing_dir)

    expected = [
        (name, 5, len(content)) for name in ("plain + one.json", "packed.json.gz")
    ]
    assert_same_rows(list_landed(spark, landing_dir), expected)
    assert [part.read_bytes() for part in tmp_path.glob("landing/*/part-*")] == [
        content,
        content,
    ]


def test_duplicate_source_file_names_are_rejected(spark, tmp_path):
    for month in ("january", "february"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "part.json").write_text("{}")
    with pytest.raises(ValueError, match="2 input files are named part.json"):
        read_source_files(spark, [str(tmp_path)])


def test_orphaned_staging_files_are_not_read_or_deleted(spark, tmp_path):
    orphaned_file = tmp_path / "_incoming-killed" / "file_name=a" / "part-0.txt"
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_text("half a li")
    land_lines(create_lines_df(spark, ("a", "whole")), str(tmp_path))
    assert to_tuples(read_lines(spark, str(tmp_path))) == [("a", "whole")]
    assert orphaned_file.exists()


def test_already_landed_file_rejects_entire_batch(spark, tmp_path):
    land_lines(create_lines_df(spark, ("a", "1")), str(tmp_path))
    with pytest.raises(FileExistsError, match="a is already landed"):
        land_lines(create_lines_df(spark, ("b", "2"), ("a", "3")), str(tmp_path))
    assert to_tuples(read_lines(spark, str(tmp_path))) == [("a", "1")]


@pytest.mark.parametrize("filter_limit", [0, landing.MAX_FILTERED_NAMES])
def test_skip_landed_handles_edge_case_file_names(
    spark, tmp_path, monkeypatch, filter_limit
):
    monkeypatch.setattr(landing, "MAX_FILTERED_NAMES", filter_limit)
    rows = [(name, "line") for name in FILE_NAMES]
    land_lines(create_lines_df(spark, *rows[1:]), str(tmp_path))
    land_lines(create_lines_df(spark, *rows), str(tmp_path), skip_landed=True)
    assert_same_rows(read_lines(spark, str(tmp_path)), rows)


def test_skip_landed_does_not_reread_source_file(spark, tmp_path):
    source = tmp_path / "a.json.gz"
    landing_dir = str(tmp_path / "landing")
    source.write_bytes(gzip.compress(b"line\n"))
    land_lines(read_lines(spark, str(source)), landing_dir)
    source.write_bytes(b"no longer a readable archive")
    land_lines(read_lines(spark, str(source)), landing_dir, skip_landed=True)
    assert to_tuples(read_lines(spark, landing_dir)) == [("a.json.gz", "line")]


def test_interrupted_landing_resumes_with_missing_files(spark, tmp_path, monkeypatch):
    rows = [(name, line) for name in "abc" for line in "123"]
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        if not target.endswith("=a"):
            raise OSError("connection lost")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(FileSystem, "rename", failing_rename)
        land_lines(create_lines_df(spark, *rows), str(tmp_path))
    assert to_tuples(list_landed(spark, str(tmp_path)).select("line_count")) == [(3,)]

    land_lines(create_lines_df(spark, *rows), str(tmp_path), skip_landed=True)
    assert_same_rows(read_lines(spark, str(tmp_path)), rows)


def test_failed_upload_raises_and_leaves_no_partial_output(spark, tmp_path):
    line = when(col("id") == 5, raise_error("unreadable")).otherwise("fine")
    lines_df = spark.range(10).select(lit("a").alias("file_name"), line.alias("line"))
    with pytest.raises(PySparkException, match="unreadable"):
        land_lines(lines_df, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('{"stars":NaN,"text":"a"}', {}),
        ('{"stars":4,"text":"a",}', {}),
        ('{"stars":04,"text":"a"}', {}),
        ('{"stars":4,"text":"raw\ttab"}', {}),
        ('{"stars":4,"text":"bad \\q escape"}', {}),
        ('{"stars":4,"text":"a"}]', {}),
        ('{"stars":4,"text":"a"}}', {}),
        ('{"stars":4,"text":"a"},', {}),
        ('{"stars":4,"text":"a"},{}]', {}),
        ('{"stars":4,"text":"a"},null', {}),
        ('{"text":"a","stars":5},null] junk', {}),
        ('{"text":"a","stars":5},{"end_":true}] junk', {}),
        ("\u00a0", {}),
        (
            '{"text":1.50,"date": {"a": 1e2} ,"cool":1}',
            {"text": "1.50", "date": '{"a": 1e2}', "cool": 1},
        ),
        (
            '{"user_id":12345678901234567890.123456789}',
            {"user_id": "12345678901234567890.123456789"},
        ),
        (
            '{"x":{"text":1.0},"text":"😀\\",:[","d\\u0061te":[-0, "]"]}',
            {"text": '😀",:[', "date": '[-0, "]"]'},
        ),
        ('{"text":1.0,"text":null,"date":"x","date":2.50}', {"date": "2.50"}),
        pytest.param(
            f'{{"text":"a","x":{"9" * 1001}}}', {"text": "a"}, id="long-number"
        ),
        pytest.param(
            f'{{"x":{"[" * 1500}{"]" * 1500},"text":"a"}}', {"text": "a"}, id="deep"
        ),
        ('{"stars":1,"stars":2}', {"stars": 2.0}),
        ('{"cool":[{"text":"inner"}],"text":"outer"}', {"text": "outer"}),
        ('{"useful":-0,"stars":100000000000000000000}', {"useful": 0, "stars": 1e20}),
        (
            '{"\\u0074ext":"a\\nb","date":{"y":2020}}',
            {"text": "a\nb", "date": '{"y":2020}'},
        ),
    ],
)
def test_lines_are_parsed_strictly(spark, line, fields):
    (row,) = parse_lines(create_lines_df(spark, ("f", line))).collect()
    assert row.asDict() == {
        "file_name": "f",
        **dict.fromkeys(REVIEW_SCHEMA.names),
        **fields,
    }


def test_long_text_is_not_truncated(spark):
    line = concat(lit('{"text":"'), repeat(lit("ab "), 7_000_000), lit('"}'))
    lines_df = spark.range(1).select(lit("f").alias("file_name"), line.alias("line"))
    assert to_tuples(parse_lines(lines_df).select(length("text"))) == [(21_000_000,)]


def test_filter_does_not_duplicate_json_parsing(spark, tmp_path):
    (tmp_path / "a.json").write_text(VALID_LINE)
    df = read_review_files(spark, str(tmp_path)).filter(
        "text IS NOT NULL AND stars > 0"
    )
    assert executed_plan(df).count("from_json(ArrayType(StructType") == 1


def test_schema_is_inferred_when_none(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"stars":4}\nbroken\n')
    (tmp_path / "b.json").write_text('{"stars":4.5,"channel":"phone"}\n')
    df = read_review_files(spark, str(tmp_path), schema=None)
    assert df.dtypes == [
        ("file_name", "string"),
        ("channel", "string"),
        ("stars", "double"),
    ]
    expected = [("a.json", None, 4.0), ("a.json", None, None), ("b.json", "phone", 4.5)]
    assert_same_rows(df, expected)


def test_duplicate_json_key_is_counted_once_with_last_value(spark):
    fields_df = infer_fields(
        create_lines_df(spark, ("f", '{"a":"text","a":1}'), ("f", "{}"))
    )
    assert to_tuples(fields_df) == [("a", "bigint", 1, 2)]


def test_rejected_lines_are_quarantined_unchanged(spark, tmp_path):
    rejected = {
        "malformed": ' {"cut',
        "missing_text": "{}",
        "missing_stars": '{"text":""}\t',
    }
    lines_df = create_lines_df(
        spark, *[("f", line) for line in [*rejected.values(), " ", VALID_LINE]]
    )
    quarantine_dir = str(tmp_path / "quarantine")

    assert to_tuples(audit_files(lines_df, quarantine_dir)) == [("f", 5, 1, 1, 1, 1, 1)]
    assert_same_rows(
        spark.read.parquet(quarantine_dir),
        [("f", *entry) for entry in rejected.items()],
    )


def test_clean_rerun_overwrites_table_with_balanced_files(spark, tmp_path):
    source = tmp_path / "a.json"
    output_dir = str(tmp_path / "cleaned")
    source.write_text('{"review_id":"old","stars":1,"text":"Stale"}\n')
    clean_files(spark, str(source), output_dir)
    source.write_text(f"{VALID_LINE}\n" * 40)

    cleaned_df = clean_files(spark, str(source), output_dir, partitions=4)

    counts_df = cleaned_df.groupBy("_metadata.file_name", "review_id", "stars").count()
    assert to_tuples(counts_df.drop("file_name")) == [("r", 4, 10)] * 4


def test_all_readers_parse_edge_cases_consistently(spark, tmp_path):
    edge_cases = [
        '{"text":"a","stars":5},null] junk',
        '{"text":1.50,"stars":5}',
        '{"text":"d","stars":5,"x":{"k":1,"k":2}}',
        f'{{"text":"e","stars":5,"n":{"9" * 1001}}}',
    ]
    lines_df = create_lines_df(spark, *[("f", line) for line in edge_cases])
    landing_dir = str(tmp_path / "landing")
    land_lines(lines_df, landing_dir)
    stream = append_cleaned_reviews(
        replay_lines(spark, landing_dir), None, str(tmp_path / "stream")
    )
    for cleaned_df in (
        clean_files(spark, landing_dir, str(tmp_path / "cleaned")),
        stream.finish(),
    ):
        assert_same_rows(cleaned_df.select("text"), [("1.50",), ("d",), ("e",)])
    assert to_tuples(audit_files(lines_df, str(tmp_path / "quarantine"))) == [
        ("f", 4, 0, 1, 0, 0, 3)
    ]
    fields = [
        ("text", "string", 3),
        ("stars", "bigint", 3),
        ("x", "struct", 1),
        ("n", "double", 1),
    ]
    assert_same_rows(infer_fields(lines_df), [(*field, 3) for field in fields])


def test_max_length_file_names_are_supported_end_to_end(spark, tmp_path):
    names = [
        "я" * 125 + ".json",
        "я" * 125 + ".JSON",
        "я" * 25 + ".json",
        "a" * 255,
        "~" + "?" * 254,
    ]
    landing_dir = str(tmp_path / "landing")
    land_lines(
        create_lines_df(spark, *[(name, VALID_LINE) for name in names]), landing_dir
    )
    assert_same_rows(
        list_landed(spark, landing_dir),
        [(name, 1, len(VALID_LINE) + 1) for name in names],
    )
    stream = append_cleaned_reviews(
        replay_lines(spark, landing_dir), None, str(tmp_path / "stream")
    )
    assert_same_rows(stream.finish().select("file_name"), [(name,) for name in names])
    with pytest.raises(FileExistsError, match=f"{names[0]} is already landed"):
        land_lines(create_lines_df(spark, (names[0], "again")), landing_dir)


def test_directory_fingerprint_changes_with_any_file_mtime(spark, tmp_path):
    parts = [tmp_path / name for name in "abcd"]
    for part in parts:
        part.write_text("same size")
    fingerprints = {FileSystem(spark, str(tmp_path)).stamp(str(tmp_path))}
    for part in parts:
        os.utime(part, (0, part.stat().st_mtime + 5))
        fingerprints.add(FileSystem(spark, str(tmp_path)).stamp(str(tmp_path)))
    assert len(fingerprints) == 5


def test_landed_files_are_parsed_once_unless_modified(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    parsed_dir = tmp_path / "parsed"

    def parse_and_list_files():
        texts = sorted(
            row.text
            for row in parse_landed(spark, str(landing_dir), str(parsed_dir)).collect()
        )
        return texts, set(parsed_dir.glob("batch=*/*.parquet"))

    land_lines(create_lines_df(spark, ("a", '{"text":"1"}')), str(landing_dir))
    _, first_files = parse_and_list_files()
    assert parse_and_list_files() == (["1"], first_files)
    land_lines(create_lines_df(spark, ("b", '{"text":"2"}')), str(landing_dir))
    texts, second_files = parse_and_list_files()
    assert texts == ["1", "2"] and first_files < second_files
    (landing_dir / "file_name=a" / "part-by-hand.txt").write_text('{"text":"3"}')
    texts, third_files = parse_and_list_files()
    assert texts == ["1", "2", "3"] and not third_files & second_files
