"""Test the full-table queries and the pipeline on realistic tables and synthetic cases."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from starsift.llm import queries, queries_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    add_insults,
    degrade_text,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        to_tuples(
            pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def run_sql(data_dir: str, sql: str, held_out_ids: list[int] = ()) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE documents AS FROM '{data_dir}/documents.parquet'")
        connection.sql(
            f"CREATE TABLE held_out_ids AS SELECT unnest({list(held_out_ids)}::BIGINT[])"
        )
        return connection.sql(sql).to_arrow_table()


def write_corpus(output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    def build_table(records, **column_types):
        row_dicts = [dict(zip(column_types, record)) for record in records]
        return pa.Table.from_pylist(row_dicts, pa.schema(column_types))

    rows_with_source = [
        (*row, ["hot", "hot", "cold", None][i % 4]) for i, row in enumerate(rows)
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
    docs = build_table(
        rows_with_source,
        doc_id="int64",
        text="string",
        source="string",
        **extra_columns,
    )
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(
        build_table(labels, doc_id="int64", toxic="int32", quality="int32"),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_text_duplicates_match_sql_after_executor_loss(spark, medium_dir, monkeypatch):
    original_checkpoint = DataFrame.checkpoint
    spark_env = spark.sparkContext._jsc.sc().env()

    def checkpoint_and_drop_shuffle_outputs(df, *args):
        checkpointed_df = original_checkpoint(df, *args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_drop_shuffle_outputs)
    expected = run_sql(medium_dir, queries_sql.TEXT_DUPLICATE_CLUSTERS_SQL)
    assert_same_rows(queries.text_duplicates(spark, medium_dir), expected)


def test_unigram_scores_match_sql_and_gru_outperforms_them(spark, small_dir, texts):
    held_out_ids = [doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0]
    scores = queries.language_scores(spark, small_dir).toArrow()
    expected = run_sql(small_dir, queries_sql.UNIGRAM_SCORES_SQL, held_out_ids)
    assert_same_rows(scores.drop_columns("score"), expected)
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()


def test_token_counts_and_records_match_reference_tokenizer(spark, small_dir, texts):
    expected_counts = []
    expected_records = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = reference_token_ids(queries.BYTE_TOKENIZER, text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
        expected_records.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.token_counts(spark, small_dir), expected_counts)
    assert_same_rows(queries.token_records(spark, small_dir), expected_records)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, texts, tmp_path, query
):
    scores = to_tuples(query(spark, small_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, _, _ in scores if is_held_out}
    labels = pq.read_table(
        f"{small_dir}/labels.parquet", columns=["doc_id", "toxic", "quality"]
    )
    flipped_labels = [
        (n, *[value ^ (n in held_out_ids) for value in row])
        for n, *row in to_tuples(labels)
    ]
    assert_same_rows(
        query(spark, write_corpus(tmp_path, list(texts.items()), flipped_labels)),
        scores,
    )
    assert held_out_ids and all(
        predicted == (score >= 0.5) for _, _, score, predicted in scores
    )


def test_each_pipeline_stage_removes_only_expected_documents(
    spark, tmp_path, monkeypatch
):
    clean = {n: generate_text(n, 150) for n in range(100, 400)}
    toxic = {n: add_insults(generate_text(n, 150), n) for n in range(400, 460)}
    low_quality = {n: degrade_text(generate_text(n, 150), n) for n in range(460, 520)}
    duplicates = {n + 500: clean[n] + " one more" * (n % 2) for n in range(100, 130)}
    rows = [
        *{**clean, **toxic, **low_quality, **duplicates}.items(),
        (399, clean[399]),
        *edge_case_rows(),
    ]
    labels = [
        (n, int(n in toxic), int(n not in low_quality))
        for n in range(100, 520)
        if n % 10
    ]

    stage_outputs = []
    original_write_table = corpus_pipeline.write_table

    def spy_write_table(df, path):
        written_df = original_write_table(df, path)
        stage_outputs.append(written_df.toArrow())
        return written_df

    monkeypatch.setattr(corpus_pipeline, "write_table", spy_write_table)
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels))

    generated_ids = {*clean, *toxic, *low_quality, *duplicates}
    ids_by_stage = [
        sorted(n for n in table["doc_id"].to_pylist() if n in generated_ids)
        for table in stage_outputs
    ]
    assert ids_by_stage[:3] == [
        [*clean, 399, *low_quality, *duplicates],
        [*clean, 399, *duplicates],
        [*clean],
    ]
    assert all(
        table.column_names == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
        for table in stage_outputs[:4]
    )
    assert len(set(ids_by_stage[3])) < len(ids_by_stage[3]) and set(
        ids_by_stage[3]
    ) < set(clean)
    lengths = [
        len(reference_token_ids(queries.WORD_TOKENIZER, text)) + 1
        for text in stage_outputs[3]["text"].to_pylist()
    ]
    totals_df = packed_df.selectExpr(
        "count_if(piece = 0)", "sum(length)", "max(offset + length) <= 2048"
    )
    assert to_tuples(totals_df) == [(len(lengths), sum(lengths), True)]


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert to_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
