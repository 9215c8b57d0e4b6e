import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from starsift.llm import mixing
from starsift.llm.mixing import mix_sources, compute_sampling_rates
from starsift.operators import joins
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, create_df, to_tuples


@pytest.fixture(scope="module")
def docs(spark):
    """Return 30,000 documents from source ``hot``, 9,990 from ``warm`` and 10 with a null source."""
    source_expr = (
        "CASE WHEN id < 30000 THEN 'hot' WHEN id < 39990 THEN 'warm' END AS source"
    )
    return spark.range(40_000, numPartitions=4).selectExpr(
        "id AS doc_id", "'abc' AS text", source_expr
    )


def test_computes_sampling_rates_from_weights_or_temperature(docs):
    assert_same_rows(
        compute_sampling_rates(docs, {"hot": 3, None: 1, "absent": 9}, epochs=2),
        [
            ("hot", 120_000.0, 0.75, 2.0),
            ("warm", 39_960.0, 0.0, 0.0),
            (None, 40.0, 0.25, 2000.0),
        ],
    )
    shares = dict(
        to_tuples(compute_sampling_rates(docs, size=lit(1)).select("source", "share"))
    )
    assert shares["hot"] / shares[None] == pytest.approx(math.sqrt(3000))
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"hot": -1})


def test_sample_counts_are_poisson_and_output_slices_match_target_shares(docs):
    mixed_df = mix_sources(
        docs, compute_sampling_rates(docs, {"hot": 0.3, "warm": 0.45, None: 0.25})
    )
    rows = to_tuples(mixed_df.select("doc_id", "source", "copy"))
    counts = np.bincount([doc_id for doc_id, _, _ in rows], minlength=40_000)
    for sample_counts, rate in (
        (counts[:30_000], 0.4),
        (counts[30_000:-10], 18_000 / 9990),
    ):
        poisson_pmf = [
            math.exp(-rate) * rate**count / math.factorial(count) for count in range(5)
        ]
        assert np.bincount(sample_counts)[:5] / len(sample_counts) == pytest.approx(
            poisson_pmf, abs=0.015
        )
    assert np.abs(counts[-10:] - 1000).max() < 5 * math.sqrt(1000)
    assert len(set(rows)) == len(rows) and all(
        copy_index < counts[doc_id] for doc_id, _, copy_index in rows
    )
    for output_slice in (rows[:4000], rows[-4000:]):
        source_counts = Counter(source for _, source, _ in output_slice)
        assert [
            source_counts[name] / 4000 for name in ("hot", "warm")
        ] == pytest.approx([0.3, 0.45], abs=0.03)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", executed_plan(mixed_df)
    )


def test_mix_depends_on_seed_but_not_partitioning_or_plan(docs, monkeypatch):
    rates_df = compute_sampling_rates(docs, epochs=0.1)
    baseline = to_tuples(mix_sources(docs, rates_df))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "MAX_COPIES_PER_TASK_ROW", 2)
    assert to_tuples(mix_sources(docs.repartition(3), rates_df)) == baseline
    assert to_tuples(mix_sources(docs, rates_df, seed=1)) != baseline


def test_duplicate_rows_are_sampled_independently_with_distinct_shuffle_keys(
    spark, monkeypatch
):
    duplicates_df = spark.range(9000).selectExpr(
        "7L AS doc_id", "'same' AS text", "'s' AS source"
    )
    rates_df = create_df(spark, [("s", 0.5)], "source string, rate double")
    shuffle_keys = to_tuples(mix_sources(duplicates_df, rates_df).select("shuffle_key"))
    assert len(set(shuffle_keys)) == len(shuffle_keys) == pytest.approx(4500, rel=0.06)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        to_tuples(mix_sources(duplicates_df, rates_df).select("shuffle_key"))
        == shuffle_keys
    )


def test_preserves_schema_and_values_of_edge_case_rows(spark):
    source_col = when(col("doc_id") > 5, "late").when(col("doc_id") > 2, "")
    edge_case_df = with_conflicting_columns(
        documents(spark, edge_case_rows())
    ).withColumn("source", source_col)
    mixed_df = mix_sources(
        edge_case_df,
        compute_sampling_rates(edge_case_df, epochs=20, size=lit(1)),
        annotate=False,
    )
    assert mixed_df.dtypes == edge_case_df.dtypes
    assert set(to_tuples(mixed_df)) == set(to_tuples(edge_case_df))
    assert (
        to_tuples(
            mix_sources(
                edge_case_df.limit(0), compute_sampling_rates(edge_case_df.limit(0))
            )
        )
        == []
    )


def test_preserves_variants_and_microsecond_timestamps_for_duplicate_ids(spark):
    duplicate_ids_df = spark.range(12, numPartitions=2).selectExpr(
        "7L AS doc_id",
        "'same' AS text",
        "'s' AS source",
        "parse_json(string(id % 2)) AS details",
        "timestamp_micros(id % 3) AS fetched",
    )
    mixed_df = mix_sources(
        duplicate_ids_df, compute_sampling_rates(duplicate_ids_df, epochs=20)
    )
    values_df = mixed_df.selectExpr("int(details)", "unix_micros(fetched)")
    assert set(to_tuples(values_df)) == {(n % 2, n % 3) for n in range(6)}
