"""Tests for the query plan properties that determine scalability on large and skewed input."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starsift.operators import bias, joins
from starsift.operators.history import history_features
from starsift.operators.joins import SaltedKey
from starsift.operators.quantiles import rank_columns
from starsift.plans import businesses, forecast, profiling, rating, text, users
from starsift.plans.businesses_sql import BIAS_ADJUSTED_RATINGS
from starsift.plans.rating_sql import HISTORY_FEATURES
from starsift.runtime import cut_lineage
from starsift.schema import VOTE_COLUMNS
from starsift.sources.dataset import Dataset
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import rebalance, write_table
from tests.support import assert_same_rows, executed_plan, run_sql

# Thresholds that make Spark plan small test tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
}


def count_review_scans(plan):
    return len(re.findall(r"FileScan parquet .*/reviews\.parquet", plan))


def final_plan(df):
    """Return the executed plan without the initial AQE plans printed for subqueries."""
    plan_lines, initial_plan_depth = [], None
    for line in executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is not None and depth > initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed reviews where a third of the rows share the same user, business and date."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS review_id",
        "if(id % 3 = 0, 'hot', string(id % 5003)) AS user_id",
        "if(id % 3 = 0, 'hot', string(id % 499)) AS business_id",
        "string(date_add('2020-01-01', if(id % 3 = 0, 0, int(id % 301)))) AS date",
        "int(id % 5 + 1) AS stars",
    )


@pytest.mark.parametrize(
    "query",
    [
        businesses.forecast_features,
        businesses.calendar_month_features,
        businesses.business_rating_movers,
        forecast.forecast_baseline_rmse,
        profiling.dataset_overview,
        profiling.yearly_star_mix,
        profiling.most_useful_reviews,
        profiling.approx_active_counts,
        profiling.approx_yearly_quartiles,
        text.review_vocabulary,
        text.term_rating_profile,
        text.approx_frequent_terms,
        users.scaled_user_profiles,
    ],
    ids=lambda query: query.__name__,
)
def test_query_scans_once_without_python_udfs_or_nested_loop_joins(
    spark, small_dir, query
):
    plan = final_plan(query(spark, small_dir))
    assert count_review_scans(plan) == 1
    assert plan.count("split(") <= 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [profiling.explore_reviews, profiling.profile_reviews]
)
def test_report_scans_once_and_checkpoints_only_counts(
    spark, small_dir, monkeypatch, query
):
    checkpoint_calls = []

    def spy_cut_lineage(df):
        checkpoint_calls.append(df)
        return cut_lineage(df)

    monkeypatch.setattr("starsift.operators.profiling.cut_lineage", spy_cut_lineage)
    assert count_review_scans(final_plan(query(spark, small_dir))) == 0
    [counts_df] = checkpoint_calls
    assert count_review_scans(final_plan(counts_df)) == 1 and counts_df.columns == [
        "field",
        "value",
        "count",
    ]


def test_monthly_features_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = final_plan(businesses.calendar_month_features(spark, small_dir))
    assert (
        "ReadSchema: struct<business_id:string,stars:double,text:string,date:string>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(text\)", plan)
    assert plan.count("Exchange hashpartitioning") == 2


def test_bucketed_ranking_scans_once(spark, small_dir):
    assert (
        count_review_scans(
            final_plan(rank_columns(Dataset(spark, small_dir).reviews(), VOTE_COLUMNS))
        )
        == 1
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir):
    plan = final_plan(businesses.business_rating_movers(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_history_features_distribute_hot_key_across_partitions(skewed, set_conf):
    set_conf(
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    features_df = history_features(skewed).withColumn("task", spark_partition_id())
    assert features_df.toPandas().task.value_counts(normalize=True).max() < 0.15


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_ROWS])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (rating.review_history_features, HISTORY_FEATURES),
        (businesses.bias_adjusted_ratings, BIAS_ADJUSTED_RATINGS),
    ],
    ids=["history", "bias"],
)
def test_hot_key_handling_matches_reference_sql(
    spark, awkward_dir, monkeypatch, query, sql, broadcast_limit
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(bias, "MAX_PARTITION_PAIRS", 50)
    assert_same_rows(query(spark, awkward_dir), run_sql(awkward_dir, sql))


def test_daily_totals_use_skew_join_when_not_broadcast(skewed, set_conf, monkeypatch):
    set_conf(LARGE_SCALE_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert final_plan(history_features(skewed)).count("skew=true") == 2


def test_read_after_upsert_uses_skew_join_for_hot_key(
    spark, skewed, set_conf, tmp_path
):
    set_conf(LARGE_SCALE_CONF)
    write_table(skewed, str(tmp_path))
    table = KeyedTable(spark, str(tmp_path), ["user_id"])
    table.upsert(skewed.where("user_id = '7'").limit(1))
    assert "skew=true" in final_plan(table.read())


def test_salting_balances_partitions_and_preserves_join_results(skewed):
    key = SaltedKey.detect(skewed, "user_id", skewed.count(), partitions=16)
    salted_df = key.split(skewed, by="review_id").repartition(16, *key.columns)
    max_partition_rows = (
        salted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 0.15 * skewed.count()

    lookup_df = skewed.groupBy("user_id").count()
    joined_df = salted_df.join(key.replicate(lookup_df), key.columns).select(
        "review_id", "count"
    )
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "user_id").select("review_id", "count")
    )


def test_rebalance_avoids_sort_and_distributes_duplicate_values(spark, set_conf):
    set_conf(LARGE_SCALE_CONF)
    df = spark.range(90_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 'copy', md5(string(id))) AS `the.text`",
        "map('number', id) AS tags",
    )
    assert "RoundRobinPartitioning" not in final_plan(rebalance(df))
    rebalanced_pdf = rebalance(df).withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(rebalanced_pdf) == 90_000
        and rebalanced_pdf.task.value_counts(normalize=True).max() < 0.15
    )
