"""Tests for query plan properties that matter only at cluster scale, using small tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook import session
from holdbook.catalog import JOBS
from holdbook.operators import joins
from holdbook.operators.ranking import with_row_number
from holdbook.operators.selection import Selection
from holdbook.plans.book import Book
from holdbook.sources.landing import repartition_small_input
from tests.comparison import assert_same_rows
from tests.tables import bar, day, trade, values


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session configured to plan small tables as if they were large."""
    cluster_session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "maxMetadataStringLength": "2000",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        cluster_session.conf.set(f"spark.sql.{name}", value)
    return cluster_session


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """Return a DataFrame in which half of the rows share one key."""
    df = cluster.range(0, 40_000, numPartitions=8)
    return df.selectExpr("if(id % 2 = 0, 0, id % 999) AS key", "xxhash64(id) AS value")


def test_group_totals_use_skew_join_for_hot_key(skewed):
    assert "skew=true" in get_executed_plan(
        joins.with_group_totals(skewed, ["key"], "count(*)")
    )


def test_distributed_row_number_matches_window_on_skewed_data(skewed):
    df = skewed.withColumn("key", F.expr("nullif(key, 0)"))
    window_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("value"))
    )
    numbered_df = with_row_number(df, ["key"], [F.desc("value")], "place")
    assert_same_rows(numbered_df, df.withColumn("place", window_row_number))


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2**20, "BroadcastHash"), (10, "SortMerge")]
)
def test_keys_are_broadcast_only_within_size_limit(
    cluster, skewed, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    keys = joins.KeySet(cluster.range(1).selectExpr("bigint(NULL) AS key"), ["key"])
    unmatched_df = keys.outside(skewed.selectExpr("nullif(key, 0) AS key"))
    assert values(unmatched_df) == values(skewed.where("key <> 0"), "key")
    assert strategy in get_executed_plan(joins.KeySet(skewed, ["key"]).inside(skewed))


@pytest.mark.parametrize(
    "job",
    ["running_holdings", "institution_panel", "position_weights", "security_returns"],
)
def test_spans_are_exploded_after_last_shuffle(cluster, sample_dir, job):
    last_stage = get_executed_plan(JOBS[job](cluster, sample_dir)).split(
        "ShuffleQueryStage"
    )[0]
    assert re.search(r"Generate explode\(sequence\(span_start", last_stage)


@pytest.mark.parametrize(
    "job",
    ["twr_by_institution", "twr_vs_benchmarks", "sector_returns", "earnings_at_trade"],
)
def test_plan_avoids_single_partitions_cross_joins_and_python_udfs(
    cluster, sample_dir, job
):
    plan = get_executed_plan(JOBS[job](cluster, sample_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_twr_index_prunes_columns_and_pushes_down_filters(cluster, sample_dir):
    plan = get_executed_plan(JOBS["twr_reinvested"](cluster, sample_dir))
    assert (
        "struct<bar_id:bigint,ticker:string,price_date:date,closing_price:double>"
        in plan
    )
    assert "transaction_fee" not in plan
    assert "LessThanOrEqual(price_date,2024-12-31)" in plan
    assert "In(transaction_type, [buy,sell])" in plan


def test_prices_are_scanned_once_for_multiple_lookups(cluster, sample_dir):
    plan = get_executed_plan(JOBS["security_returns"](cluster, sample_dir))
    assert plan.count("price_bars.parquet") == 1


def test_price_lookup_is_pruned_to_selected_dates_and_held_tickers(spark, make_tables):
    bars = [bar(1, 5), bar(2, None, adjusted_dividends_price=6), bar(11, 7), bar(30, 8)]
    data_dir = make_tables(
        price_bars=[*bars, bar(1, 1, "B")], trade_ledger=[trade(1, 1)]
    )
    book = Book(spark, data_dir, selection=Selection(day(10), day(12)))
    price_months_df = book.market(
        "adjusted_dividends_price", held=book.spans
    ).price_months
    assert values(price_months_df.selectExpr("packed_key_0", "explode(prices)")) == [
        ("A", day(10), (5, 6)),
        ("A", day(11), (7, 7)),
        ("A", day(12), (7, 7)),
    ]
    # No filter runs after the explode, so it must have generated only the selected dates.
    assert (
        "Filter" not in get_executed_plan(price_months_df).split("Generate explode")[0]
    )


def test_benchmarks_are_rebased_without_shuffling_daily_investor_rows(
    cluster, sample_dir
):
    plan = get_executed_plan(JOBS["twr_vs_benchmarks"](cluster, sample_dir))
    assert "Generate explode" in plan.split("ShuffleQueryStage")[0]


def test_read_only_report_does_not_require_checkpoint_dir(
    spark, sample_dir, monkeypatch
):
    monkeypatch.delattr(session, "_checkpoint_root")
    assert JOBS["macro_view"](spark, sample_dir).count() > 0


def test_only_small_inputs_are_repartitioned(spark, sample_dir):
    low_limit_session = spark.newSession()
    low_limit_session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    small_df, large_df = (
        s.read.parquet(f"{sample_dir}/price_bars.parquet")
        for s in (spark, low_limit_session)
    )
    assert repartition_small_input(large_df) is large_df
    assert (
        repartition_small_input(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = session.new_scratch_path(spark, "trial")
    configured_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY, None)
    assert scratch_path.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "trial"
        )


def test_local_session_falls_back_to_default_checkpoint_dir():
    checkpoint_dirs: list[str] = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_path = session.new_scratch_path(
        SimpleNamespace(sparkContext=context, conf={}), "trial"
    )
    assert scratch_path.startswith(f"{checkpoint_dirs[0]}/trial-")
