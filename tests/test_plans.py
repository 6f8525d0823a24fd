"""Physical plans have the shape that scales: pruned scans, one parse per row, equi-joins on values,
no single-task stage over raw rows and no Python evaluation in relational queries."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from eventtally.operators import activity as act
from eventtally.operators import clicks, ordinal
from eventtally.plans import activity_queries as aq
from eventtally.plans import click_queries as cq
from eventtally.plans import pair_queries as pq
from tests.conftest import assert_same_rows, data_dir, spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def where():
    return data_dir("sf0.01")


def test_minute_counts_scan_once_and_parse_once(spark, where):
    text = plan(aq.minute_action_counts(spark, where))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<time:string,action:string>" in text
    assert text.count("RLIKE") == 1
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_pair_search_is_an_equi_join_on_values(spark, where):
    text = plan(pq.pair_sum_matches(spark, where))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert ("SortMergeJoin" in text or "HashJoin" in text) and "_want" in text


def test_pair_counts_never_list_position_pairs(spark, where):
    assert "Join" not in plan(pq.pair_sum_count(spark, where))
    by_target = plan(pq.pair_sum_count_by_target(spark, where))
    joins = [line for line in by_target.splitlines() if "Join" in line]
    assert joins and all("_block" in line and "pos" not in line for line in joins)
    assert "CartesianProduct" not in by_target and "NestedLoopJoin" not in by_target


@pytest.mark.parametrize("query", [cq.ctr_blocks, cq.click_row_numbers, cq.forward_thirty_row_counts, cq.ctr_checkpoint_report])
def test_click_numbering_never_funnels_rows_into_one_task(spark, where, query):
    # The only single-partition exchanges allowed gather one partial aggregate row per task (the id span).
    lines = [line.strip(" +-:") for line in plan(query(spark, where)).splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange SinglePartition"):
            assert lines[i + 1].removeprefix("Object").startswith("HashAggregate(keys=[], functions=[partial_")


@pytest.mark.parametrize("query, keys", [
    (cq.click_row_numbers, ("product_id", "impression_id")),
    (cq.ctr_blocks, ("product_id", "impression_id")),
    (cq.forward_thirty_row_counts, ("product_id", "impression_id")),
    (cq.top_ctr_blocks, ("product_id", "impression_id")),
    (aq.landing_file_report, ("source_file", "event_id")),
])
def test_rows_are_dealt_out_before_nearly_unique_keys_are_grouped(spark, where, monkeypatch, query, keys):
    whole = spark_rows(query(spark, where))
    monkeypatch.setattr(ordinal, "TASK_ROWS", 700, raising=False)
    dealt = query(spark, where)
    exchanges = [line for line in plan(dealt).splitlines() if "REPARTITION_BY_NUM" in line and all(k in line for k in keys)]
    # Once apart by origin, once to merge.
    assert {"_origin" in line for line in exchanges} == {True, False}
    assert_same_rows(spark_rows(dealt), whole)


@pytest.mark.parametrize("query, key", [
    (cq.click_row_numbers, "_date"),
    (cq.ctr_blocks, "_date"),
    (cq.ctr_blocks, "block"),
    (cq.top_ctr_blocks, "block"),
    (cq.top_ctr_blocks, "product_id"),
    (cq.forward_thirty_row_counts, "_date"),
    (cq.forward_thirty_row_counts, "_chunk"),
])
def test_click_rows_are_spread_over_more_tasks_as_the_log_grows(spark, where, monkeypatch, query, key):
    tasks = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.read.parquet(f"{where}/click_log.parquet").where("product_id is not null").count()
    monkeypatch.setattr(ordinal, "TASK_ROWS", rows // tasks)
    dealt = re.findall(rf"hashpartitioning\([^()]*\b{key}#[^()]*, (\d+)\)", plan(query(spark, where)))
    assert dealt and all(int(n) >= tasks for n in dealt)


def test_id_ranges_add_no_filter_that_would_have_the_log_shuffled_twice(spark, where, monkeypatch):
    monkeypatch.setattr(ordinal, "TASK_ROWS", 700)
    text = plan(clicks.click_row_numbers(spark.read.parquet(f"{where}/click_log.parquet"), bucket_rows=5_000))
    # Both sides of the join read the same impressions; a filter on one side would keep Spark from reusing them.
    assert "_id_range" in text and "isnotnull(aggregate(" not in text


def test_top_blocks_stay_the_same_when_products_span_several_ranges(spark, where, monkeypatch):
    whole = spark_rows(cq.top_ctr_blocks(spark, where))
    monkeypatch.setattr(clicks, "RANKED_BLOCKS", 2)
    assert_same_rows(spark_rows(cq.top_ctr_blocks(spark, where)), whole)


def test_top_blocks_number_only_the_merged_top_rows(spark, where):
    lines = [line.strip(" +-:") for line in plan(cq.top_ctr_blocks(spark, where)).splitlines()]
    unpartitioned = [i for i, line in enumerate(lines) if line.startswith("Window [row_number() windowspecdefinition(click")]
    assert len(unpartitioned) == 1
    assert lines[unpartitioned[0] + 1].startswith("TakeOrderedAndProject(limit=3")


def test_minute_numbering_sees_only_day_counts_in_one_task(spark, where):
    lines = [line.strip(" +-:") for line in plan(aq.row_block_totals(spark, where)).splitlines()]
    singles = [i for i, line in enumerate(lines) if line.startswith("Exchange SinglePartition")]
    assert singles
    assert all(lines[i + 1].startswith("HashAggregate(keys=[_day") for i in singles)


@pytest.mark.parametrize(
    "query",
    [
        aq.minute_action_counts, aq.row_block_totals, aq.time_bucket_totals, aq.peak_open_buckets,
        aq.daily_activity_summary, cq.ctr_blocks, cq.ctr_checkpoint_report, cq.top_ctr_report,
        cq.category_click_rates, pq.pair_sum_matches, pq.pair_sum_count_by_target,
    ],
)
def test_relational_queries_stay_in_the_jvm(spark, where, query):
    text = plan(query(spark, where))
    assert not any(node in text for node in PYTHON_NODES)


def test_peak_broadcasts_only_the_one_row_maximum(spark, where):
    text = plan(aq.peak_open_buckets(spark, where))
    assert "LeftSemi" in text and "BroadcastExchange" in text


def test_backfill_day_range_reaches_the_parquet_reader(spark, where):
    activity = spark.read.parquet(f"{where}/activity_log.parquet").select("time", "action")
    first, after = dt.date(2024, 3, 10), dt.date(2024, 3, 13)
    picked = activity.where((F.col("time") >= F.lit(first.isoformat())) & (F.col("time") < F.lit(after.isoformat())))
    text = plan(act.minute_action_counts(picked))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2024-03-10), LessThan(time,2024-03-13)" in text
