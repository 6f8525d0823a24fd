"""Whole-table properties: counts are conserved from rows to minutes to blocks and periods, rates stay in
range, and results do not depend on input order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventtally.functions.timeparse import parse_event_time
from eventtally.operators import activity as act
from eventtally.operators import clicks as clk
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def activity(spark, request):
    return spark.read.parquet(f"{data_dir(request.param)}/activity_log.parquet")


def _totals(df):
    row = df.agg(F.sum(act.OPENS), F.sum(act.CLOSES)).first()
    return (row[0] or 0, row[1] or 0)


def test_counts_are_conserved(activity):
    kind = F.lower("action")
    valid = activity.where(parse_event_time("time").isNotNull())
    expected = (valid.where(kind == "open").count(), valid.where(kind == "close").count())
    minutes = act.minute_action_counts(activity)
    assert _totals(minutes) == expected
    assert _totals(act.minute_action_counts(activity, clock=12)) == expected
    assert _totals(act.row_block_totals(minutes)) == expected
    assert _totals(act.time_bucket_totals(activity)) == expected
    assert act.row_block_totals(minutes).count() == -(-minutes.count() // 10)


def test_results_ignore_order_and_partitioning(activity):
    base = sorted(act.row_block_totals(act.minute_action_counts(activity)).collect())
    shuffled = activity.orderBy(F.rand(5)).repartition(11)
    assert sorted(act.row_block_totals(act.minute_action_counts(shuffled)).collect()) == base


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_block_rates_stay_in_range_and_cover_every_row(spark, folder):
    clicks = spark.read.parquet(f"{data_dir(folder)}/click_log.parquet")
    blocks = clk.ctr_blocks(clicks)
    row = blocks.agg(F.min("click_through_rate"), F.max("click_through_rate"), F.sum("impressions"), F.max("impressions")).first()
    assert 0.0 <= row[0] and row[1] <= 100.0
    assert row[2] == clicks.where(F.col("product_id").isNotNull()).count()
    assert row[3] <= 30
