"""Streaming jobs end equal to their batch counterparts after a stop and restart, and a restart with no
new files changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from eventtally.operators import activity as act
from eventtally.operators import clicks as clk
from eventtally.operators import quality
from eventtally.streaming import activity_stream as acs
from eventtally.streaming import click_stream as cls
from eventtally.streaming import tables
from tests.conftest import data_dir


def _split(df, column):
    cut = df.select(F.percentile_approx(column, 0.5)).first()[0]
    return df.where(F.col(column) <= cut), df.where(F.col(column) > cut)


def _paths(*names):
    root = tempfile.mkdtemp(prefix="stream-")
    return [f"{root}/{n}" for n in names]


def test_minute_counts_survive_a_restart(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/activity_log.parquet")
    first, second = _split(rows, "received_at")
    landing, table, ckpt, qckpt, quarantine = _paths("landing", "table", "ckpt", "qckpt", "quarantine")

    def run():
        records = acs.read_activity_landing(spark, landing, max_files_per_trigger=1)
        for q in (
            acs.start_activity_counts(records, table, ckpt, available_now=True),
            acs.start_activity_quarantine(records, quarantine, qckpt, available_now=True),
        ):
            q.awaitTermination()

    first.repartition(3).write.parquet(f"{landing}/a")
    run()
    second.repartition(3).write.parquet(f"{landing}/b")
    run()
    expected = sorted(act.minute_action_counts(rows).collect())
    assert sorted(acs.read_counts_table(spark, table).collect()) == expected
    run()
    assert sorted(acs.read_counts_table(spark, table).collect()) == expected
    assert spark.read.parquet(quarantine).count() == quality.activity_quarantine(rows).count()


def test_period_totals_and_peak(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/activity_log.parquet")
    landing, table, ckpt = _paths("landing", "table", "ckpt")
    rows.repartition(4).write.parquet(f"{landing}/a")
    records = acs.read_activity_landing(spark, landing, max_files_per_trigger=2)
    acs.start_activity_counts(records, table, ckpt, 10, available_now=True).awaitTermination()
    buckets = act.time_bucket_totals(rows)
    assert sorted(acs.read_counts_table(spark, table).collect()) == sorted(buckets.collect())
    assert sorted(acs.read_peak(spark, table).collect()) == sorted(act.peak_rows(buckets).collect())


def test_daily_clicks_and_dedup_survive_a_restart(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/click_log.parquet")
    first, second = _split(rows, "logged_at")
    # A copy of the last impression logged before the stop arrives again right after the restart.
    replay = first.orderBy(F.col("logged_at").desc(), "impression_id").limit(1)
    landing, table, ckpt, dedup, dckpt = _paths("landing", "table", "ckpt", "dedup", "dckpt")

    def run():
        clicks = cls.read_click_landing(spark, landing, max_files_per_trigger=1)
        cls.start_daily_clicks(clicks, table, ckpt, available_now=True).awaitTermination()
        cls.start_click_dedup(clicks, dedup, dckpt, available_now=True).awaitTermination()

    first.repartition(2).write.parquet(f"{landing}/a")
    run()
    replay.coalesce(1).write.parquet(f"{landing}/b0")
    second.repartition(2).write.parquet(f"{landing}/b1")
    run()
    everything = rows.unionByName(replay)
    assert sorted(cls.read_daily_clicks(spark, table).collect()) == sorted(clk.product_daily_clicks(everything).collect())
    out = cls.read_unique_clicks(spark, dedup)
    assert out.count() == out.select("impression_id").distinct().count() == rows.select("impression_id").distinct().count()


def test_future_dates_and_late_files_lose_no_rows(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/click_log.parquet")
    first, second = _split(rows, "logged_at")
    future = rows.limit(1).select(
        F.lit(-1).cast("bigint").alias("impression_id"), F.lit(1).cast("bigint").alias("product_id"), F.lit(True).alias("click"),
        F.lit(dt.date(2031, 1, 1)).alias("date"), F.lit("2031-01-01 00:00:00").cast("timestamp_ntz").alias("logged_at"),
    )
    landing, table, ckpt, dedup, dckpt = _paths("landing", "table", "ckpt", "dedup", "dckpt")
    # The newest rows land first, a row from the future with them, and the oldest last.
    for name, part in (("a", second.unionByName(future)), ("b", first), ("c", first.limit(50))):
        part.coalesce(1).write.parquet(f"{landing}/{name}")
        clicks = cls.read_click_landing(spark, landing)
        cls.start_daily_clicks(clicks, table, ckpt, available_now=True).awaitTermination()
        cls.start_click_dedup(clicks, dedup, dckpt, available_now=True).awaitTermination()
    landed = spark.read.parquet(f"{landing}/*")
    assert sorted(cls.read_daily_clicks(spark, table).collect()) == sorted(clk.product_daily_clicks(landed).collect())
    out = cls.read_unique_clicks(spark, dedup)
    assert out.count() == out.distinct().count() == landed.select("impression_id").distinct().count()
    cls.compact_unique_clicks(spark, dedup)
    assert out.exceptAll(cls.read_unique_clicks(spark, dedup)).count() == 0


def test_a_stop_before_the_commit_replays_the_batch_without_counting_twice(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/activity_log.parquet")
    landing, table, ckpt = _paths("landing", "table", "ckpt")
    rows.repartition(3).write.parquet(f"{landing}/a")

    def run():
        records = acs.read_activity_landing(spark, landing, max_files_per_trigger=1)
        acs.start_activity_counts(records, table, ckpt, available_now=True).awaitTermination()

    run()
    # As if the stream had stopped after it stored the last batch and before it noted so.
    for name in ("2", ".2.crc"):
        Path(ckpt, "commits", name).unlink()
    expected = sorted(act.minute_action_counts(rows).collect())
    run()
    assert sorted(acs.read_counts_table(spark, table).collect()) == expected
    acs.compact_counts(spark, table)
    assert sorted(acs.read_counts_table(spark, table).collect()) == expected
    rows.coalesce(1).write.parquet(f"{landing}/b")
    run()
    assert sorted(acs.read_counts_table(spark, table).collect()) == sorted(act.minute_action_counts(rows.union(rows)).collect())


def test_a_batch_written_in_part_does_not_count(spark):
    (table,) = _paths("table")
    two = spark.range(2)
    two.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch=000000000000-new-stopped")
    assert tables.read_batches(spark, table, "id bigint").count() == 0
    tables.write_batch(two, table, 0)
    tables.write_batch(two, table, 0)
    assert tables.read_batches(spark, table, "id bigint").count() == 2
