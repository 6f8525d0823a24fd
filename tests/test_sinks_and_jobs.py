"""Writers, the storing jobs and their rerun guarantees."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventtally.operators import activity as act
from eventtally.plans import activity_jobs as jobs
from eventtally.plans import job_queries as jq
from eventtally.sources.activity_export import read_activity_csv, read_activity_export
from eventtally.sources.sinks import output_file_count, write_csv, write_parquet
from eventtally.sources.tables import table_path
from tests.conftest import data_dir


def _parts(path: str, ext: str) -> list[str]:
    return sorted(glob.glob(os.path.join(path, f"part-*{ext}")))


def test_file_count_policy():
    assert output_file_count(0, 2, 5) == 2
    assert output_file_count(100_000, 2, 5) == 2
    assert output_file_count(100_001, 2, 5) == 5
    assert output_file_count(999_999, 2, 5) == 5
    assert output_file_count(12_345_678, 2, 5) == 13
    assert output_file_count(100_001, 1, 3) == 3


@pytest.mark.parametrize("n,files", [(0, None), (100_000, 2), (100_001, 5), (1_000_000, 5)])
def test_parquet_writes_any_size_and_replaces(spark, n, files):
    out = tempfile.mkdtemp(prefix="sink-")
    write_parquet(spark.range(7), out)
    write_parquet(spark.range(n), out)
    assert spark.read.parquet(out).count() == n
    if files is not None:
        assert len(_parts(out, ".parquet")) == files


def test_sorted_csv_is_ordered_across_files(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    df = spark.range(250_000).selectExpr("lpad(cast((id * 7919) % 250000 as string), 12, '0') AS timestamp", "id")
    write_csv(df, out, sort_by=["timestamp"])
    files = _parts(out, ".csv")
    assert len(files) == 3
    keys = []
    for f in files:
        with open(f) as handle:
            keys += [line.split(",")[0] for line in handle.read().splitlines()[1:]]
    assert keys == sorted(keys) and len(keys) == 250_000


def test_counts_job_and_reports_agree_with_operators(spark):
    where = data_dir("sf0.01")
    activity = read_activity_export(spark, table_path(where, "activity_log"))
    out = tempfile.mkdtemp(prefix="job-")
    paths = jobs.activity_counts_job(activity, out)
    minutes = act.minute_action_counts(activity.select("time", "action"))
    assert sorted(spark.read.parquet(paths[jobs.MINUTES]).collect()) == sorted(minutes.collect())
    totals = sorted(spark.read.parquet(paths[jobs.TOTALS]).collect())
    assert totals == sorted(act.row_block_totals(minutes).collect())
    report = jobs.activity_average_report(spark, paths[jobs.TOTALS], f"{out}/averages")
    back = jobs.read_csv_report(spark, report, jobs.AVERAGES_SCHEMA).collect()
    assert [r["timestamp"] for r in back] == sorted(r["timestamp"] for r in back)
    assert len(back) == len(totals)


def test_report_refuses_missing_totals(spark):
    with pytest.raises(FileNotFoundError):
        jobs.activity_peak_report(spark, tempfile.mkdtemp(prefix="none-") + "/totals", tempfile.mkdtemp())


def test_pipeline_rerun_publishes_a_complete_new_run(spark):
    where = data_dir("sf0.001")
    activity = read_activity_export(spark, table_path(where, "activity_log"))
    out = tempfile.mkdtemp(prefix="pipeline-")
    first = jobs.run_activity_pipeline(activity, out, run_id="first")
    second = jobs.run_activity_pipeline(activity, out, run_id="second")
    assert jobs.current_run(spark, out) == second != first
    for name in (jobs.MINUTES, jobs.TOTALS, jobs.AVERAGES, jobs.PEAK):
        assert os.path.exists(os.path.join(second, name, "_SUCCESS"))
    a = jobs.read_csv_report(spark, f"{first}/{jobs.AVERAGES}", jobs.AVERAGES_SCHEMA).collect()
    b = jobs.read_csv_report(spark, f"{second}/{jobs.AVERAGES}", jobs.AVERAGES_SCHEMA).collect()
    assert a == b


def test_backfill_replaces_only_chosen_days(spark):
    where = data_dir("sf0.01")
    activity = spark.read.parquet(table_path(where, "activity_log")).select("time", "action")
    table = tempfile.mkdtemp(prefix="by-day-") + "/minutes"
    jobs.store_minutes_by_day(activity, table)
    outside = sorted(glob.glob(f"{table}/day=2024-03-20/*.parquet"))
    inside_before = sorted(glob.glob(f"{table}/day=2024-03-11/*.parquet"))
    stamps = {f: os.stat(f).st_mtime_ns for f in outside}
    jobs.backfill_minute_days(activity, table, dt.date(2024, 3, 10), dt.date(2024, 3, 12))
    assert {f: os.stat(f).st_mtime_ns for f in sorted(glob.glob(f"{table}/day=2024-03-20/*.parquet"))} == stamps
    assert sorted(glob.glob(f"{table}/day=2024-03-11/*.parquet")) != inside_before
    stored = sorted(jobs.read_minutes_by_day(spark, table).collect())
    assert stored == sorted(act.minute_action_counts(activity).collect())


def test_incremental_merge_skips_applied_files(spark):
    where = data_dir("sf0.01")
    rows = spark.read.parquet(table_path(where, "activity_log"))
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    root = tempfile.mkdtemp(prefix="versions-")
    first = rows.where(rows.source_file.isin(files[::2]))
    assert jobs.merge_landing_files(first, root) is not None
    assert jobs.merge_landing_files(first, root) is None
    jobs.merge_landing_files(rows, root)
    expected = sorted(act.minute_action_counts(rows.select("time", "action")).collect())
    assert sorted(jobs.latest_minute_counts(spark, root).collect()) == expected


def test_landing_folder_is_merged_by_file_name(spark, tmp_path):
    # Made-up landing files: one CSV and one Parquet file, then another folder, then nothing new.
    header = "event_id,time,action,user_id,received_at,source_file\n"
    row = "1,2024-03-01 10:00:0{},{},7,2024-03-01T10:00:05,a.csv\n"
    landing, root = tmp_path / "landing", str(tmp_path / "versions")
    assert jobs.merge_landing_folder(spark, str(landing), root) is None
    (landing / "eu").mkdir(parents=True)
    (landing / "eu" / "a.csv").write_text(header + row.format(1, "open") + row.format(2, "close"))
    (landing / "eu" / "_half.csv").write_text("being written")
    rows = read_activity_csv(spark, str(landing / "eu" / "a.csv"))
    rows.coalesce(1).write.parquet(str(landing / "us"))
    assert jobs.merge_landing_folder(spark, str(landing), root) is not None
    counts = lambda: [tuple(r) for r in jobs.latest_minute_counts(spark, root).collect()]
    assert counts() == [("202403011000", 2, 2)]
    (landing / "eu" / "b b.csv").write_text(header + row.format(3, "Open"))
    (new,) = jobs.new_landing_files(spark, str(landing), root)
    assert new.endswith("b b.csv")
    # A file that was applied is not opened again: spoiling it goes unnoticed.
    (landing / "eu" / "a.csv").write_text("spoiled")
    jobs.merge_landing_folder(spark, str(landing), root)
    assert counts() == [("202403011000", 3, 2)]
    assert jobs.merge_landing_folder(spark, str(landing), root) is None


def test_a_stopped_job_leaves_the_old_table_readable(spark, tmp_path):
    from eventtally.sources.published import read_replaced, replace_table

    root = str(tmp_path / "table")
    with pytest.raises(Exception):
        read_replaced(spark, root)
    replace_table(spark.range(3), root)
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, root)
    assert read_replaced(spark, root).count() == 3
    replace_table(read_replaced(spark, root).withColumn("id", F.col("id") + 1), root)
    assert sorted(r[0] for r in read_replaced(spark, root).collect()) == [1, 2, 3]


def test_csv_export_schema_is_enforced(spark, tmp_path):
    # Made-up export files: one with the declared header, one with a renamed column.
    good = tmp_path / "good.csv"
    good.write_text(
        "event_id,time,action,user_id,received_at,source_file\n"
        "1,2024-03-01 10:00:00,open,7,2024-03-01T10:00:05,a.csv\n"
        "2, 2024-03-01 10:00:00,open\t,,2024-03-01T10:00:05,a.csv\n"
    )
    bad = tmp_path / "bad.csv"
    bad.write_text("event_id,when,action,user_id,received_at,source_file\n1,x,open,1,2024-03-01T10:00:05,a.csv\n")
    rows = read_activity_csv(spark, str(good)).collect()
    assert rows[1]["time"] == " 2024-03-01 10:00:00" and rows[1]["action"] == "open\t"
    with pytest.raises(Exception):
        read_activity_csv(spark, str(bad)).collect()


def test_ingest_report_adds_up(spark):
    where = data_dir("odd")
    raw = read_activity_export(spark, table_path(where, "activity_log"))
    out = tempfile.mkdtemp(prefix="ingest-")
    report = jq.ingest_activity(raw, out).first()
    assert report["rows_read"] == raw.count()
    assert report["rows_read"] == report["rows_kept"] + report["rows_quarantined"] + report["rows_ignored"]
    assert jq.read_ingested(spark, out).count() == report["rows_kept"]
    assert jq.read_ingest_quarantine(spark, out).count() == report["rows_quarantined"]


@pytest.mark.parametrize("times", [["2024-03-01 10:00:00"], ["yesterday", None], []])
def test_ingest_of_only_good_only_bad_or_no_rows(spark, tmp_path, times):
    rows = [(str(i), t, "open", None, None, "a.csv") for i, t in enumerate(times)]
    raw = spark.createDataFrame(rows, "event_id string, time string, action string, user_id string, received_at string, source_file string")
    out, good = str(tmp_path / "rows"), sum(t == "2024-03-01 10:00:00" for t in times)
    assert tuple(jq.ingest_activity(raw, out).first()) == (len(times), good, len(times) - good, 0)
    assert jq.read_ingested(spark, out).count() == good
    assert jq.read_ingest_quarantine(spark, out).count() == len(times) - good


def test_line_breaks_in_quoted_csv_values_stay(spark, tmp_path):
    rows = [("1", "2024-03-01 10:00:00", "open\nclose", "1", "x", "a.csv"), ("2", "2024-03-01 10:00:00", "a\r\nb", "1", "x", "a.csv")]
    written = spark.createDataFrame(rows, "event_id string, time string, action string, user_id string, received_at string, source_file string")
    write_csv(written, str(tmp_path / "export"))
    assert sorted(map(tuple, read_activity_csv(spark, str(tmp_path / "export")).collect())) == rows


def test_click_split_keeps_every_row(spark):
    where = data_dir("odd")
    total = spark.read.parquet(table_path(where, "click_log")).count()
    quarantined = jq.click_log_quarantine(spark, where).count()
    assert 0 < quarantined < total


def test_catalog_tables_feed_the_same_operators(spark):
    from eventtally.sources.tables import read_catalog_table

    where = data_dir("sf0.001")
    spark.read.parquet(table_path(where, "activity_log")).createOrReplaceTempView("activity_log_view")
    try:
        by_name = act.minute_action_counts(read_catalog_table(spark, "activity_log_view", ["time", "action"]))
        by_path = act.minute_action_counts(spark.read.parquet(table_path(where, "activity_log")))
        assert sorted(by_name.collect()) == sorted(by_path.collect())
    finally:
        spark.catalog.dropTempView("activity_log_view")


def test_backfill_clears_a_day_that_lost_all_rows(spark):
    where = data_dir("sf0.01")
    activity = spark.read.parquet(table_path(where, "activity_log")).select("time", "action")
    table = tempfile.mkdtemp(prefix="by-day-") + "/minutes"
    jobs.store_minutes_by_day(activity, table)
    # Rerun the 11th with input that no longer holds any row of that day.
    without_day = activity.where(~F.col("time").startswith("2024-03-11"))
    jobs.backfill_minute_days(without_day, table, dt.date(2024, 3, 11), dt.date(2024, 3, 11))
    stored = sorted(jobs.read_minutes_by_day(spark, table).collect())
    assert stored == sorted(act.minute_action_counts(without_day).collect())
    assert not any(r["timestamp"].startswith("20240311") for r in stored)
    assert sorted(spark.read.parquet(table).drop("day").collect()) == stored


def test_parquet_export_missing_a_column_is_refused(spark, tmp_path):
    where = data_dir("sf0.001")
    partial = str(tmp_path / "activity_log.parquet")
    spark.read.parquet(table_path(where, "activity_log")).drop("source_file").write.parquet(partial)
    with pytest.raises(ValueError):
        read_activity_export(spark, partial)
    text = read_activity_export(spark, table_path(where, "activity_log"))
    assert dict(text.dtypes) == {c: "string" for c in text.columns}


def test_a_clean_click_log_has_an_empty_quarantine(spark, tmp_path):
    from eventtally.plans.job_queries import click_log_quarantine

    spark.sql("select 1L impression_id, 2L product_id, true click, date'2024-01-01' date, timestamp_ntz'2024-01-01 10:00:00' logged_at").write.parquet(
        str(tmp_path / "click_log.parquet")
    )
    assert click_log_quarantine(spark, str(tmp_path)).count() == 0


def test_row_blocks_see_a_file_added_between_two_calls(spark, tmp_path):
    from eventtally.plans.activity_queries import row_block_totals

    rows = spark.sql("select '2024-03-01 10:00:00' time, 'open' action")
    for expected in (1, 2):
        rows.write.mode("append").parquet(str(tmp_path / "activity_log.parquet"))
        assert row_block_totals(spark, str(tmp_path)).first()["actions_count_open"] == expected
