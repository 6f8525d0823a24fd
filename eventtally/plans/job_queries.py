"""Queries that run a storing job and return what it stored, over a data folder of input tables.

Outputs go to fresh folders under the session's work folder (``spark.checkpoint.dir``), which on a
cluster is shared storage; each call writes a new folder and never touches earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventtally.functions.timeparse import minute_key_text, minute_number, parse_event_time
from eventtally.operators import activity as act
from eventtally.operators import clicks as clk
from eventtally.operators import pairs, quality
from eventtally.plans import activity_jobs as jobs
from eventtally.session import fresh_path
from eventtally.sources.activity_export import read_activity_export
from eventtally.sources.published import read_replaced, replace_table
from eventtally.sources.sinks import write_parquet, write_single_csv
from eventtally.sources.tables import ACTIVITY_LOG, CLICK_LOG, INPUT_TABLES, INT_ARRAYS, PRODUCT_CATALOG, read_table, table_path


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activity_export(spark, table_path(data_dir, ACTIVITY_LOG))


def minutes_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute counts as Parquet (2 files up to 100,000 rows, at least 5 above) and read them
    back."""
    out = fresh_path(spark, "minutes")
    write_parquet(act.minute_action_counts(_export(spark, data_dir).select("time", "action")), out)
    return spark.read.parquet(out)


def earliest_events(activity: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` earliest validly timed rows by parsed time, then event id: ``event_id, time, action``.

    ``orderBy().limit()`` keeps ``n`` rows per task and merges them once."""
    ts = parse_event_time("time")
    return (
        activity.select("event_id", "time", "action", ts.alias("_ts"))
        .where(F.col("_ts").isNotNull())
        .orderBy("_ts", "event_id")
        .limit(n)
        .select("event_id", "time", "action")
    )


def earliest_events_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hundred earliest valid activity rows as one header CSV file and read it back."""
    activity = read_table(spark, data_dir, ACTIVITY_LOG, ["event_id", "time", "action"])
    out = fresh_path(spark, "earliest-events")
    write_single_csv(earliest_events(activity), out)
    return jobs.read_csv_report(spark, out, "event_id bigint, time string, action string")


def activity_backfill_rerun(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 3, 10),
    last_day: dt.date = dt.date(2024, 3, 12),
) -> DataFrame:
    """Store the per-minute table by day, then recompute and replace only ``first_day .. last_day``;
    returns the stored table after the rerun."""
    activity = _export(spark, data_dir).select("time", "action")
    table = fresh_path(spark, "minutes-by-day")
    jobs.store_minutes_by_day(activity, table)
    jobs.backfill_minute_days(activity, table, first_day, last_day)
    return jobs.read_minutes_by_day(spark, table)


def activity_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counts job on the export; returns the stored ten-row totals."""
    paths = jobs.activity_counts_job(_export(spark, data_dir), fresh_path(spark, "activity-counts"))
    return spark.read.parquet(paths[jobs.TOTALS])


def activity_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counts job, then the average report on the stored totals; returns the CSV report."""
    root = fresh_path(spark, "activity-average")
    paths = jobs.activity_counts_job(_export(spark, data_dir), root)
    out = jobs.activity_average_report(spark, paths[jobs.TOTALS], f"{root}/{jobs.AVERAGES}")
    return jobs.read_csv_report(spark, out, jobs.AVERAGES_SCHEMA)


def activity_peak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counts job, then the peak report on the stored totals; returns the CSV report."""
    root = fresh_path(spark, "activity-peak")
    paths = jobs.activity_counts_job(_export(spark, data_dir), root)
    out = jobs.activity_peak_report(spark, paths[jobs.TOTALS], f"{root}/{jobs.PEAK}")
    return jobs.read_csv_report(spark, out, jobs.PEAK_SCHEMA)


def activity_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole activity pipeline and return the averages of the published run."""
    out_dir = fresh_path(spark, "activity-pipeline")
    jobs.run_activity_pipeline(_export(spark, data_dir), out_dir)
    return jobs.read_csv_report(spark, f"{jobs.current_run(spark, out_dir)}/{jobs.AVERAGES}", jobs.AVERAGES_SCHEMA)


def ingest_activity(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate raw activity rows and store the outcome in one pass, partitioned by ``outcome``.

    ``outcome=kept`` holds valid opens and closes (``event_id, user_id, event_time, action,
    minute_key``), ``outcome=quarantined`` rows with a null or invalid time and their ``reason``; rows with
    a valid time and another action are only counted. Returns a one-row report of rows read, kept,
    quarantined and ignored for their action."""
    ts = parse_event_time("time")
    kind = act.action_kind()
    counted = F.coalesce(kind.isin(act.OPEN, act.CLOSE), F.lit(False))
    staged = raw.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        ts.alias("event_time"),
        F.when(counted, kind).alias("kind"),
        "time",
        "action",
        "source_file",
    ).withColumn(
        "outcome",
        F.when(F.col("event_time").isNull(), F.lit("quarantined"))
        .when(F.col("kind").isNotNull(), F.lit("kept"))
        .otherwise(F.lit("ignored")),
    )
    counts = Observation()
    outcomes = ("kept", "quarantined", "ignored")
    observed = staged.observe(
        counts, F.count(F.lit(1)).alias("rows_read"), *[F.count_if(F.col("outcome") == o).alias(f"rows_{o}") for o in outcomes]
    )
    (
        observed.where(F.col("outcome") != "ignored")
        .withColumn("reason", F.when(F.col("outcome") == "quarantined", quarantine_reason()))
        .withColumn("minute_key", minute_key_text(minute_number("event_time")))
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(out_dir)
    )
    names = ["rows_read", *[f"rows_{o}" for o in outcomes]]
    return raw.sparkSession.createDataFrame([tuple(counts.get[n] for n in names)], ", ".join(f"{n} bigint" for n in names))


def quarantine_reason():
    return F.when(F.col("time").isNull(), F.lit("null_time")).otherwise(F.lit("bad_time"))


_INGESTED = (
    "event_id bigint, user_id bigint, event_time timestamp_ntz, kind string, time string, action string, "
    "source_file string, reason string, minute_key string, outcome string"
)


def _ingested(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    # An outcome that no row has leaves no folder, so the filter is on the parent and the schema is declared.
    return spark.read.schema(_INGESTED).parquet(out_dir).where(F.col("outcome") == outcome)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept opens and closes of an ingest run."""
    return _ingested(spark, out_dir, "kept").select(
        "event_id", "user_id", "event_time", F.col("kind").alias("action"), "minute_key"
    )


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows of an ingest run: ``event_id, time, action, source_file, reason``."""
    return _ingested(spark, out_dir, "quarantined").select(
        "event_id", "time", "action", "source_file", "reason"
    )


def activity_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Parquet export through the declared all-text schema; returns the kept opens and closes."""
    out = fresh_path(spark, "activity-ingest")
    ingest_activity(_export(spark, data_dir), f"{out}/rows").write.mode("overwrite").json(f"{out}/report")
    return read_ingested(spark, f"{out}/rows")


def split_click_log_job(clicks: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean and quarantined click rows to separate folders under ``out_dir`` in one pass over the
    log (one write partitioned by outcome); returns both paths. Quarantined rows carry their ``reason``."""
    clk.split_click_log(clicks).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return {"clean": f"{out_dir}/outcome=clean", "quarantined": f"{out_dir}/outcome=quarantined"}


def click_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the click log into clean and quarantined rows; returns the quarantine."""
    clicks, out = read_table(spark, data_dir, CLICK_LOG), fresh_path(spark, "click-split")
    split_click_log_job(clicks, out)
    # The folder of an outcome that no row has does not exist, so the filter is on the parent.
    rows = spark.read.schema(clk.split_click_log(clicks).schema).parquet(out)
    return rows.where("outcome = 'quarantined'").select("impression_id", "product_id", "click", "date", "reason")


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored product table from the catalog and the click log; returns the table in force."""
    clicks = read_table(spark, data_dir, CLICK_LOG, ["product_id", "click"])
    table = fresh_path(spark, "product-scorecard")
    replace_table(clk.product_scorecard(clicks, read_table(spark, data_dir, PRODUCT_CATALOG)), table)
    return read_replaced(spark, table)


def pair_sum_report_job(arrays: DataFrame, out_dir: str, target: int = 3) -> dict[str, str]:
    """Write pair counts per array to ``counts/`` and every matching pair (positions and values) to
    ``matches/`` under ``out_dir``; returns both paths. Counting multiplies value frequencies and never
    lists pairs, so the count output does not wait on the (possibly large) listing."""
    paths = {"counts": f"{out_dir}/counts", "matches": f"{out_dir}/matches"}
    pairs.pair_sum_count(arrays, target).write.mode("overwrite").parquet(paths["counts"])
    pairs.pair_sum_matches(arrays, target).write.mode("overwrite").parquet(paths["matches"])
    return paths


def pair_sum_report(spark: SparkSession, data_dir: str, target: int = 3) -> DataFrame:
    """Run the pair report over every array; returns the stored counts (the pairs are beside them)."""
    arrays = read_table(spark, data_dir, INT_ARRAYS, ["array_id", "vals"])
    paths = pair_sum_report_job(arrays, fresh_path(spark, "pair-report"), target)
    return spark.read.parquet(paths["counts"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of every input table."""
    return quality.table_row_counts({name: read_table(spark, data_dir, name) for name in INPUT_TABLES})
