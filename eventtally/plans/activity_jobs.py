"""Batch jobs of the activity workload: count, store, report, rerun.

Layout written by :func:`activity_counts_job` under an output folder::

    minutes/   Parquet, one row per minute with opens and closes
    totals/    Parquet, sums over runs of ten minute rows
    averages/  header CSV, totals with per-minute averages, sorted by timestamp across files
    peak/      header CSV, the runs tied for the most opens

Each later step reads what the earlier step stored, so a report never recomputes (or disagrees with) the
stored counts, and a lost executor only costs the tasks of the step that was running.
:func:`run_activity_pipeline` writes each run to its own folder and publishes it with a marker.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions.timeparse import day_of_minute, minute_key_text
from eventtally.operators import activity as act
from eventtally.session import fresh_path
from eventtally.sources.activity_export import read_activity_export
from eventtally.sources.paths import child_dirs, committed, data_files
from eventtally.sources.published import publish, published
from eventtally.sources.sinks import write_csv, write_parquet

MINUTES = "minutes"
TOTALS = "totals"
AVERAGES = "averages"
PEAK = "peak"


def activity_counts_job(activity: DataFrame, out_dir: str, clock: int = 24) -> dict[str, str]:
    """Count opens and closes per minute, store them, cut the stored minute rows into runs of ten and
    store those totals. Returns the two output paths."""
    spark = activity.sparkSession
    minutes_path, totals_path = f"{out_dir}/{MINUTES}", f"{out_dir}/{TOTALS}"
    write_parquet(act.minute_action_counts(activity, clock=clock), minutes_path)
    stored = spark.read.parquet(minutes_path)
    write_parquet(act.row_block_totals(stored), totals_path)
    return {MINUTES: minutes_path, TOTALS: totals_path}


def _read_committed(spark: SparkSession, path: str) -> DataFrame:
    if not committed(spark, path):
        raise FileNotFoundError(f"no completed output at {path}")
    return spark.read.parquet(path)


def activity_average_report(spark: SparkSession, totals_path: str, out_path: str) -> str:
    """Write stored totals with ``average`` = (opens + closes) / 10 as header CSV, ascending by timestamp
    across files in name order."""
    totals = _read_committed(spark, totals_path)
    write_csv(act.actions_per_minute(totals), out_path, sort_by=[act.KEY])
    return out_path


def activity_peak_report(spark: SparkSession, totals_path: str, out_path: str) -> str:
    """Write every stored totals row tied for the most opens as header CSV."""
    totals = _read_committed(spark, totals_path)
    write_csv(act.peak_rows(totals), out_path)
    return out_path


RUNS = "runs"


def run_activity_pipeline(activity: DataFrame, out_dir: str, run_id: str | None = None) -> str:
    """Run the counts job, then both reports on the totals it stored, and publish the run.

    Every run writes all four outputs into its own folder ``runs/<run_id>``; only after the last one is
    complete does it add a marker under ``_published`` naming the run and the time it was published.
    Markers are only ever added, never rewritten, so a stop at any point leaves the last published run in
    force, and a rerun publishes a complete, consistent set of four outputs. Returns the run folder."""
    spark = activity.sparkSession
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    root = f"{out_dir}/{RUNS}/{run_id}"
    paths = activity_counts_job(activity, root)
    activity_average_report(spark, paths[TOTALS], f"{root}/{AVERAGES}")
    activity_peak_report(spark, paths[TOTALS], f"{root}/{PEAK}")
    publish(spark, out_dir, run_id)
    return root


def current_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the last published pipeline run under ``out_dir``."""
    return f"{out_dir}/{RUNS}/{published(spark, out_dir)}"


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a header CSV report written by these jobs with its declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


AVERAGES_SCHEMA = "timestamp string, actions_count_open bigint, actions_count_close bigint, average double"
PEAK_SCHEMA = "timestamp string, actions_count_open bigint"


# --- per-day storage and backfill -------------------------------------------------------------------------


def minutes_by_day(activity: DataFrame) -> DataFrame:
    """Minute counts with their calendar ``day``, the partition column of the stored per-minute table."""
    m = act.minute_counts_numeric(activity)
    return m.select(minute_key_text("minute").alias(act.KEY), act.OPENS, act.CLOSES, day_of_minute("minute").alias("day"))


def store_minutes_by_day(activity: DataFrame, table_dir: str) -> None:
    """Write the per-minute table partitioned by day, replacing whatever was stored."""
    minutes_by_day(activity).repartition("day").write.mode("overwrite").partitionBy("day").parquet(table_dir)


def backfill_minute_days(activity: DataFrame, table_dir: str, first_day: dt.date, last_day: dt.date) -> None:
    """Recompute the minute rows of ``first_day .. last_day`` (inclusive) and replace only those days'
    partitions; other days' files are not touched.

    Valid time text starts with its ``YYYY-MM-DD`` date, so a text range on the raw column selects the
    days exactly and can skip whole row groups in the Parquet scan. The few new minute rows are stored first;
    then the partitions of their days are replaced, and stored days that no longer have rows are emptied."""
    spark = activity.sparkSession
    after_last = last_day + dt.timedelta(days=1)
    picked = activity.where((F.col("time") >= F.lit(first_day.isoformat())) & (F.col("time") < F.lit(after_last.isoformat())))
    recount = fresh_path(spark, "recounted-days")
    minutes_by_day(picked).where(F.col("day").between(F.lit(first_day), F.lit(last_day))).write.parquet(recount)
    fresh = spark.read.parquet(recount)
    (
        fresh.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_dir)
    )
    counted = {f"day={row[0]}" for row in fresh.select("day").distinct().collect()}
    for name in child_dirs(spark, table_dir):
        if f"day={first_day}" <= name <= f"day={last_day}" and name not in counted:
            fresh.drop("day").limit(0).write.mode("overwrite").parquet(f"{table_dir}/{name}")


def read_minutes_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored per-minute table."""
    return spark.read.parquet(table_dir).select(act.KEY, act.OPENS, act.CLOSES)


# --- incremental upsert by landing file -------------------------------------------------------------------

_VERSION_PREFIX = "v"


def _committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    versions = []
    for name in child_dirs(spark, root):
        if not name.startswith(_VERSION_PREFIX):
            continue
        number = name[len(_VERSION_PREFIX):].split("-", 1)[0]
        if number.isdigit() and committed(spark, f"{root}/{name}/applied"):
            versions.append((int(number), f"{root}/{name}"))
    return sorted(versions)


def latest_minute_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored per-minute table of the last committed version under ``root``, or None."""
    versions = _committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{versions[-1][1]}/minutes").select(
        minute_key_text("minute").alias(act.KEY), act.OPENS, act.CLOSES
    )


def _stored_version(spark: SparkSession, root: str) -> tuple[int, DataFrame, DataFrame]:
    """Number, applied files and minute counts of the last committed version; 0 and empty tables before the first."""
    versions = _committed_versions(spark, root)
    if versions:
        number, previous = versions[-1]
        return number, spark.read.parquet(f"{previous}/applied"), spark.read.parquet(f"{previous}/minutes")
    minutes = spark.createDataFrame([], f"minute bigint, {act.OPENS} bigint, {act.CLOSES} bigint")
    return 0, spark.createDataFrame([], "source_file string"), minutes


def _add_version(root: str, number: int, fresh: DataFrame, stored: DataFrame, applied: DataFrame) -> str:
    """Write the next version: ``stored`` counts with those of ``fresh`` rows added, then the ``applied`` files."""
    merged = (
        stored.unionByName(act.minute_counts_numeric(fresh))
        .groupBy("minute")
        .agg(F.sum(act.OPENS).cast("bigint").alias(act.OPENS), F.sum(act.CLOSES).cast("bigint").alias(act.CLOSES))
    )
    target = f"{root}/{_VERSION_PREFIX}{number:06d}-{uuid.uuid4().hex[:8]}"
    write_parquet(merged, f"{target}/minutes")
    applied.coalesce(1).write.mode("overwrite").parquet(f"{target}/applied")
    return target


def merge_landing_files(activity: DataFrame, root: str) -> str | None:
    """Fold the activity rows of landing files not yet applied into the stored per-minute table.

    The table is kept as numbered versions under ``root``; each holds ``minutes`` (the full table) and
    ``applied`` (every source file folded in so far), written in that order. A version counts only once
    ``applied`` is complete, so a stop at any point leaves the previous version in force and a rerun
    applies the same files again to it: nothing is lost or counted twice. Files already applied are
    skipped. Returns the new version folder, or None when there was nothing new.

    The new files are found among all rows of ``activity``; :func:`merge_landing_folder` finds them by name instead."""
    number, applied, stored = _stored_version(activity.sparkSession, root)
    fresh = activity.join(applied, "source_file", "left_anti")
    new_files = fresh.select("source_file").distinct()
    if new_files.isEmpty():
        return None
    return _add_version(root, number + 1, fresh, stored, applied.unionByName(new_files))


def new_landing_files(spark: SparkSession, landing_dir: str, root: str) -> list[str]:
    """Paths of the files at any depth under ``landing_dir`` that the table at ``root`` does not hold yet."""
    applied = {row["source_file"] for row in _stored_version(spark, root)[1].collect()}
    return [path for path in data_files(spark, landing_dir) if path not in applied]


def merge_landing_folder(spark: SparkSession, landing_dir: str, root: str) -> str | None:
    """Fold the new files of a landing folder into the per-minute table, as :func:`merge_landing_files` does.

    The folder is listed first and compared with the names of the files already applied, so a run opens new files only,
    whatever has piled up. Files are Parquet if their names end in ``.parquet``, else header CSV. A file must keep
    its path and be complete when it appears. Use one of the two functions for a table, not both."""
    files = new_landing_files(spark, landing_dir, root)
    if not files:
        return None
    number, applied, stored = _stored_version(spark, root)
    by_format = [[f for f in files if f.endswith(".parquet") is parquet] for parquet in (True, False)]
    parts = [read_activity_export(spark, *group).select("time", "action") for group in by_format if group]
    fresh = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    names = spark.createDataFrame([(f,) for f in files], "source_file string")
    return _add_version(root, number + 1, fresh, stored, applied.unionByName(names))
