"""Activity queries over a data folder holding ``activity_log.parquet``.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. Queries that number minute rows
write the minute table to the work folder first: it is small (at most 1,440 rows per day) and the numbering reads
it twice. Each call counts anew, so it sees every file of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventtally.operators import activity as act
from eventtally.operators import quality, sessions, sketches
from eventtally.session import fresh_path
from eventtally.sources.tables import ACTIVITY_LOG, read_table


def _activity(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LOG, columns or None)


def _minutes(spark: SparkSession, data_dir: str, clock: int = 24, store: bool = False) -> DataFrame:
    minutes = act.minute_action_counts(_activity(spark, data_dir, "time", "action"), clock=clock)
    if not store:
        return minutes
    path = fresh_path(spark, "minutes")
    minutes.write.parquet(path)
    return spark.read.schema(minutes.schema).parquet(path)


def minute_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per minute, 24-hour keys."""
    return _minutes(spark, data_dir)


def minute_action_counts_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per 12-hour-dial minute key, morning and afternoon merged."""
    return _minutes(spark, data_dir, clock=12)


def row_block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums over runs of ten minute rows (24-hour keys)."""
    return act.row_block_totals(_minutes(spark, data_dir, store=True))


def row_block_totals_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums over runs of ten minute rows keyed on the 12-hour dial."""
    return act.row_block_totals(_minutes(spark, data_dir, clock=12, store=True))


def time_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per clock-aligned ten-minute period."""
    return act.time_bucket_totals(_activity(spark, data_dir, "time", "action"))


def actions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute period totals with the average actions per minute."""
    return act.actions_per_minute(time_bucket_totals(spark, data_dir))


def peak_open_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute periods tied for the most opens."""
    return act.peak_rows(time_bucket_totals(spark, data_dir))


def peak_open_row_blocks_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ten 12-hour minute rows tied for the most opens."""
    return act.peak_rows(row_block_totals_12h(spark, data_dir))


def max_opens_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest open count of any minute and how many minutes reach it."""
    return act.max_opens_per_minute(_minutes(spark, data_dir))


def every_tenth_minute_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rows 1, 11, 21, ... in key order."""
    return act.every_nth_row(_minutes(spark, data_dir, store=True))


def minute_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All minute rows numbered in key order."""
    return act.minute_ordinal(_minutes(spark, data_dir, store=True)).select(
        "row_num", act.KEY, act.OPENS, act.CLOSES
    )


def forward_ten_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes over each minute row and the next nine."""
    return act.forward_row_sums(_minutes(spark, data_dir, store=True))


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: opens, closes, active minutes and the busiest minute."""
    return act.daily_activity_summary(_activity(spark, data_dir, "time", "action"))


def peak_minutes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the minutes tied for that day's most opens."""
    return act.peak_minutes_per_day(_activity(spark, data_dir, "time", "action"))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per hour of day, with active days and the average per active day."""
    return act.hourly_activity_profile(_activity(spark, data_dir, "time", "action"))


def late_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: valid rows, rows received more than an hour late, largest delay."""
    return act.late_activity_report(_activity(spark, data_dir, "time", "received_at"))


def action_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw action spelling and whether the open/close filter keeps it."""
    return act.action_type_counts(_activity(spark, data_dir, "action"))


def activity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows with a null or invalid time, with the reason."""
    return quality.activity_quarantine(_activity(spark, data_dir, "event_id", "time", "action", "source_file"))


def approx_minute_open_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of opens per active minute."""
    return sketches.approx_quantiles(_minutes(spark, data_dir), act.OPENS)


def approx_active_users_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per clock-aligned ten-minute period."""
    return sketches.approx_active_users_per_bucket(_activity(spark, data_dir, "time", "user_id"))


def minute_action_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per minute, computed by the Spark SQL statement."""
    from eventtally.plans.spark_sql import minute_action_counts_sql as run

    return run(spark, _activity(spark, data_dir, "time", "action"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: valid rows, opens, closes, active minutes, first and last event time."""
    return act.user_activity_summary(_activity(spark, data_dir, "time", "action", "user_id"))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, distinct events, invalid times, late rows, receipt span."""
    return act.landing_file_report(_activity(spark, data_dir, "event_id", "time", "received_at", "source_file"))


def minute_counts_without_automated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute counts without the rows of users sending at least 5% of all validly timed rows."""
    return act.minute_counts_without_heavy_users(_activity(spark, data_dir, "time", "action", "user_id"))


def user_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per user and minute."""
    return act.user_minute_counts(_activity(spark, data_dir, "time", "action", "user_id"))


def activity_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes with at least ten opens and closes and five times the usual number of the hour before."""
    minutes = act.minute_counts_numeric(_activity(spark, data_dir, "time", "action"))
    path = fresh_path(spark, "minutes")
    minutes.write.parquet(path)
    return act.spike_alerts(spark.read.schema(minutes.schema).parquet(path))


def late_file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, the minutes whose stored counts changed through late rows."""
    return act.late_corrections(_activity(spark, data_dir, "time", "action", "received_at"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, separated by more than thirty idle minutes."""
    return sessions.user_sessions(_activity(spark, data_dir, "time", "action", "user_id"))


def concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a session in progress, minute by minute."""
    return sessions.concurrent_users(user_sessions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users who come back one, two or more days later."""
    return sessions.user_retention(_activity(spark, data_dir, "time", "user_id"))
