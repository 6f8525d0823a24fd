"""What users do over time: sessions between idle gaps, users online at once, and how many come back.

Rows take part when they name a user and their time text is strictly valid; any action counts as activity. A user may
send a large share of all rows, so rows are first summed up per user and a period too short to hold an idle gap: at
most 48 a day for half an hour. Only these few rows per user are ever put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.timeparse import minute_key_text, minute_number, parse_event_time
from eventtally.operators.activity import CLOSE, KEY, OPEN, action_kind, drop_null_group
from eventtally.operators.ordinal import explode_numbers


def _busy_periods(activity: DataFrame, minutes: int) -> DataFrame:
    """Per user and clock-aligned period of ``minutes``: rows, opens, closes and the first and last time."""
    rows = activity.where(F.col("user_id").isNotNull()).select(
        "user_id", parse_event_time("time").alias("_ts"), action_kind().alias("_kind")
    )
    grouped = rows.groupBy("user_id", F.floor(minute_number("_ts") / minutes).alias("_period")).agg(
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_kind") == OPEN).alias("_opens"),
        F.count_if(F.col("_kind") == CLOSE).alias("_closes"),
    )
    return drop_null_group(grouped, "_period", "_rows")


def user_sessions(activity: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One row per session: ``user_id``, ``session_start``, ``session_end``, ``events``, ``opens``, ``closes``.

    A session ends when its user is idle for more than ``idle_minutes``; exactly that long does not end it. Sessions may
    cross midnight and have no longest length. Rows of one period of ``idle_minutes`` are less than that apart, so they
    always share a session, and only the gaps between periods are compared."""
    by_time = Window.partitionBy("user_id").orderBy("_period")
    idle_since = F.lag("_last").over(by_time)
    starts = idle_since.isNull() | (F.col("_first") > idle_since + F.make_dt_interval(mins=F.lit(idle_minutes)))
    periods = _busy_periods(activity, idle_minutes).withColumn("_starts", starts)
    number = F.count_if("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        periods.withColumn("_session", number)
        .groupBy("user_id", "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.sum("_rows").cast("bigint").alias("events"),
            F.sum("_opens").cast("bigint").alias("opens"),
            F.sum("_closes").cast("bigint").alias("closes"),
        )
        .drop("_session")
    )


def concurrent_users(sessions: DataFrame) -> DataFrame:
    """``timestamp`` (yyyyMMddHHmm) and ``users`` for every minute in which at least one session is in progress, the
    minutes of its first and last row included.

    Sessions of one user are an idle gap apart, so no minute has two of them. Each session is cut at midnight and gives
    two rows, one where it begins and one after it ends; these are added up per minute before a running total, day by
    day, tells the level. So the work does not grow with the length of sessions."""
    minutes = sessions.select(minute_number("session_start").alias("_from"), minute_number("session_end").alias("_to"))
    days = explode_numbers(minutes, F.floor(F.col("_from") / 1440), F.floor(F.col("_to") / 1440), "_day")
    begins = F.greatest("_from", F.col("_day") * 1440)
    ends = F.least(F.col("_to") + 1, (F.col("_day") + 1) * 1440)
    steps = days.select("_day", F.explode(F.array(
        F.struct(begins.alias("minute"), F.lit(1).alias("change")), F.struct(ends.alias("minute"), F.lit(-1).alias("change"))
    )).alias("step")).groupBy("_day", "step.minute").agg(F.sum("step.change").alias("change"))
    by_minute = Window.partitionBy("_day").orderBy("minute")
    levels = steps.select(
        "minute", F.sum("change").over(by_minute).alias("users"), F.lead("minute").over(by_minute).alias("_next")
    ).where("users > 0").select("users", F.col("minute").alias("_since"), "_next")
    return explode_numbers(levels, F.col("_since"), F.col("_next") - 1, "_minute").select(minute_key_text("_minute").alias(KEY), "users")


def user_retention(activity: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many are active again ``days_after`` days later: ``first_day``,
    ``days_after``, ``users``, ``cohort_users`` and ``retention``, 100 * users / cohort_users.

    Each user is one row a day before days are compared, however many rows the user sends."""
    days = activity.where(F.col("user_id").isNotNull()).groupBy("user_id", parse_event_time("time").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    active = drop_null_group(days, "day", "_rows").withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    after = F.date_diff("day", "first_day").cast("bigint")
    counts = active.groupBy("first_day", after.alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # Day 0 has every user of the cohort.
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).withColumn("retention", F.lit(100.0) * F.col("users") / F.col("cohort_users"))
