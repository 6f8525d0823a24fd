"""Activity operators: open/close counts per minute, blocks of minute rows, clock-aligned periods,
averages, peaks and per-day / per-hour profiles.

Inputs are raw activity rows with at least ``time`` (text) and ``action`` (text). A row *counts* when its
time text is strictly valid (see :mod:`eventtally.functions.timeparse`) and its action, lower-cased but not
trimmed, is ``open`` or ``close``. Repeated rows count each time.

Every aggregation groups on the BIGINT minute number and formats text keys after grouping. Rows with an
invalid time form a null group that is dropped after the aggregation, so the parse runs once per row and
the map-side partial aggregation shrinks each task's output to at most one row per minute it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.timeparse import (
    day_of_minute,
    minute_key_text,
    minute_number,
    parse_event_time,
    period_start,
)
from eventtally.operators.ordinal import forward_frame_sums, grouped_in_small_tasks, with_ordinal

OPEN = "open"
CLOSE = "close"
KEY = "timestamp"
OPENS = "actions_count_open"
CLOSES = "actions_count_close"


def action_kind(action: str = "action"):
    """The action lower-cased without trimming; equals ``open`` or ``close`` for counted actions."""
    return F.lower(F.col(action))


def _open_close_rows(activity: DataFrame, time: str, action: str) -> DataFrame:
    kind = action_kind(action)
    return activity.where(kind.isin(OPEN, CLOSE)).select(
        parse_event_time(time).alias("_ts"), (kind == OPEN).alias("_is_open")
    )


def drop_null_group(grouped: DataFrame, key: str, rows: str) -> DataFrame:
    """Drop the group of rows whose key did not parse.

    ``rows`` is a per-group count that is never 0, so the extra condition is always false; naming an
    aggregate keeps the filter above the aggregation. A filter on the key alone would be pushed below it
    and evaluate the parsing expression a second time for every input row.
    """
    return grouped.where(F.col(key).isNotNull() | (F.col(rows) == 0))


def _count_by(rows: DataFrame, key) -> DataFrame:
    grouped = rows.groupBy(key.alias("minute")).agg(
        F.count_if("_is_open").alias(OPENS),
        F.count_if(~F.col("_is_open")).alias(CLOSES),
        F.count(F.lit(1)).alias("_rows"),
    )
    return drop_null_group(grouped, "minute", "_rows").drop("_rows")


def minute_counts_numeric(
    activity: DataFrame, clock: int = 24, time: str = "time", action: str = "action"
) -> DataFrame:
    """``minute`` (minutes since 1970-01-01, see :func:`minute_number`), opens and closes for every minute
    with a counted row."""
    return _count_by(_open_close_rows(activity, time, action), minute_number("_ts", clock))


def _with_text_key(df: DataFrame, clock: int = 24) -> DataFrame:
    return df.select(minute_key_text("minute", clock).alias(KEY), OPENS, CLOSES)


def minute_action_counts(
    activity: DataFrame, clock: int = 24, time: str = "time", action: str = "action"
) -> DataFrame:
    """One row per minute with at least one open or close: ``timestamp`` (yyyyMMddHHmm text) and the
    counts of each, 0 when absent. ``clock=12`` keys minutes on a 12-hour dial without AM/PM, merging
    morning and afternoon minutes."""
    return _with_text_key(minute_counts_numeric(activity, clock, time, action), clock)


def time_bucket_totals(
    activity: DataFrame, period_minutes: int = 10, time: str = "time", action: str = "action"
) -> DataFrame:
    """Open and close counts per clock-aligned period (``period_minutes`` must divide 60), keyed by the
    period start as yyyyMMddHHmm."""
    rows = _open_close_rows(activity, time, action)
    return _with_text_key(_count_by(rows, period_start(minute_number("_ts"), period_minutes)))


def _day_bucket(key: str = KEY):
    # The first eight characters of a minute key are its day: an order-preserving bucket of at most
    # 1,440 minute rows.
    return [("_day", F.coalesce(F.substring(F.col(key), 1, 8), F.lit("")))]


def minute_ordinal(minutes: DataFrame, key: str = KEY, name: str = "row_num") -> DataFrame:
    """Number minute rows 1, 2, ... by ascending key over the whole table."""
    return with_ordinal(minutes, [F.col(key).asc()], _day_bucket(key), name=name)


def row_block_totals(minutes: DataFrame, size: int = 10, key: str = KEY) -> DataFrame:
    """Sums over runs of ``size`` consecutive minute rows in key order, labelled by the run's first key.

    Runs ignore gaps and day changes; the last run may be shorter. These "ten minutes" are ten
    *rows*, not a clock period (see :func:`time_bucket_totals`). ``minutes`` is read twice (day counts,
    then rows): cache it, or read it from storage, when it is costly to recompute."""
    numbered = minute_ordinal(minutes, key, "_rn")
    # Keys are digit strings of one width, so the smallest number is the first key of the block; a
    # numeric minimum keeps the aggregation hash-based.
    return (
        numbered.groupBy(F.floor((F.col("_rn") - 1) / size).alias("_block"))
        .agg(
            F.min(F.col(key).cast("bigint")).alias("_first"),
            F.sum(OPENS).cast("bigint").alias(OPENS),
            F.sum(CLOSES).cast("bigint").alias(CLOSES),
        )
        .select(F.lpad(F.col("_first").cast("string"), 12, "0").alias(key), OPENS, CLOSES)
    )


def every_nth_row(minutes: DataFrame, n: int = 10, remainder: int = 1, key: str = KEY) -> DataFrame:
    """Minute rows whose 1-based position in key order leaves ``remainder`` when divided by ``n``;
    with the defaults, the rows that label :func:`row_block_totals`."""
    numbered = minute_ordinal(minutes, key)
    return numbered.where(F.col("row_num") % n == remainder).select("row_num", key, OPENS, CLOSES)


def forward_row_sums(minutes: DataFrame, size: int = 10, key: str = KEY, chunk_rows: int = 100_000) -> DataFrame:
    """For each minute row, opens and closes summed over it and the next ``size - 1`` rows in key order."""
    numbered = minute_ordinal(minutes, key, "_rn")
    sums = forward_frame_sums(
        numbered,
        "_rn",
        [("open_next10", F.col(OPENS)), ("close_next10", F.col(CLOSES))],
        size,
        chunk_rows=chunk_rows,
        carry=[key],
    )
    return sums.select(
        key,
        F.col("open_next10").cast("bigint").alias("open_next10"),
        F.col("close_next10").cast("bigint").alias("close_next10"),
    )


def actions_per_minute(totals: DataFrame, minutes: int = 10) -> DataFrame:
    """Each totals row with ``average`` = (opens + closes) / ``minutes`` as a double. The divisor is
    fixed, also for a shorter or partly empty period."""
    return totals.select(
        KEY, OPENS, CLOSES, ((F.col(OPENS) + F.col(CLOSES)) / F.lit(float(minutes))).alias("average")
    )


def peak_rows(df: DataFrame, by: str = OPENS, keep: tuple[str, ...] = (KEY, OPENS)) -> DataFrame:
    """Every row whose ``by`` equals the largest ``by`` of the table, all ties kept; empty stays empty.

    The maximum is a one-row table, so broadcasting it is always safe; the semi-join keeps the scan of
    ``df`` distributed."""
    top = df.agg(F.max(by).alias(by))
    return df.join(F.broadcast(top), on=by, how="left_semi").select(*keep)


def max_opens_per_minute(minutes: DataFrame) -> DataFrame:
    """One row: the largest open count of any minute (null when there are none) and how many minutes
    hold it."""
    per_value = minutes.groupBy(OPENS).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.max(OPENS).alias("max_open"), F.coalesce(F.max_by("_n", OPENS), F.lit(0)).cast("bigint").alias("minutes")
    )


def daily_activity_summary(activity: DataFrame, time: str = "time", action: str = "action") -> DataFrame:
    """Per day: opens, closes, active minutes and the busiest minute (most opens plus closes, earliest
    on ties) with its action count."""
    m = minute_counts_numeric(activity, 24, time, action).withColumn("_total", F.col(OPENS) + F.col(CLOSES))
    busiest = F.max(F.struct(F.col("_total"), (-F.col("minute")).alias("_neg_minute")))
    return (
        m.groupBy(day_of_minute("minute").alias("day"))
        .agg(
            F.sum(OPENS).cast("bigint").alias("opens"),
            F.sum(CLOSES).cast("bigint").alias("closes"),
            F.count(F.lit(1)).alias("active_minutes"),
            busiest.alias("_busiest"),
        )
        .select(
            "day",
            "opens",
            "closes",
            "active_minutes",
            minute_key_text(-F.col("_busiest._neg_minute")).alias("busiest_minute"),
            F.col("_busiest._total").cast("bigint").alias("busiest_minute_actions"),
        )
    )


def peak_minutes_per_day(activity: DataFrame, time: str = "time", action: str = "action") -> DataFrame:
    """For each day, every minute row tied for that day's most opens (0 on days without opens).

    The window is partitioned by day, so no window partition holds more than 1,440 rows."""
    m = minute_counts_numeric(activity, 24, time, action).withColumn("day", day_of_minute("minute"))
    day_max = F.max(OPENS).over(Window.partitionBy("day"))
    return (
        m.withColumn("_day_max", day_max)
        .where(F.col(OPENS) == F.col("_day_max"))
        .select("day", minute_key_text("minute").alias(KEY), OPENS)
    )


def hourly_activity_profile(activity: DataFrame, time: str = "time", action: str = "action") -> DataFrame:
    """Opens and closes per hour of day over the whole period, the number of days active in that hour and
    the average (opens + closes) per active day."""
    m = minute_counts_numeric(activity, 24, time, action)
    per_day_hour = m.groupBy(F.floor(F.col("minute") / 60).alias("_day_hour")).agg(
        F.sum(OPENS).alias("_o"), F.sum(CLOSES).alias("_c")
    )
    return (
        per_day_hour.groupBy(F.pmod(F.col("_day_hour"), F.lit(24)).cast("int").alias("hour"))
        .agg(
            F.sum("_o").cast("bigint").alias("opens"),
            F.sum("_c").cast("bigint").alias("closes"),
            F.count(F.lit(1)).alias("active_days"),
        )
        .withColumn("avg_per_active_day", (F.col("opens") + F.col("closes")) / F.col("active_days").cast("double"))
    )


def late_activity_report(
    activity: DataFrame,
    threshold_seconds: int = 3600,
    time: str = "time",
    received_at: str = "received_at",
) -> DataFrame:
    """Per event day: valid rows (any action), rows received more than ``threshold_seconds`` after their
    event time, and the largest delay in seconds (may be negative)."""
    ts = parse_event_time(time)
    delay = F.timestamp_diff("MICROSECOND", ts, F.col(received_at))
    grouped = activity.groupBy(F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(threshold_seconds * 1_000_000)).alias("late_rows"),
        (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )
    return drop_null_group(grouped, "day", "rows")


def action_type_counts(activity: DataFrame, action: str = "action") -> DataFrame:
    """Rows per exact raw action value (null included) and whether the open/close filter keeps it."""
    kind = action_kind(action)
    return activity.groupBy(action).agg(F.count(F.lit(1)).alias("rows")).select(
        action,
        "rows",
        F.when(kind == OPEN, F.lit(OPEN)).when(kind == CLOSE, F.lit(CLOSE)).alias("counted_as"),
    )


def parsed_open_close(activity: DataFrame, time: str = "time", action: str = "action") -> DataFrame:
    """Valid opens and closes, one row each (repeats stay repeated): ``event_id``, ``user_id``, the parsed
    ``event_time``, the normalised ``action`` and the 24-hour ``minute_key``."""
    kind = action_kind(action)
    ts = parse_event_time(time)
    return (
        activity.where(kind.isin(OPEN, CLOSE))
        .select(
            F.col("event_id").cast("bigint").alias("event_id"),
            F.col("user_id").cast("bigint").alias("user_id"),
            ts.alias("event_time"),
            kind.alias("action"),
        )
        .where(F.col("event_time").isNotNull())
        .withColumn("minute_key", minute_key_text(minute_number("event_time")))
    )


def user_activity_summary(
    activity: DataFrame, time: str = "time", action: str = "action", user: str = "user_id"
) -> DataFrame:
    """Per user with at least one validly timed row: ``rows`` (validly timed rows, any action), ``opens``,
    ``closes``, ``active_minutes`` (minutes with an open or close) and the first and last valid event time.

    Rows are first reduced per user and minute, so a user sending a large share of all rows is summed
    map-side instead of being gathered in one task."""
    ts = parse_event_time(time)
    kind = action_kind(action)
    per_minute = (
        activity.where(F.col(user).isNotNull())
        .select(user, ts.alias("_ts"), kind.alias("_kind"))
        .groupBy(user, minute_number("_ts").alias("_minute"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("_kind") == OPEN).alias("_opens"),
            F.count_if(F.col("_kind") == CLOSE).alias("_closes"),
            F.min("_ts").alias("_first"),
            F.max("_ts").alias("_last"),
        )
    )
    per_minute = drop_null_group(per_minute, "_minute", "_rows")
    return per_minute.groupBy(user).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_opens").cast("bigint").alias("opens"),
        F.sum("_closes").cast("bigint").alias("closes"),
        F.count_if(F.col("_opens") + F.col("_closes") > 0).alias("active_minutes"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def landing_file_report(
    activity: DataFrame, late_seconds: int = 3600, time: str = "time", received_at: str = "received_at"
) -> DataFrame:
    """Per landing file: ``rows``, ``distinct_events`` (rows minus copies), ``invalid_time_rows``,
    ``late_rows`` (valid rows received more than ``late_seconds`` after their event time) and the first and
    last receipt time -- a load check for the landing area."""
    ts = parse_event_time(time)
    delay = F.timestamp_diff("MICROSECOND", ts, F.col(received_at))
    checked = activity.select(
        "source_file", "event_id", F.col(received_at).alias("_received"), ts.isNull().alias("_invalid"),
        (delay > F.lit(late_seconds * 1_000_000)).alias("_late"),
    )
    values = {
        "rows": (F.count(F.lit(1)), F.sum),
        "invalid_time_rows": (F.count_if("_invalid"), F.sum),
        "late_rows": (F.count_if("_late"), F.sum),
        "first_received": (F.min("_received"), F.min),
        "last_received": (F.max("_received"), F.max),
    }
    per_event = grouped_in_small_tasks(checked, ["source_file", "event_id"], values)
    merged = {name: merge(name).alias(name) for name, (_, merge) in values.items()}
    return per_event.groupBy("source_file").agg(
        merged.pop("rows"), F.count("event_id").alias("distinct_events"), *merged.values()
    )


def heavy_users(activity: DataFrame, share: float = 0.05, time: str = "time", user: str = "user_id") -> DataFrame:
    """Users who send at least ``share`` of all validly timed rows, with or without a user: ``user_id, rows``.

    Per-user counts are partially aggregated; the total is a scalar subquery over them, so no value goes
    through the Spark driver. At most ``1 / share`` users can qualify, which bounds the result."""
    timed = activity.select(user, parse_event_time(time).alias("_ts"))
    per_user = timed.groupBy(user).agg(F.count("_ts").alias("rows"), F.count(F.lit(1)).alias("_all"))
    total = per_user.agg(F.sum("rows")).scalar()
    heavy = (F.col("rows") > 0) & (F.col("rows") >= F.lit(share) * total)
    return drop_null_group(per_user, user, "_all").where(heavy).select(user, "rows")


def minute_counts_without_heavy_users(
    activity: DataFrame, share: float = 0.05, time: str = "time", action: str = "action", user: str = "user_id"
) -> DataFrame:
    """Minute counts (as :func:`minute_action_counts`) leaving out the rows of users who send at least
    ``share`` of all validly timed rows -- automated clients whose load would hide people's activity.

    The excluded users number at most ``1 / share``, so they are broadcast to an anti-join that keeps
    the log's scan and aggregation fully distributed; rows without a user are kept."""
    excluded = F.broadcast(heavy_users(activity, share, time, user).select(user))
    kept = activity.join(excluded, on=user, how="left_anti")
    return minute_action_counts(kept, 24, time, action)


def user_minute_counts(activity: DataFrame, time: str = "time", action: str = "action", user: str = "user_id") -> DataFrame:
    """Opens and closes per user and minute (24-hour key) for rows that name a user: ``user_id,
    timestamp, actions_count_open, actions_count_close``. Grouping on the user and the minute number is
    partial on the map side, so a user sending a large share of all rows adds no skew."""
    kind = action_kind(action)
    rows = activity.where(kind.isin(OPEN, CLOSE) & F.col(user).isNotNull()).select(
        user, minute_number(parse_event_time(time)).alias("_minute"), (kind == OPEN).alias("_is_open")
    )
    grouped = rows.groupBy(user, "_minute").agg(
        F.count_if("_is_open").alias(OPENS), F.count_if(~F.col("_is_open")).alias(CLOSES), F.count(F.lit(1)).alias("_rows")
    )
    return drop_null_group(grouped, "_minute", "_rows").select(user, minute_key_text("_minute").alias(KEY), OPENS, CLOSES)


def spike_alerts(minutes: DataFrame, factor: int = 5, least: int = 10, before: int = 60) -> DataFrame:
    """Minutes with at least ``least`` opens and closes and at least ``factor`` times the usual number: ``timestamp``,
    ``actions`` and ``usual``, the average over the ``before`` clock minutes ahead of it. Minutes without a row count as 0.

    ``minutes`` has a numeric ``minute`` (see :func:`minute_counts_numeric`) and is read twice, so it should be stored.
    Nothing is reported less than ``before`` minutes after the first row of all. The frame looks back over clock time;
    it is computed day by day, with the last minutes of a day also given to the next, so no task orders all minutes.
    Whole numbers are compared, so a minute at exactly ``factor`` times the usual number is reported."""
    if not 0 < before <= 1440:
        raise ValueError("before must be 1 to 1440 minutes")
    minute, day = F.col("minute"), F.floor(F.col("minute") / 1440)
    days = F.when(minute % 1440 >= 1440 - before, F.array(day, day + 1)).otherwise(F.array(day))
    dealt = minutes.select("minute", (F.col(OPENS) + F.col(CLOSES)).alias("actions"), F.explode(days).alias("_day"))
    earlier = Window.partitionBy("_day").orderBy("minute").rangeBetween(-before, -1)
    framed = dealt.withColumn("_earlier", F.coalesce(F.sum("actions").over(earlier), F.lit(0)))
    first = minutes.agg(F.min("minute")).scalar()
    return framed.where(
        (F.col("_day") == day)
        & (F.col("actions") >= least)
        & (F.col("actions") * before >= F.col("_earlier") * factor)
        & (minute >= first + before)
    ).select(minute_key_text("minute").alias(KEY), "actions", (F.col("_earlier") / F.lit(float(before))).alias("usual"))


def late_corrections(activity: DataFrame, time: str = "time", action: str = "action", received_at: str = "received_at") -> DataFrame:
    """How stored minute counts changed through rows that arrived on a later day than they happened, one row per
    ``arrival_day`` and minute: ``timestamp``, the counts before (``old_open``, ``old_close``) and after that day's rows
    (``new_open``, ``new_close``).

    All rows of one arrival day are taken in together. Rows that arrive on their own day are no correction but count in
    later old values, so a minute's last new values equal :func:`minute_action_counts`. Counts are reduced to one row per
    minute and arrival day before they are put in order."""
    kind = action_kind(action)
    rows = activity.where(kind.isin(OPEN, CLOSE)).select(
        minute_number(parse_event_time(time)).alias("minute"), F.to_date(received_at).alias("arrival_day"), (kind == OPEN).alias("_is_open")
    )
    grouped = rows.groupBy("minute", "arrival_day").agg(
        F.count_if("_is_open").alias("_opens"), F.count_if(~F.col("_is_open")).alias("_closes"), F.count(F.lit(1)).alias("_rows")
    )
    so_far = Window.partitionBy("minute").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = drop_null_group(grouped, "minute", "_rows").withColumns(
        {"new_open": F.sum("_opens").over(so_far), "new_close": F.sum("_closes").over(so_far)}
    )
    return history.where(day_of_minute("minute") < F.col("arrival_day")).select(
        "arrival_day",
        minute_key_text("minute").alias(KEY),
        (F.col("new_open") - F.col("_opens")).alias("old_open"),
        (F.col("new_close") - F.col("_closes")).alias("old_close"),
        "new_open",
        "new_close",
    )
