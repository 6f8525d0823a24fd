"""Strict parsing of raw event-time text and the numeric minute keys built from it.

Raw activity times arrive as text. Only ``YYYY-MM-DD HH:MM:SS`` (a space or ``T`` between date and time,
an optional fraction) naming a real calendar time counts; everything else -- empty text, words, day-first
or slash dates, epoch numbers, impossible dates, offsets, surrounding white space -- is invalid.

Minutes are carried as a BIGINT -- minutes since 1970-01-01 00:00 on the wall clock -- while rows are counted:
a long hashes, sorts and shuffles cheaper than text, and day * 1440 + hour * 60 + minute costs far less per
row than extracting year, month and day. The ``yyyyMMddHHmm`` text key is produced once per group, after
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid event time: date, space or T, time, optional fraction. Calendar validity is checked by
# the cast that follows, which rejects dates such as 2024-02-30 and times such as 25:61.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(time: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ for strictly valid time text, else null."""
    t = _col(time)
    return F.when(t.rlike(STRICT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def minute_number(ts: Column | str, clock: int = 24) -> Column:
    """The minute of a wall-clock timestamp as minutes since 1970-01-01 00:00.

    ``clock=12`` folds the hour onto a 12-hour dial without AM/PM (hour mod 12), so 01:05 and 13:05 of a
    day share a number, as do 00:30 and 12:30; :func:`minute_key_text` labels the folded hour 0 as 12."""
    if clock not in (12, 24):
        raise ValueError("clock must be 12 or 24")
    t = _col(ts)
    hour = F.hour(t).cast("bigint")
    if clock == 12:
        hour = hour % 12
    return F.unix_date(t.cast("date")).cast("bigint") * 1440 + hour * 60 + F.minute(t).cast("bigint")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def minute_key_text(minute: Column | str, clock: int = 24) -> Column:
    """The text key ``yyyyMMddHHmm`` of a minute number; with ``clock=12`` the hour is written ``01`` to
    ``12`` (``yyyyMMddhhmm``)."""
    m = _col(minute)
    day = F.date_from_unix_date(F.floor(m / 1440).cast("int"))
    of_day = F.pmod(m, F.lit(1440))
    hour = F.floor(of_day / 60)
    if clock == 12:
        hour = F.when(hour == 0, F.lit(12)).otherwise(hour)
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        _two_digits(F.month(day)),
        _two_digits(F.dayofmonth(day)),
        _two_digits(hour),
        _two_digits(F.pmod(m, F.lit(60))),
    )


def period_start(minute: Column | str, period_minutes: int = 10) -> Column:
    """Start minute of the clock-aligned period holding a minute; periods start at multiples of
    ``period_minutes`` within each hour, so the period must divide 60."""
    if period_minutes <= 0 or 60 % period_minutes != 0:
        raise ValueError("period_minutes must divide 60")
    m = _col(minute)
    return m - F.pmod(m, F.lit(period_minutes))


def day_of_minute(minute: Column | str) -> Column:
    """Calendar DATE of a minute number."""
    return F.date_from_unix_date(F.floor(_col(minute) / 1440).cast("int"))


def hour_of_minute(minute: Column | str) -> Column:
    """Hour of day (0-23) of a 24-hour minute number."""
    return F.floor(F.pmod(_col(minute), F.lit(1440)) / 60).cast("int")
