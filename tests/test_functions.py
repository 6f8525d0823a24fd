"""Column helpers: strict time parsing and minute keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally.functions.timeparse import (
    day_of_minute,
    hour_of_minute,
    minute_key_text,
    minute_number,
    parse_event_time,
    period_start,
)

# Time texts made up for the test, valid and invalid.
VALID = {
    "2024-03-05 10:15:00": dt.datetime(2024, 3, 5, 10, 15),
    "2024-03-05T10:15:00": dt.datetime(2024, 3, 5, 10, 15),
    "2024-03-05 10:15:00.5": dt.datetime(2024, 3, 5, 10, 15, 0, 500000),
    "2024-03-05T23:59:59.123456": dt.datetime(2024, 3, 5, 23, 59, 59, 123456),
    "2024-02-29 00:00:00": dt.datetime(2024, 2, 29),
    "1969-12-31 23:59:00": dt.datetime(1969, 12, 31, 23, 59),
}
INVALID = [
    "", " ", "n/a", "NULL", "yesterday", "TIME", "-", "12:00", "1709251200", "05.03.2024 10:15",
    "2024/03/05 10:15:00", "2024-03-0510:15:00", "2024-03-05 10:15", "2024-03-05",
    "2024-02-30 10:00:00", "2023-02-29 10:00:00", "2024-13-01 00:00:00", "2024-03-05 25:61:00",
    "2024-03-05 24:00:00", "2024-03-05 10:15:60", " 2024-03-05 10:15:00", "2024-03-05 10:15:00 ",
    "2024-03-05 10:15:00 +0100", "2024-03-05 10:15:00Z", "2024-03-05 10:15:00.", "２０２４-03-05 10:15:00",
    "2024-3-5 10:15:00", "ERR#" + "x" * 600,
    "2024-03-05 10:15:00\n", "2024-03-05 10:15:00\r\n",
]


@pytest.fixture(scope="module")
def parsed(spark):
    texts = list(VALID) + INVALID + [None]
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    return {r["time"]: r["ts"] for r in df.select("time", parse_event_time("time").alias("ts")).collect()}


def test_valid_times_parse_to_the_microsecond(parsed):
    assert {t: parsed[t] for t in VALID} == VALID


@pytest.mark.parametrize("text", INVALID + [None])
def test_invalid_times_are_null(parsed, text):
    assert parsed[text] is None


def test_minute_keys_on_both_clocks(spark):
    times = ["2024-03-01 00:05:00", "2024-03-01 12:05:00", "2024-03-01 13:05:59", "1969-12-31 23:59:00", "0999-01-02 03:04:05"]
    df = spark.createDataFrame([(t,) for t in times], "time string").select(
        "time", parse_event_time("time").alias("ts")
    )
    rows = df.select(
        "time",
        minute_key_text(minute_number("ts")).alias("k24"),
        minute_key_text(minute_number("ts", 12), 12).alias("k12"),
        minute_key_text(period_start(minute_number("ts"), 10)).alias("p10"),
        day_of_minute(minute_number("ts")).alias("day"),
        hour_of_minute(minute_number("ts")).alias("hour"),
    ).collect()
    got = {r["time"]: (r["k24"], r["k12"], r["p10"], r["day"], r["hour"]) for r in rows}
    assert got == {
        "2024-03-01 00:05:00": ("202403010005", "202403011205", "202403010000", dt.date(2024, 3, 1), 0),
        "2024-03-01 12:05:00": ("202403011205", "202403011205", "202403011200", dt.date(2024, 3, 1), 12),
        "2024-03-01 13:05:59": ("202403011305", "202403010105", "202403011300", dt.date(2024, 3, 1), 13),
        "1969-12-31 23:59:00": ("196912312359", "196912311159", "196912312350", dt.date(1969, 12, 31), 23),
        "0999-01-02 03:04:05": ("099901020304", "099901020304", "099901020300", dt.date(999, 1, 2), 3),
    }


def test_periods_must_divide_an_hour():
    with pytest.raises(ValueError):
        period_start(F.lit(0), 7)
    with pytest.raises(ValueError):
        minute_number(F.lit(None), clock=10)
