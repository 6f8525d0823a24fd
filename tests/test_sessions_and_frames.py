"""Sessions, spikes, corrections and calendar frames on small made-up rows at the edges of their definitions."""

from __future__ import annotations

import datetime as dt

from eventtally.operators import activity as act
from eventtally.operators import clicks as clk
from eventtally.operators import sessions

SCHEMA = "user_id long, time string, action string, received_at timestamp_ntz"


def at(text):
    return dt.datetime.fromisoformat(text)


def log(spark, rows):
    return spark.createDataFrame([(u, t, a, at(r)) for u, t, a, r in rows], SCHEMA).repartition(3)


def test_sessions_split_after_more_than_the_idle_time(spark):
    times = ["2024-03-01 23:10:00", "2024-03-01 23:40:00", "2024-03-02 00:10:00", "2024-03-02 00:40:00.000001", "2024-03-02 00:40:00.000001"]
    rows = [(1, t, "Open", "2024-03-05") for t in times] + [(1, "yesterday", "open", "2024-03-05"), (None, times[0], "open", "2024-03-05")]
    rows += [(2, "2024-03-01T00:00:00", None, "2024-03-05"), (2, "2024-03-01 00:29:59.999", " open", "2024-03-05"), (2, "2024-03-01 00:59:59", "CLOSE", "2024-03-05")]
    got = sorted(map(tuple, sessions.user_sessions(log(spark, rows)).collect()))
    assert got == [
        (1, at("2024-03-01 23:10"), at("2024-03-02 00:10"), 3, 3, 0),
        (1, at("2024-03-02 00:40:00.000001"), at("2024-03-02 00:40:00.000001"), 2, 2, 0),
        (2, at("2024-03-01 00:00"), at("2024-03-01 00:59:59"), 3, 0, 1),
    ]


def test_users_online_at_once_across_midnight(spark):
    rows = [(1, "2024-03-01 23:58:59"), (1, "2024-03-02 00:01:00"), (2, "2024-03-02 00:00:30"), (3, "2024-03-02 00:00:59"), (4, "2024-03-02 00:05:00")]
    online = sessions.concurrent_users(sessions.user_sessions(log(spark, [(u, t, "open", "2024-03-05") for u, t in rows])))
    assert sorted(map(tuple, online.collect())) == [
        ("202403012358", 1), ("202403012359", 1), ("202403020000", 3), ("202403020001", 1), ("202403020005", 1)
    ]


def test_spikes_compare_whole_numbers_over_clock_time(spark):
    # Minute 0 has 120 actions, so usual is 2 until minute 60: ten actions are exactly five times as many.
    start = dt.datetime(2024, 3, 1, 23, 0)
    counts = {0: 120, 30: 9, 60: 10, 61: 10, 95: 9, 200: 10, 1500: 10}
    rows = [(1, str(start + dt.timedelta(minutes=m)), "open", "2024-03-05") for m, n in counts.items() for _ in range(n)]
    got = {r[0]: tuple(r)[1:] for r in act.spike_alerts(act.minute_counts_numeric(log(spark, rows))).collect()}
    assert got == {"202403020001": (10, 19 / 60), "202403020220": (10, 0.0), "202403030000": (10, 0.0)}
    less = [r for r in rows if r[1] != str(start + dt.timedelta(minutes=30))]
    assert {"202403020000", "202403020001"} <= {r[0] for r in act.spike_alerts(act.minute_counts_numeric(log(spark, less))).collect()}


def test_last_corrections_equal_the_counts(spark):
    rows = [
        (1, "2024-03-01 10:00:00", "open", "2024-03-01 10:00:05"), (1, "2024-03-01 10:00:10", "close", "2024-03-03"),
        (1, "2024-03-01 10:00:20", "open", "2024-03-02"), (1, "2024-03-01 10:00:20", "open", "2024-03-02"), (1, "2024-03-01 11:00:00", "open", "2024-03-02"),
    ]
    activity = log(spark, rows)
    got = sorted(map(tuple, act.late_corrections(activity).collect()))
    assert got == [
        (dt.date(2024, 3, 2), "202403011000", 1, 0, 3, 0), (dt.date(2024, 3, 2), "202403011100", 0, 0, 1, 0), (dt.date(2024, 3, 3), "202403011000", 3, 0, 3, 1)
    ]
    last = {r[1]: r[4:] for r in got}
    assert last == {r[0]: tuple(r)[1:] for r in act.minute_action_counts(activity).collect()}


def test_calendar_frames_and_price_changes(spark):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(days=n)
    shown = [(1, True, 0), (1, None, 0), (1, False, 29), (1, True, 30), (1, True, 60), (None, True, 0), (1, True, None)]
    clicks = spark.createDataFrame([(p, c, None if n is None else day(n)) for p, c, n in shown], "product_id long, click boolean, date date")
    rates = {r["date"]: (r["impressions"], r["clicks"]) for r in clk.forward_day_rates(clicks).collect()}
    assert rates == {day(0): (3, 1), day(29): (2, 1), day(30): (1, 1), day(60): (1, 1)}

    stamp = lambda n: dt.datetime.combine(day(n), dt.time(23, 59))
    versions = [(1, 5.0, 0), (1, 6.0, 30), (1, 6.0, 30), (1, 7.0, 31), (1, 7.0, 40), (1, None, 41), (1, 8.0, 42), (2, 1.0, 0), (2, 2.0, 1)]
    catalog = spark.createDataFrame([(p, x, stamp(n)) for p, x, n in versions], "product_id long, price double, updated_at timestamp_ntz")
    got = sorted(map(tuple, clk.price_change_effect(clicks, catalog).collect()))
    assert got == [
        (1, stamp(30), 5.0, 6.0, 3, 1, 100 / 3, 1, 1, 100.0), (1, stamp(31), 6.0, 7.0, 2, 1, 50.0, 1, 1, 100.0), (2, stamp(1), 1.0, 2.0, 0, 0, None, 0, 0, None)
    ]
