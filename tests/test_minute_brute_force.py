"""Minute counts equal a brute-force count in plain Python over random, partly invalid, input rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from eventtally.operators import activity as act

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def _brute(rows, clock):
    counts = Counter()
    for time, action in rows:
        if time is None or action is None or action.lower() not in ("open", "close") or not SHAPE.fullmatch(time):
            continue
        try:
            ts = dt.datetime.strptime(time[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        hour = ts.hour if clock == 24 else (ts.hour % 12 or 12)
        key = f"{ts:%Y%m%d}{hour:02d}{ts:%M}"
        counts[(key, action.lower())] += 1
    keys = {k for k, _ in counts}
    return sorted((k, counts[(k, "open")], counts[(k, "close")]) for k in keys)


times = st.one_of(
    st.none(),
    st.builds(
        lambda d, h, m, s, sep, frac: f"2024-02-{d:02d}{sep}{h:02d}:{m:02d}:{s:02d}{frac}",
        st.integers(27, 31), st.integers(0, 25), st.integers(0, 61), st.integers(0, 59),
        st.sampled_from([" ", "T", "  ", "/"]), st.sampled_from(["", ".5", ".123456", "."]),
    ),
    st.sampled_from(["", "n/a", "2024-03-01", " 2024-03-01 10:00:00", "1709251200"]),
)
actions = st.sampled_from(["open", "Open", "OPEN", "close", "Close", " open", "open\t", "opened", "scroll", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(times, actions), max_size=80), st.sampled_from([12, 24]))
def test_minute_counts_equal_brute_force(spark, rows, clock):
    df = spark.createDataFrame(rows, "time string, action string")
    got = sorted(tuple(r) for r in act.minute_action_counts(df, clock=clock).collect())
    assert got == _brute(rows, clock)
