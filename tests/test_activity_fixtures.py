"""Activity operators on small hand-built inputs with hand-derived answers."""

from __future__ import annotations

import pytest

from eventtally.operators import activity as act

SCHEMA = "event_id bigint, time string, action string"


def _events(spark, rows):
    return spark.createDataFrame([(i, t, a) for i, (t, a) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    """Opens and closes on 2016-07-26, made up for the test and shaped to give known first output rows."""
    per_minute = [(0, 26, 30)] + [(m, 14, 18) for m in range(1, 9)] + [(9, 18, 20), (10, 3, 1)]
    rows = []
    for minute, opens, closes in per_minute:
        stamp = f"2016-07-26 01:{minute:02d}:30"
        rows += [(stamp, "open")] * opens + [(stamp, "Close")] * closes
    return _events(spark, rows)


def test_golden_first_minute(golden):
    first = act.minute_action_counts(golden).orderBy("timestamp").first()
    assert tuple(first) == ("201607260100", 26, 30)


def test_golden_first_block_and_average(golden):
    totals = act.row_block_totals(act.minute_action_counts(golden))
    rows = [tuple(r) for r in act.actions_per_minute(totals).orderBy("timestamp").collect()]
    assert rows == [("201607260100", 156, 194, 35.0), ("201607260110", 3, 1, 0.4)]


def test_golden_clock_buckets_equal_row_blocks(golden):
    blocks = sorted(tuple(r) for r in act.row_block_totals(act.minute_action_counts(golden)).collect())
    buckets = sorted(tuple(r) for r in act.time_bucket_totals(golden).collect())
    assert blocks == buckets


def test_golden_peak_is_one_row(golden):
    assert act.peak_rows(act.row_block_totals(act.minute_action_counts(golden))).count() == 1


@pytest.fixture(scope="module")
def edge(spark):
    """Made-up edge cases on 2024-03-01: midnight, shared minutes, case folding, 12-hour collisions,
    untrimmed and foreign actions, null and invalid times."""
    day = "2024-03-01 "
    return _events(
        spark,
        [
            (day + "00:05:00", "Open"),
            (day + "01:05:10", "open"),
            (day + "01:05:50", "CLOSE"),
            (day + "01:30:00", "Close"),
            (day + "13:05:00", "OPEN"),
            (day + "14:00:00", "scroll"),
            (day + "14:01:00", " open"),
            (day + "15:00:00", None),
            ("junk", "Open"),
            (None, "Close"),
            ("2024-02-30 10:00:00", "open"),
            ("2024-03-01T16:00:00.250", "open"),
            ("2024-03-01 17:00:00 ", "open"),
        ],
    )


def _rows(df):
    return sorted((r[0][8:],) + tuple(r[1:]) for r in df.collect())


def test_minute_counts_24h(edge):
    assert _rows(act.minute_action_counts(edge)) == [
        ("0005", 1, 0), ("0105", 1, 1), ("0130", 0, 1), ("1305", 1, 0), ("1600", 1, 0),
    ]


def test_minute_counts_12h(edge):
    assert _rows(act.minute_action_counts(edge, clock=12)) == [
        ("0105", 2, 1), ("0130", 0, 1), ("0400", 1, 0), ("1205", 1, 0),
    ]


def test_row_blocks_both_clocks(edge):
    assert _rows(act.row_block_totals(act.minute_action_counts(edge))) == [("0005", 4, 2)]
    assert _rows(act.row_block_totals(act.minute_action_counts(edge, clock=12))) == [("0105", 4, 2)]


def test_time_buckets_and_peak(edge):
    buckets = act.time_bucket_totals(edge)
    assert _rows(buckets) == [("0000", 1, 0), ("0100", 1, 1), ("0130", 0, 1), ("1300", 1, 0), ("1600", 1, 0)]
    assert sorted(r[0][8:] for r in act.peak_rows(buckets).collect()) == ["0000", "0100", "1300", "1600"]


def test_average_divides_by_ten(edge):
    totals = act.row_block_totals(act.minute_action_counts(edge))
    assert [r["average"] for r in act.actions_per_minute(totals).collect()] == [0.6]


def test_empty_input_gives_empty_outputs(spark):
    empty = _events(spark, [])
    minutes = act.minute_action_counts(empty)
    assert minutes.count() == 0
    assert act.row_block_totals(minutes).count() == 0
    assert act.peak_rows(act.time_bucket_totals(empty)).count() == 0
    assert tuple(act.max_opens_per_minute(minutes).first()) == (None, 0)


def test_every_row_counted_once_whatever_the_partitioning(spark, edge):
    base = sorted(tuple(r) for r in act.minute_action_counts(edge).collect())
    for parts in (1, 3, 7):
        assert sorted(tuple(r) for r in act.minute_action_counts(edge.repartition(parts)).collect()) == base
