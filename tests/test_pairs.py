"""Pair sums: the sample arrays with hand-derived pairs, 32-bit edge values, and random arrays checked
against brute force in Python."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from eventtally.operators import pairs

SCHEMA = "array_id bigint, vals array<int>"
SAMPLES = [
    (1, [-1, -7, 2, 1, 0, 5, 3, 4, 6, -2], 3),
    (2, [1, 9, 2], 3),
    (3, [9, 2, 9], 4),
    (4, [2, 2, 2], 4),
]


def _brute(vals, target, mode):
    if vals is None:
        return []
    n = len(vals)
    if mode == pairs.UNIQUE:
        return [(i, j) for i, j in itertools.combinations(range(n), 2) if vals[i] + vals[j] == target]
    return [(i, j) for i in range(n) for j in range(1, n - 1) if vals[i] + vals[j] == target]


def test_sample_arrays_both_modes(spark):
    expected = {
        (1, pairs.UNIQUE): [(0, 7), (2, 3), (4, 6), (5, 9)],
        (1, pairs.INTERIOR): [(0, 7), (2, 3), (3, 2), (4, 6), (6, 4), (9, 5)],
        (2, pairs.UNIQUE): [(0, 2)],
        (2, pairs.INTERIOR): [],
        (3, pairs.UNIQUE): [],
        (3, pairs.INTERIOR): [(1, 1)],
        (4, pairs.UNIQUE): [(0, 1), (0, 2), (1, 2)],
        (4, pairs.INTERIOR): [(0, 1), (1, 1), (2, 1)],
    }
    for array_id, vals, target in SAMPLES:
        df = spark.createDataFrame([(array_id, vals)], SCHEMA)
        for mode in (pairs.UNIQUE, pairs.INTERIOR):
            got = sorted((r["i"], r["j"]) for r in pairs.pair_sum_matches(df, target, mode).collect())
            assert got == expected[(array_id, mode)]
            count = pairs.pair_sum_count(df, target, mode).first()["pairs"]
            assert count == len(expected[(array_id, mode)])


def test_sums_do_not_wrap(spark):
    # Made-up arrays at the 32-bit limits: a wrapping sum would match the target, an exact one does not.
    df = spark.createDataFrame([(1, [-2147483648, -2147483645]), (2, [2147483647, -2147483644])], SCHEMA)
    got = {r["array_id"]: r["pairs"] for r in pairs.pair_sum_count(df, 3).collect()}
    assert got == {1: 0, 2: 1}
    assert pairs.pair_sum_matches(df, 3).count() == 1


def test_null_and_empty_arrays_count_zero(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [1, 2])], SCHEMA)
    assert sorted(tuple(r) for r in pairs.pair_sum_count(df, 3).collect()) == [(1, 0), (2, 0), (3, 1)]
    assert sorted(tuple(r) for r in pairs.pair_sum_count(df, 3, pairs.INTERIOR).collect()) == [(1, 0), (2, 0), (3, 0)]
    by_target = pairs.pair_sum_count_by_target(df)
    assert by_target.count() == 3 * 21


arrays = st.lists(
    st.one_of(st.none(), st.lists(st.integers(min_value=-6, max_value=6), max_size=12)), min_size=1, max_size=6
)


@settings(max_examples=5, deadline=None)
@given(arrays, st.integers(min_value=-5, max_value=5))
def test_counts_and_matches_equal_brute_force(spark, data, target):
    df = spark.createDataFrame(list(enumerate(data)), SCHEMA)
    for mode in (pairs.UNIQUE, pairs.INTERIOR):
        expected = {i: _brute(v, target, mode) for i, v in enumerate(data)}
        counts = {r["array_id"]: r["pairs"] for r in pairs.pair_sum_count(df, target, mode).collect()}
        assert counts == {i: len(p) for i, p in expected.items()}
        listed = sorted((r["array_id"], r["i"], r["j"]) for r in pairs.pair_sum_matches(df, target, mode).collect())
        assert listed == sorted((i, a, b) for i, p in expected.items() for a, b in p)
    by_target = {(r["array_id"], r["target"]): r["pairs"] for r in pairs.pair_sum_count_by_target(df).collect()}
    assert by_target == {(i, t): len(_brute(v, t, pairs.UNIQUE)) for i, v in enumerate(data) for t in range(-10, 11)}


def test_report_job_stores_counts_and_pairs(spark, tmp_path):
    from eventtally.plans.job_queries import pair_sum_report_job

    df = spark.createDataFrame([(array_id, vals) for array_id, vals, _ in SAMPLES] + [(9, None)], SCHEMA)
    paths = pair_sum_report_job(df, str(tmp_path / "report"), 3)
    counts = {r["array_id"]: r["pairs"] for r in spark.read.parquet(paths["counts"]).collect()}
    listed = spark.read.parquet(paths["matches"])
    assert counts == {1: 4, 2: 1, 3: 0, 4: 0, 9: 0}
    assert listed.count() == sum(counts.values())
    assert listed.columns == ["array_id", "i", "j", "v_i", "v_j"]
