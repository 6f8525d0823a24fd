"""Approximate queries stay within their stated error bounds of the exact answers, computed by brute
force in DuckDB over the same tables."""

from __future__ import annotations

import math

import pytest

from eventtally.plans import activity_queries as aq
from eventtally.plans import click_queries as cq
from eventtally.plans.reference_sql import reference_sql
from tests.conftest import data_dir, duck_rows

FOLDERS = ["sf0.01", "odd", "sf0.1"]


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_products_per_day(spark, folder):
    where = data_dir(folder)
    exact = dict(
        duck_rows(
            "SELECT date, count(DISTINCT product_id) FROM click_log "
            "WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1",
            where,
        )
    )
    got = {r["date"]: r["products"] for r in cq.approx_distinct_products_per_day(spark, where).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_users_per_bucket(spark, folder):
    where = data_dir(folder)
    valid = (
        "CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?') "
        "THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END"
    )
    exact = dict(
        duck_rows(
            f"SELECT strftime(time_bucket(INTERVAL 10 MINUTE, ts), '%Y%m%d%H%M'), count(DISTINCT user_id) "
            f"FROM (SELECT {valid} AS ts, user_id FROM activity_log) WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1",
            where,
        )
    )
    got = {r["timestamp"]: r["users"] for r in aq.approx_active_users_per_bucket(spark, where).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_minute_open_quantiles(spark, folder):
    where = data_dir(folder)
    opens = sorted(r[1] for r in duck_rows(reference_sql("minute_action_counts"), where))
    n = len(opens)
    row = aq.approx_minute_open_quantiles(spark, where).first()
    for p, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        exact_rank = p * n
        ranks = [i for i, v in enumerate(opens, start=1) if v == value]
        assert ranks, f"{value} is not an actual value"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_by_impressions(spark, folder):
    where = data_dir(folder)
    exact = dict(duck_rows("SELECT product_id, count(*) FROM click_log WHERE product_id IS NOT NULL GROUP BY 1", where))
    n = sum(exact.values())
    got = {r["product_id"]: r["impressions"] for r in cq.approx_top_products_by_impressions(spark, where).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.005 * n for p in got)


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_sampled_ctr(spark, folder):
    where = data_dir(folder)
    exact = {
        p: (rows, clicks)
        for p, rows, clicks in duck_rows(
            "SELECT product_id, count(*), count(*) FILTER (WHERE click) FROM click_log "
            "WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 10000",
            where,
        )
    }
    got = {r["product_id"]: (r["sampled"], r["click_through_rate"]) for r in cq.sampled_ctr_estimate(spark, where).collect()}
    assert set(got) == set(exact)
    for p, (sampled, rate) in got.items():
        rows, clicks = exact[p]
        r = 100.0 * clicks / rows
        assert 0.05 * rows < sampled < 0.15 * rows
        assert abs(rate - r) <= 4 * math.sqrt(r * (100 - r) / sampled) + 1e-9


def test_heavy_hitters_with_pruning_and_a_hot_product(spark):
    from collections import Counter

    from eventtally.operators.sketches import approx_top_products, heavy_hitter_counts

    # Made up for the test: one product holds a third of the rows, a few hold 2-5% each, and a long tail shares the rest.
    keys = [1] * 30_000 + [2] * 5_000 + [3] * 3_000 + [4] * 2_000
    keys += [1_000 + (i * 7919) % 6_000 for i in range(50_000)]
    df = spark.createDataFrame([(k,) for k in keys], "product_id long").repartition(13)
    exact = Counter(keys)
    n = len(keys)
    capacity = 250
    bounds = {r["product_id"]: r["count"] for r in heavy_hitter_counts(df, capacity).collect()}
    assert bounds.pop(None) == n
    assert all(exact[p] - n / (capacity + 1) <= c <= exact[p] for p, c in bounds.items())
    got = {r["product_id"]: r["impressions"] for r in approx_top_products(df, 0.01, capacity).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= n / (capacity + 1) for p in got)


def test_sampled_ctr_on_built_rows(spark):
    from eventtally.operators.sketches import sampled_ctr_estimate

    # Made up for the test. Product 1: 20% clicks over 40,000 rows; product 2 below the size threshold; null products ignored.
    rows = [(1, i % 5 == 0) for i in range(40_000)] + [(2, True)] * 500 + [(None, True)] * 100 + [(1, None)] * 10
    df = spark.createDataFrame(rows, "product_id long, click boolean")
    got = sampled_ctr_estimate(df, fraction=0.1, min_rows=10_000, seed=3).collect()
    assert [r["product_id"] for r in got] == [1]
    sampled, rate = got[0]["sampled"], got[0]["click_through_rate"]
    exact = 100.0 * 8_000 / 40_010
    assert 3_000 < sampled < 5_000
    assert abs(rate - exact) <= 4 * math.sqrt(exact * (100 - exact) / sampled)


def test_heavy_hitters_refuse_too_few_counters(spark):
    from eventtally.operators.sketches import approx_top_products

    with pytest.raises(ValueError):
        approx_top_products(spark.range(10).withColumnRenamed("id", "product_id"), 0.01, capacity=50)
