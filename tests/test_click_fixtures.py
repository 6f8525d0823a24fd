"""Click-log operators on a sample shaped like the established one: one row per product per day."""

from __future__ import annotations

import datetime as dt

import pytest

from eventtally.functions.tiers import price_tier
from eventtally.operators import clicks as clk

CLICKS = "impression_id bigint, product_id bigint, click boolean, date date"
CATALOG = "product_id bigint, category_id bigint, price double"


def _days(start: dt.date, n: int):
    return [start + dt.timedelta(days=i) for i in range(n)]


@pytest.fixture(scope="module")
def clicks(spark):
    # Made up for the test: two products, one row per product per day.
    rows = [(1, True, d) for d in _days(dt.date(2018, 11, 1), 61)]
    rows += [(2, True, d) for d in _days(dt.date(2018, 11, 1), 28)]
    rows += [(2, False, d) for d in _days(dt.date(2018, 11, 29), 2)]
    return spark.createDataFrame([(i, p, c, d) for i, (p, c, d) in enumerate(rows)], CLICKS)


@pytest.fixture(scope="module")
def catalog(spark):
    # Made-up catalog rows for the two products.
    return spark.createDataFrame([(1, 10, 4.99), (2, 20, 15.0)], CATALOG)


def test_checkpoints(clicks):
    rows = sorted(tuple(r) for r in clk.ctr_checkpoints(clicks).collect())
    assert rows == [(1, dt.date(2018, 11, 30), 3000), (1, dt.date(2018, 12, 30), 200), (2, dt.date(2018, 11, 30), 100)]


def test_checkpoints_ignore_clicks(spark, clicks):
    flipped = clicks.selectExpr("impression_id", "product_id", "NOT click AS click", "date")
    assert sorted(clk.ctr_checkpoints(flipped).collect()) == sorted(clk.ctr_checkpoints(clicks).collect())


def test_blocks(clicks):
    rows = sorted((r[0], r[1], r[2], r[3], r[4], round(r[5], 4)) for r in clk.ctr_blocks(clicks).collect())
    assert rows == [
        (1, 0, dt.date(2018, 11, 30), 30, 30, 100.0),
        (1, 1, dt.date(2018, 12, 30), 30, 30, 100.0),
        (1, 2, dt.date(2018, 12, 31), 1, 1, 100.0),
        (2, 0, dt.date(2018, 11, 30), 30, 28, 93.3333),
    ]


def test_top_checkpoints_with_category(clicks, catalog):
    rows = [tuple(r) for r in clk.top_checkpoint_rates(clicks, catalog).orderBy("row_num").collect()]
    assert rows == [(1, 1, 3000, 10), (2, 1, 200, 10), (3, 2, 100, 20)]


def test_checkpoint_tiers(clicks, catalog):
    assert sorted(tuple(r) for r in clk.checkpoint_tier_counts(clicks, catalog).collect()) == [("0-5", 2), (">15", 1)]


def test_price_tier_edges(spark):
    prices = [(0.0,), (4.99,), (5.0,), (10.0,), (15.0,), (-0.01,), (None,), (14.999,), (1e9,)]
    df = spark.createDataFrame(prices, "price double")
    got = {r[0]: r[1] for r in df.select("price", price_tier("price")).collect()}
    assert got == {
        0.0: "0-5", 4.99: "0-5", 5.0: "5-10", 10.0: "10-15", 15.0: ">15", -0.01: "UNKOWN_RANGE",
        None: "UNKOWN_RANGE", 14.999: "10-15", 1e9: ">15",
    }


def test_short_products_unknown_products_and_duplicate_catalog_rows(spark, clicks, catalog):
    extra = spark.createDataFrame(
        [(1000 + i, 3, True, dt.date(2018, 11, 1) + dt.timedelta(days=i)) for i in range(29)]
        + [(2000, None, True, dt.date(2018, 11, 1)), (2001, 9, True, None)],
        CLICKS,
    )
    more = clicks.unionByName(extra)
    checkpoints = clk.ctr_checkpoints(more)
    assert {r["product_id"] for r in checkpoints.collect()} == {1, 2}
    doubled = catalog.unionByName(spark.createDataFrame([(1, 10, 4.99)], CATALOG))
    assert sorted(tuple(r) for r in clk.checkpoint_tier_counts(more, doubled).collect()) == [("0-5", 4), (">15", 1)]
    rated = clk.rates_with_category(more, doubled)
    assert rated.count() == 5


def test_null_dates_sort_last_within_a_product(spark):
    rows = [(i, 5, i % 2 == 0, dt.date(2024, 1, 1) + dt.timedelta(days=i % 40)) for i in range(59)] + [(99, 5, True, None)]
    df = spark.createDataFrame(rows, CLICKS)
    numbered = {r["impression_id"]: r["row_num"] for r in clk.click_row_numbers(df).collect()}
    assert numbered[99] == 60
    blocks = {r["block"]: r["date"] for r in clk.ctr_blocks(df).collect()}
    assert blocks[1] == dt.date(2024, 2, 9)


def test_blocks_with_an_impression_spanning_several_blocks(spark):
    # Made-up log: impression 5 of product 1 was loaded 100 times, so its copies fill several blocks.
    day = dt.date(2024, 1, 1)
    rows = [(i, 1, i % 3 == 0, day + dt.timedelta(days=i // 10)) for i in range(40)]
    rows += [(5, 1, True, day)] * 99 + [(7, 1, None, day)] * 3
    df = spark.createDataFrame(rows, CLICKS)
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    expected = {}
    for n, (_, _, click, date) in enumerate(ordered):
        block = n // 30
        d, imp, clk_ = expected.get(block, (None, 0, 0))
        expected[block] = (max(d, date) if d else date, imp + 1, clk_ + (1 if click else 0))
    got = {r["block"]: (r["date"], r["impressions"], r["clicks"]) for r in clk.ctr_blocks(df).collect()}
    assert got == expected
