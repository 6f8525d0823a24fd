"""Bucketed numbering and chunked forward frames equal Spark's single-window answers on random data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventtally.operators.ordinal import forward_frame_sums, with_ordinal

rows = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 200), st.integers(0, 1)),
    max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(rows)
def test_bucketed_numbering_equals_window(spark, data):
    df = spark.createDataFrame(data, "g long, d long, id long, x long").dropDuplicates(["g", "d", "id"])
    order = [F.col("d").asc_nulls_last(), F.col("id").asc()]
    buckets = [("_dn", F.col("d").isNull()), ("_d", F.coalesce("d", F.lit(0))), ("_r", F.floor(F.col("id") / 16))]
    got = with_ordinal(df, order, buckets, ["g"]).select("g", "row_num", "d", "id").collect()
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select("g", F.row_number().over(w).alias("rn"), "d", "id").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(map(tuple, expected), key=lambda r: r[:2])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 9)), max_size=80), st.integers(1, 5), st.integers(4, 9))
def test_chunked_forward_sums_equal_window(spark, data, size, chunk):
    df = spark.createDataFrame(data, "g long, x long")
    numbered = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.monotonically_increasing_id())))
    numbered = numbered.checkpoint()
    got = sorted(
        tuple(r)
        for r in forward_frame_sums(numbered, "rn", [("s", F.col("x"))], size, ["g"], chunk_rows=chunk)
        .select("g", "rn", "s")
        .collect()
    )
    w = Window.partitionBy("g").orderBy("rn").rowsBetween(0, size - 1)
    expected = sorted(tuple(r) for r in numbered.select("g", "rn", F.sum("x").over(w)).collect())
    assert got == expected


def test_click_numbering_with_a_product_holding_a_third_of_the_rows(spark):
    import datetime as dt

    from eventtally.operators.clicks import click_row_numbers

    # Made-up log: product 7 holds a third of 45,000 rows over 20 days and several impression-id ranges,
    # with repeated impressions and rows without a date.
    rows = []
    for i in range(45_000):
        product = 7 if i % 3 == 0 else 100 + i % 500
        day = None if i % 997 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=i % 20)
        impression = (i % 4) * 4096 + i
        rows.append((impression, product, i % 11 == 0, day))
    rows += rows[:300]
    df = spark.createDataFrame(rows, "impression_id long, product_id long, click boolean, date date").repartition(7)
    got = click_row_numbers(df, bucket_rows=1_000).select("product_id", "row_num", "impression_id", "date")
    w = Window.partitionBy("product_id").orderBy(F.col("date").asc_nulls_last(), "impression_id")
    expected = df.select("product_id", F.row_number().over(w).alias("row_num"), "impression_id", "date")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_weighted_rows_expand_to_consecutive_positions(spark):
    from eventtally.operators.ordinal import expand_weighted

    df = spark.createDataFrame([(1, "a", 1, 1), (1, "b", 2, 250), (2, "c", 1, 5)], "g long, k string, first long, n long")
    got = sorted(tuple(r) for r in expand_weighted(df, "first", "n", "pos").collect())
    expected = sorted([(1, "a", 1)] + [(1, "b", p) for p in range(2, 252)] + [(2, "c", p) for p in range(1, 6)])
    assert got == expected


def test_an_impression_logged_thousands_of_times(spark):
    import datetime as dt

    from eventtally.operators.clicks import click_row_numbers

    # Made-up log: impression 5 of product 1 was loaded 3,000 times among 40 other impressions.
    day = dt.date(2024, 1, 1)
    rows = [(i, 1, i % 2 == 0, day) for i in range(40)] + [(5, 1, False, day)] * 3_000
    df = spark.createDataFrame(rows, "impression_id long, product_id long, click boolean, date date").repartition(5)
    numbered = click_row_numbers(df).collect()
    assert sorted(r["row_num"] for r in numbered) == list(range(1, 3_041))
    fives = sorted(r["row_num"] for r in numbered if r["impression_id"] == 5)
    assert fives == list(range(6, 3_007))


def test_random_64_bit_ids_number_correctly(spark):
    import datetime as dt
    import random

    from eventtally.operators.clicks import click_row_numbers

    # Made-up log with impression ids spread over the whole 64-bit range.
    rng = random.Random(11)
    rows = [(rng.randrange(-(2**63), 2**63 - 1), 1 + i % 3, i % 2 == 0, dt.date(2024, 1, 1 + i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "impression_id long, product_id long, click boolean, date date")
    got = click_row_numbers(df, bucket_rows=20).select("product_id", "row_num", "impression_id")
    w = Window.partitionBy("product_id").orderBy(F.col("date").asc_nulls_last(), "impression_id")
    expected = df.select("product_id", F.row_number().over(w).alias("row_num"), "impression_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_id_ranges_are_bounded_in_distant_clusters(spark):
    from eventtally.operators.ordinal import id_cuts, id_range

    # Two dense clusters 10^15 apart, one id that 300 rows share, an outlier and rows without an id.
    near = spark.range(2_000)
    far = spark.range(10**15, 10**15 + 3_000)
    copies = spark.range(300).select(F.lit(500).cast("bigint").alias("id"))
    odd = spark.createDataFrame([(1 << 60,), (None,), (None,)], "id bigint")
    ids = near.union(far).union(copies).union(odd)
    ranged = ids.select("id", id_range("id", id_cuts(ids, "id", 100)).alias("range"))
    sizes = ranged.where("id is distinct from 500").groupBy("range").count()
    assert sizes.agg(F.max("count")).first()[0] <= 110
    spans = ranged.where("id is not null").groupBy("range").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    ordered = spans.orderBy("range").collect()
    assert all(a["high"] < b["low"] for a, b in zip(ordered, ordered[1:]))
    assert ranged.where("id is null").select("range").distinct().collect() == [(0,)]
    assert id_cuts(ids, "id", 10_000) == [] == id_cuts(ids.limit(0), "id", 100)


def test_numbers_are_listed_in_chunks(spark):
    from eventtally.operators.ordinal import explode_numbers

    df = spark.createDataFrame([("a", 3, 30), ("b", 5, 5), ("c", 6, 5)], "k string, low int, high int")
    got = explode_numbers(df, F.col("low"), F.col("high"), "n", chunk_rows=4).select("k", "n").collect()
    assert sorted(map(tuple, got)) == [("a", n) for n in range(3, 31)] + [("b", 5)]


def test_copies_of_one_row_are_written_by_several_tasks(spark):
    from eventtally.operators.ordinal import expand_weighted

    df = spark.createDataFrame([(7, 1, 1000)], "k int, first bigint, n bigint")
    out = expand_weighted(df, "first", "n", "pos", chunk_rows=10).withColumn("task", F.spark_partition_id())
    assert out.agg(F.count("*"), F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()[:] == (1000, 1000, 1, 1000)
    assert out.select("task").distinct().count() > 1


@pytest.mark.parametrize("crowd, dealt", [("none", False), ("one id", True), ("no id", True)])
def test_copies_are_dealt_to_other_tasks_only_if_one_impression_crowds_the_log(spark, crowd, dealt):
    from eventtally.operators.clicks import click_row_numbers

    # Made-up log of 20,000 rows, 1,000 of them repeats, some without an id, product or date. A fifth may share an id or have none.
    n = F.col("id") % 19_000
    shared = {"none": F.lit(False), "one id": F.col("id") % 5 == 0, "no id": F.col("id") % 5 == 0}[crowd]
    df = spark.range(20_000).select(
        F.when(shared, F.lit(77 if crowd == "one id" else None)).when(n % 6_000 > 0, n).alias("impression_id"),
        F.when(n % 13 > 0, n % 3).alias("product_id"),
        F.when(n % 7 > 0, n % 2 == 0).alias("click"),
        F.when(n % 11 > 0, F.date_add(F.lit("2024-01-01").cast("date"), (n % 4).cast("int"))).alias("date"),
    )
    numbered = click_row_numbers(df)
    exchanges = [line for line in numbered._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in line]
    assert any("_chunk_low" in line for line in exchanges) == dealt

    w = Window.partitionBy("product_id").orderBy(F.col("date").asc_nulls_last(), "impression_id")
    expected = df.where("product_id is not null").select("product_id", F.row_number().over(w).alias("row_num"), "impression_id", "date")
    got = numbered.select(expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert numbered.groupBy("click").count().exceptAll(df.where("product_id is not null").groupBy("click").count()).isEmpty()


@pytest.mark.parametrize("task_rows, most_large, joined", [(1 << 19, 4096, False), (32 * 300, 4096, True), (32 * 300, 1, True)])
def test_only_products_with_very_many_rows_are_numbered_by_day(spark, monkeypatch, task_rows, most_large, joined):
    from eventtally.operators import ordinal
    from eventtally.operators.clicks import click_row_numbers

    monkeypatch.setattr(ordinal, "TASK_ROWS", task_rows)
    monkeypatch.setattr(ordinal, "MOST_LARGE", most_large, raising=False)
    # Made-up log: products 0 and 1 hold 2,000 rows each, 200 others 20 each. Some rows are repeated or lack an id, product or date.
    n = F.col("id") % 7_900
    df = spark.range(8_000).select(
        F.when(n % 1_000 > 0, n * 7_919 % 10_007).alias("impression_id"),
        F.when(n % 97 > 0, F.when(n % 2 == 0, n % 4 / 2).otherwise(2 + n % 400 / 2)).cast("bigint").alias("product_id"),
        (n % 3 == 0).alias("click"),
        F.when(n % 11 > 0, F.date_add(F.lit("1969-12-30").cast("date"), (n % 5).cast("int"))).alias("date"),
    )
    numbered = click_row_numbers(df, bucket_rows=1_000)
    assert ("Join" in numbered._jdf.queryExecution().executedPlan().toString()) == joined

    w = Window.partitionBy("product_id").orderBy(F.col("date").asc_nulls_last(), "impression_id")
    expected = df.where("product_id is not null").select("product_id", F.row_number().over(w).alias("row_num"), "impression_id", "date")
    got = numbered.select(expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
