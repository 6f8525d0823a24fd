"""Approximate answers that stay cheap at any volume: distinct counts, quantiles, heavy hitters and
sampled rates.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a fixed-size register array per
  group, merged map-side, so the shuffle carries sketches instead of values.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per task, merged once).
* Heavy hitters use a mergeable Misra-Gries summary built per partition with pandas, so the shuffle carries
  at most ``capacity`` counters per task whatever the number of distinct products.
* Sampled rates draw a Bernoulli sample inside the same aggregation that counts rows per product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.timeparse import minute_key_text, minute_number, parse_event_time, period_start
from eventtally.operators.activity import drop_null_group

# Relative standard deviation of the HyperLogLog++ estimates; 1% keeps a 5% error bound five standard
# deviations away, and small groups are counted almost exactly by the sparse representation.
DISTINCT_RSD = 0.01


def approx_distinct_products_per_day(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products shown per day (rows with a product and a date): ``date, products``."""
    return (
        clicks.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("product_id", rsd).alias("products"))
    )


def approx_active_users_per_bucket(
    activity: DataFrame, period_minutes: int = 10, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct users with a validly timed row (any action) per clock-aligned period:
    ``timestamp`` (period start, yyyyMMddHHmm) and ``users``."""
    rows = activity.where(F.col("user_id").isNotNull())
    start = period_start(minute_number(parse_event_time("time")), period_minutes)
    grouped = rows.groupBy(start.alias("_start")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("_rows")
    )
    return drop_null_group(grouped, "_start", "_rows").select(
        minute_key_text("_start").alias("timestamp"), "users"
    )


def approx_quantiles(df: DataFrame, column: str, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """One row with an estimate of each quantile of ``column``; each estimate is an actual value whose
    rank is within ``1 / accuracy`` of the exact rank (as a fraction of the row count)."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def _misra_gries(capacity: int):
    """A per-partition Misra-Gries summary of the ``product_id`` column.

    The summary keeps at most ``capacity`` counters; each count is at most ``rows / (capacity + 1)`` below
    the true count of the partition, and every value more frequent than that keeps a counter. A row with a
    null key reports the partition's row count."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch["product_id"]
            rows += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"product_id": counters.index.astype("int64"), "count": counters.values})
        total = pd.DataFrame({"product_id": pd.array([None], dtype="Int64"), "count": [rows]})
        yield pd.concat([out.astype({"product_id": "Int64"}), total], ignore_index=True)

    return summarise


def heavy_hitter_counts(clicks: DataFrame, capacity: int = 1000) -> DataFrame:
    """Merged Misra-Gries counters per product (lower bounds on the true counts) plus one row with a null
    ``product_id`` holding the number of summarised rows. Each counter is at most ``rows / (capacity + 1)``
    below the true count."""
    keys = clicks.where(F.col("product_id").isNotNull()).select("product_id")
    summaries = keys.mapInPandas(_misra_gries(capacity), "product_id bigint, count bigint")
    return summaries.groupBy("product_id").agg(F.sum("count").cast("bigint").alias("count"))


def approx_top_products(clicks: DataFrame, share: float = 0.01, capacity: int | None = None) -> DataFrame:
    """Products holding at least ``share`` of all impressions (null products excluded), with estimated
    impression counts, from a single pass over the log.

    Estimates undercount by at most ``N / (capacity + 1)``; the default capacity, ``10 / share`` counters,
    keeps that below a tenth of the share. Products are reported when their estimate reaches
    ``share * N`` minus the bound, so every product at or above the share is reported, and none below half
    the share is, which needs ``capacity + 1 >= 2 / share``."""
    capacity = capacity or math.ceil(10 / share)
    if capacity + 1 < 2 / share:
        raise ValueError(f"capacity {capacity} cannot separate a share of {share}; use at least {math.ceil(2 / share)}")
    counts = heavy_hitter_counts(clicks, capacity)
    # The row total is a scalar subquery over the same summaries. Both conditions on the product name the
    # count too, which keeps them above the aggregation, so Spark reuses its shuffle and reads the log once.
    total = counts.agg(F.sum(F.when(F.col("product_id").isNull(), F.col("count")))).scalar()
    threshold = F.greatest(F.lit(share) * total - total / F.lit(capacity + 1), F.lit(1.0))
    named = counts.where(F.col("product_id").isNotNull() | (F.col("count") < 0))
    return named.where(F.col("count") >= threshold).select(
        "product_id", F.col("count").alias("impressions")
    )


def sampled_ctr_estimate(
    clicks: DataFrame, fraction: float = 0.1, min_rows: int = 10_000, seed: int = 7
) -> DataFrame:
    """Click-through rate of each product with at least ``min_rows`` rows, estimated from a Bernoulli
    sample of ``fraction`` of its rows: ``product_id, sampled, click_through_rate``.

    Row counts and the sample are taken in one aggregation, so the log is read once."""
    picked = F.rand(seed) < F.lit(fraction)
    rows = clicks.where(F.col("product_id").isNotNull()).select(
        "product_id", picked.alias("_picked"), F.col("click")
    )
    return (
        rows.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if("_picked").alias("sampled"),
            F.count_if(F.col("_picked") & F.col("click")).alias("_sampled_clicks"),
        )
        .where((F.col("_rows") >= min_rows) & (F.col("sampled") > 0))
        .select(
            "product_id", "sampled", (F.lit(100.0) * F.col("_sampled_clicks") / F.col("sampled")).alias("click_through_rate")
        )
    )
