"""Pair sums over integer arrays: which position pairs of an array add up to a target.

Arrays are rows ``(array_id, vals ARRAY<INT>)``. Values are widened to BIGINT before adding, so sums near
the 32-bit limits never wrap.

Two pair definitions are offered:

* ``unique`` -- positions ``i < j``; a position never pairs with itself.
* ``interior`` -- the established loop bounds of the pair report: ordered pairs with ``i`` over all positions and ``j``
  over interior positions ``1 .. n-2`` only, so ``i == j`` is possible, interior pairs appear in both
  orders and a pair of the first and last position never appears.

Listing pairs is an equi-join on ``(array_id, partner value)``: the partner of ``v`` is ``target - v``.
Counting never lists pairs: per array it counts how often each value occurs and multiplies the counts of
complementary values, so its cost grows with the number of distinct values, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
INTERIOR = "interior"


def positions(arrays: DataFrame) -> DataFrame:
    """One row per element: ``array_id, pos`` (0-based), ``v`` (BIGINT) and ``interior`` (pos in
    ``1 .. n-2``). Null and empty arrays give no rows."""
    return arrays.select(
        "array_id", F.size("vals").alias("_n"), F.posexplode("vals").alias("pos", "_v")
    ).select(
        "array_id",
        F.col("pos").cast("bigint").alias("pos"),
        F.col("_v").cast("bigint").alias("v"),
        ((F.col("pos") >= 1) & (F.col("pos") <= F.col("_n") - 2)).alias("interior"),
    )


def pair_sum_matches(arrays: DataFrame, target: int = 3, mode: str = UNIQUE) -> DataFrame:
    """Every position pair whose values add up to ``target``: ``array_id, i, j, v_i, v_j``."""
    if mode not in (UNIQUE, INTERIOR):
        raise ValueError(f"mode must be {UNIQUE!r} or {INTERIOR!r}")
    pos = positions(arrays)
    left = pos.select(
        "array_id", F.col("pos").alias("i"), F.col("v").alias("v_i"), (F.lit(target) - F.col("v")).alias("_want")
    )
    right = pos
    if mode == INTERIOR:
        right = right.where("interior")
    right = right.select(F.col("array_id").alias("_a"), F.col("pos").alias("j"), F.col("v").alias("v_j"))
    cond = (F.col("array_id") == F.col("_a")) & (F.col("_want") == F.col("v_j"))
    if mode == UNIQUE:
        cond = cond & (F.col("i") < F.col("j"))
    # Size estimates of exploded arrays come from the compressed array column and can be far too small,
    # so a static broadcast is ruled out; adaptive execution may still broadcast from measured sizes.
    return left.join(right.hint("merge"), cond).select("array_id", "i", "j", "v_i", "v_j")


def _value_counts(arrays: DataFrame) -> DataFrame:
    return positions(arrays).groupBy("array_id", "v").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("interior").alias("_inner")
    )


def _pair_counts(freq: DataFrame, target) -> DataFrame:
    """Pairs per ``(array_id, target)`` from value counts that carry a ``target`` column.

    Each value ``v`` meets its partner ``t - v`` in the group of ``least(v, t - v)``; a group holds at most
    two values, so the products are formed inside one aggregation without a join."""
    t = target
    v = F.col("v")
    partner = t - v
    lo, hi, mid = v < partner, v > partner, v == partner

    def part(cond, col):
        return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0)))

    grouped = freq.groupBy("array_id", "target", F.least(v, partner).alias("_low")).agg(
        part(lo, "_all").alias("a_lo"),
        part(hi, "_all").alias("a_hi"),
        part(mid, "_all").alias("a_mid"),
        part(lo, "_inner").alias("i_lo"),
        part(hi, "_inner").alias("i_hi"),
        part(mid, "_inner").alias("i_mid"),
    )
    unique = F.col("a_lo") * F.col("a_hi") + F.shiftright(F.col("a_mid") * (F.col("a_mid") - 1), 1)
    interior = F.col("a_lo") * F.col("i_hi") + F.col("a_hi") * F.col("i_lo") + F.col("a_mid") * F.col("i_mid")
    return grouped.select(
        "array_id", "target", unique.cast("bigint").alias(UNIQUE), interior.cast("bigint").alias(INTERIOR)
    )


def _with_zero_rows(arrays: DataFrame, counts: DataFrame, targets, mode: str) -> DataFrame:
    zeros = arrays.select("array_id", F.explode(targets).alias("target"), F.lit(0).cast("bigint").alias(mode))
    return (
        counts.select("array_id", "target", mode)
        .unionByName(zeros)
        .groupBy("array_id", "target")
        .agg(F.sum(mode).cast("bigint").alias("pairs"))
    )


def pair_sum_count(arrays: DataFrame, target: int = 3, mode: str = UNIQUE) -> DataFrame:
    """Number of pairs per array (0 when none, also for null and empty arrays): ``array_id, pairs``."""
    if mode not in (UNIQUE, INTERIOR):
        raise ValueError(f"mode must be {UNIQUE!r} or {INTERIOR!r}")
    freq = _value_counts(arrays).withColumn("target", F.lit(target).cast("bigint"))
    counts = _pair_counts(freq, F.col("target"))
    per_array = _with_zero_rows(arrays, counts, F.array(F.lit(target).cast("bigint")), mode)
    return per_array.select("array_id", "pairs")


def pair_sum_count_by_target(arrays: DataFrame, targets: Sequence[int] = range(-10, 11)) -> DataFrame:
    """Unique-pair counts per array for every target in ``targets`` (a contiguous range): ``array_id,
    target, pairs``, with a row for every array and target.

    For a value ``v`` the partners of all targets lie in ``[lo - v, hi - v]``, which touches at most two
    aligned blocks of values as wide as the range. Value counts are joined on ``(array_id, block)``, so a
    join key holds a bounded number of values on each side, and only pairs whose sum falls in the range
    come out -- sparse arrays never pay for targets without partners."""
    ts = list(targets)
    lo, hi = min(ts), max(ts)
    if ts != list(range(lo, hi + 1)):
        raise ValueError("targets must be a contiguous range of integers")
    width = 1 << (hi - lo).bit_length()
    freq = _value_counts(arrays).select("array_id", "v", F.col("_all").alias("f"))

    def block(c):
        return F.floor(c / width)

    v = F.col("v")
    left = freq.select(
        "array_id", "v", "f",
        F.explode(F.array_distinct(F.array(block(F.lit(lo) - v), block(F.lit(hi) - v)))).alias("_block"),
    )
    right = freq.select(F.col("array_id").alias("_a"), F.col("v").alias("w"), F.col("f").alias("g"), block(v).alias("_wb"))
    total = F.col("v") + F.col("w")
    matched = left.join(
        right.hint("merge"),
        (F.col("array_id") == F.col("_a"))
        & (F.col("_block") == F.col("_wb"))
        & (F.col("v") < F.col("w"))
        & total.between(lo, hi),
    ).select("array_id", total.alias("target"), (F.col("f") * F.col("g")).alias("pairs"))
    doubled = freq.where((v * 2).between(lo, hi) & (F.col("f") > 1)).select(
        "array_id", (v * 2).alias("target"), F.shiftright(F.col("f") * (F.col("f") - 1), 1).alias("pairs")
    )
    span = F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))
    zeros = arrays.select("array_id", F.explode(span).alias("target"), F.lit(0).cast("bigint").alias("pairs"))
    return (
        matched.unionByName(doubled)
        .unionByName(zeros)
        .groupBy("array_id", "target")
        .agg(F.sum("pairs").cast("bigint").alias("pairs"))
    )
