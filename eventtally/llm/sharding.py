"""Stable placement of rows on shards by jump consistent hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import unused

#: Jumps tried for every key before the rest of the range; a key needs about ln(shards) of them.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of each key.

    The key's hash seeds a sequence of draws, each of which says at what shard count the key next moves, and
    to which shard: always the newest. So a table with one more shard takes keys only into that shard, about
    1 / (shards + 1) of them. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("string"), F.lit("\0null"))

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        after = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards)).cast("long")
        return F.when(at["next"] >= shards, at).otherwise(F.struct(at["next"].alias("shard"), after.alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = min(shards, USUAL_JUMPS)
    at = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, jump)
    if shards > usual:
        rest = F.when(at["next"] < shards, F.sequence(F.lit(usual + 1), F.lit(shards))).otherwise(F.array().cast("array<int>"))
        at = F.aggregate(rest, at, jump)
    return at["shard"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, slot_rows: int = 1_000_000, rows: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place within its shard from 0.

    Existing columns of these names are replaced. No task sorts a whole shard: rows are spread over blocks of
    about ``slot_rows`` by a hash of the key, numbered inside their block, and moved up by the rows of the
    blocks before. Rows with equal keys are in one shard and ordered by their other columns; equal rows may
    swap places. ``rows`` is the row count, if known.
    """
    rows = df.count() if rows is None else rows
    blocks = max(1, math.ceil(rows / (shards * slot_rows)))
    df = df.drop("shard", "slot")
    block, skipped = unused(df, "_block"), unused(df, "_skipped")
    placed = df.withColumns({"shard": jump_shard(F.col(key), shards), block: F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(blocks))})
    earlier = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", block).agg(F.count("*").alias("_rows"))
    offsets = counts.select("shard", block, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(skipped))
    others = [F.xxhash64(*[F.col(c) for c in df.columns])]
    within = Window.partitionBy("shard", block).orderBy(F.col(key), *others)
    return placed.join(offsets, ["shard", block]).withColumn("slot", F.row_number().over(within) - 1 + F.col(skipped)).drop(block, skipped)


def write_shards(df: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, each file holding rows of one shard only in slot order."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
