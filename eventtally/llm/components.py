"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every id of ``links`` (``a``, ``b``).

    Each step moves links closer to the smallest id nearby: first every id's larger neighbours, then its
    smaller ones. Links are rows throughout and smallest neighbours are aggregated before they are shuffled,
    so an id with very many links needs no task of its own. Steps end when a step leaves the links as they
    were: then each is one from a member to its component. Links of an id with itself or with null are ignored.
    """
    pair = lambda low, high: (F.least(low, high).alias("low"), F.greatest(low, high).alias("high"))
    now = stored(links.where("a <> b").select(*pair(F.col("a"), F.col("b"))).distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(low, high))")).first()
        if seen == state or not seen[0]:
            return now.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct()
            )
        state = seen
        ends = now.select(F.explode(F.array(F.struct(F.col("low").alias("id"), F.col("high").alias("other")),
                                            F.struct(F.col("high").alias("id"), F.col("low").alias("other")))).alias("x")).select("x.*")
        nearest = ends.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("nearest"))
        large = ends.where("other > id").join(nearest, "id").select(F.col("nearest").alias("low"), F.col("other").alias("high")).distinct()
        large = stored(large, "links")
        smallest = large.groupBy("high").agg(F.min("low").alias("nearest"))
        small = large.join(smallest, "high").select(
            F.col("nearest").alias("low"), F.when(F.col("low") == F.col("nearest"), F.col("high")).otherwise(F.col("low")).alias("high")
        )
        now = stored(small.distinct(), "links")
