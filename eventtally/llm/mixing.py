"""Mix text sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import stored, unit_draw, unused


def source_targets(sizes: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Target size of every source.

    ``sizes`` has one row per source: ``source``, ``source_size`` and ``weight``. Together the targets make
    ``share`` times the total size. A source gets its part by weight, but at most ``most_repeats`` times its
    own size; what is above goes to the other sources, again by weight, until none is above. That settles at
    one common level ``target / weight`` for all sources below their limit, so it is enough to find how many
    sources, taken by ``limit / weight``, have reached theirs. Sources of weight 0 get nothing.
    """
    limit, weight = F.col("source_size") * F.lit(float(most_repeats)), F.col("weight").cast("double")
    ranked = sizes.withColumns({"_limit": limit, "_reach": F.when(weight > 0, limit / weight)})
    everything = Window.partitionBy(F.lit(0))
    before = Window.partitionBy(F.lit(0)).orderBy(F.col("_reach").asc_nulls_last(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    full = F.coalesce(F.sum(F.when(weight > 0, F.col("_limit"))).over(before), F.lit(0.0))
    open_weight = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    levelled = ranked.withColumn("_level", F.when(weight > 0, (wanted - full) / open_weight))
    # The first source that its share does not fill sets the level; with none, every source is at its limit.
    level = F.min(F.when(F.col("_level") <= F.col("_reach"), F.struct("_reach", "_level"))).over(everything)["_level"]
    return levelled.withColumn(
        "target",
        F.when(weight > 0, F.least(F.col("_limit"), F.coalesce(level * weight, F.col("_limit")))).otherwise(F.lit(0.0)),
    ).select("source", F.col("source_size").cast("long").alias("source_size"), "weight", "target")


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 17,
    keep_untaken: bool = False,
) -> DataFrame:
    """Emit every document as often as its source's repetition rate says.

    The rate is ``target / source_size``. A document comes floor(rate) times, and once more with a probability
    equal to the fraction. The draw is a hash of ``seed`` and ``key``, so reruns agree. All columns of ``docs``
    stay; ``copy_no`` (1, 2, ...), ``copies``, ``source_size`` and ``target`` are added and replace columns of
    those names. With ``keep_untaken``, a document that the mix leaves out comes once with ``copy_no`` 0.

    A null source is a source of its own. Documents with a null key draw by all their columns together; equal
    rows make equal draws. ``targets`` (see :func:`source_targets`) has one row per source; documents of a
    source that it lacks are left out.
    """
    name = unused(docs, "_mixed_source")
    rates = targets.select(F.col("source").alias(name), "source_size", "target")
    docs = docs.drop("copy_no", "copies", *[c for c in ("source_size", "target") if c != source])
    joined = docs.join(rates, docs[source].eqNullSafe(rates[name]), "left").drop(name)
    rate = F.coalesce(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")), F.lit(0.0))
    spare = F.xxhash64(*[F.col(c) for c in docs.columns])
    draw = unit_draw(F.lit(seed), F.coalesce(F.col(key).cast("string"), spare.cast("string")))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")
    least = 0 if keep_untaken else 1
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    numbers = numbers.otherwise(F.array(F.lit(0))) if least == 0 else numbers
    return joined.withColumn("copies", copies).withColumn("copy_no", F.explode(numbers))


def source_sizes(docs: DataFrame, size: Column, source: str = "source") -> DataFrame:
    """Total size per source: ``source``, ``source_size``."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn, over the sources by code point with null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")))


def mixed_by_cycle(docs: DataFrame, size: Column, weights: tuple[float, ...], share: float, most_repeats: float, **options) -> DataFrame:
    """Mix ``docs`` with weights that repeat over the sorted sources."""
    sizes = cycled_weights(source_sizes(docs, size), weights)
    return mix_sources(docs, stored(source_targets(sizes, share, most_repeats), "source-targets"), **options)
