"""Near-duplicate documents: MinHash with banding, checked on whole shingle sets, joined into components.

Documents are compared by the words they share: their distinct word shingles. Every set gets ``BANDS * ROWS``
universal hash minima. Sets that agree on all minima of a band meet in a bucket. What happens next keeps large
groups of copies cheap and loses no link:

1. Sets that are equal stand for each other, so only one of them goes on.
2. In every bucket the smallest id is the pivot. Each document is checked against its pivots, at most one a band,
   which already joins nearly all copies of a text.
3. Where a bucket still holds several components, documents outside its main component are compared in full with
   the members of other components. Large buckets are cut into parts, and only links between components leave
   a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.components import connected_components
from eventtally.llm.tables import equal_lanes, stored
from eventtally.llm.textarrays import chunks, mix, seeded, shingle_sets, utf8

#: At a similarity of 0.85, one pair in a million shares no band; at 0.8, one in ten thousand.
BANDS, ROWS = 24, 5
_MINIMA = BANDS * ROWS
_LONGS = _MINIMA // 8
#: Documents of a bucket that a task compares with as many others at a time, and shingles it takes at a time.
_PART_ROWS, _COLUMNS = 512, 4096


def _minima(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each run of ``values`` that starts at ``firsts``, the minimum of every hash function."""
    factors, terms = seeded(_MINIMA, 3), seeded(_MINIMA, 4)
    out = np.empty((len(firsts), _MINIMA), np.uint64)
    for i in range(_MINIMA):
        out[:, i] = np.minimum.reduceat((values * factors[i] + terms[i]) >> np.uint64(24), firsts)
    return out


def signatures(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and ``sketch`` (a byte of each
    minimum, packed). Texts without words have no shingles and null for the rest."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                inside = offsets[first : last + 1]
                values, owner = shingle_sets(data[inside[0] : inside[-1]], inside - inside[0], words)
                sizes = np.bincount(owner, minlength=last - first)
                some = np.flatnonzero(sizes)
                at = np.full(last - first, -1)
                at[some] = np.arange(len(some))
                if len(some):
                    firsts = (np.cumsum(sizes) - sizes)[some]
                    minima = _minima(values, firsts)
                    set_key = mix(np.add.reduceat(mix(values + np.uint64(1)), firsts) + sizes[some].astype(np.uint64))
                    bands = np.zeros((len(some), BANDS), np.uint64)
                    for row in range(ROWS):
                        bands = mix(bands + minima[:, row::ROWS])
                    sketch = minima.astype(np.uint8).view("<i8")
                else:
                    set_key, bands, sketch = np.empty(0, np.uint64), np.empty((0, BANDS), np.uint64), np.empty((0, _LONGS), np.int64)
                take = pa.array(at, mask=at < 0)
                lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1).view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64())).take(take)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(sizes), pa.array(set_key.view(np.int64)).take(take), lists(bands), lists(sketch)],
                    names=["id", "n_shingles", "set_key", "bands", "sketch"],
                )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        signed, "id long, n_shingles long, set_key long, bands array<long>, sketch array<long>"
    )


def shingle_table(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``id`` and ``shingles``, the whole set of each text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                inside = offsets[first : last + 1]
                values, owner = shingle_sets(data[inside[0] : inside[-1]], inside - inside[0], words)
                bounds = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))],
                    names=["id", "shingles"],
                )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(sets, "id long, shingles array<long>")


def _similar(left: Column, right: Column, common: Column, percent: int) -> Column:
    return (100 + percent) * common >= percent * (F.size(left) + F.size(right))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    linked = _similar(F.col("left"), F.col("right"), F.size(F.array_intersect("left", "right")), percent)
    return pairs.join(left, "a").join(right, "b").where(linked).select("a", "b")


def _links_between(percent: int):
    """For two parts of a bucket: the pairs of components that a link between their documents joins."""

    def join(table: pa.Table) -> pa.Table:
        component, part, outside = (table[n].to_numpy() for n in ("component", "part", "outside"))
        left = np.flatnonzero(outside == table["left_part"][0].as_py())
        right = np.flatnonzero(part == table["right_part"][0].as_py())
        sets = table["shingles"].combine_chunks()
        sets = pa.concat_arrays(sets.chunks) if isinstance(sets, pa.ChunkedArray) else sets
        size = sets.value_lengths().to_numpy().astype(np.int64)
        _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Only shingles that several documents hold can be common; each takes a column of ones and zeros.
        shared = np.cumsum(times > 1) - 1
        row, some = np.repeat(np.arange(len(size)), size), times[column] > 1
        row, column = row[some], shared[column[some]]
        common = np.zeros((len(left), len(right)), np.float32)
        for first in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
            inside = (column >= first) & (column < first + _COLUMNS)
            holds = np.zeros((len(size), _COLUMNS), np.float32)
            holds[row[inside], column[inside] - first] = 1
            common += holds[left] @ holds[right].T
        near = (100 + percent) * common.astype(np.int64) >= percent * (size[left][:, None] + size[right])
        a, b = np.nonzero(near & (component[left][:, None] != component[right]))
        pairs = np.unique(np.stack([component[left[a]], component[right[b]]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return join


def _meetings(placed: DataFrame, part_rows: int = _PART_ROWS) -> DataFrame:
    """Where the documents of buckets with several components meet, so that every one outside a bucket's largest
    component is compared with all others there.

    ``placed`` has ``bucket``, ``id`` and ``component``. All documents of a bucket are dealt into parts, numbered ``part``, and those
    outside the largest component also into parts of their own, numbered ``outside`` (-1 for the others). Each of the
    ``meetings`` joins a part of outsiders with a part of all. So a large bucket with few outsiders is copied once."""
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    parts = lambda rows: F.ceil(rows / part_rows).cast("int")
    split = counts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"),
        parts(F.sum("n")).alias("parts"), parts(F.sum("n") - F.max("n")).alias("outside_parts"),
    ).where("components > 1")
    dealt = placed.join(split, "bucket").withColumns({
        "part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"),
        "outside": F.when(F.col("component") == F.col("main"), -1).otherwise(F.pmod(F.xxhash64("id"), F.col("outside_parts"))).cast("int"),
    })
    numbers = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    meeting = lambda left, right: F.struct(left.alias("left_part"), right.alias("right_part"))
    as_outsider = F.when(F.col("outside") >= 0, F.transform(numbers("parts"), lambda i: meeting(F.col("outside"), i))).otherwise(F.array())
    as_any = F.transform(numbers("outside_parts"), lambda i: meeting(i, F.col("part")))
    return dealt.select("bucket", "id", "component", "part", "outside", F.array_distinct(F.concat(as_outsider, as_any)).alias("meetings"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their common shingles are at least ``percent`` of all their shingles. The
    component is the smallest id that links lead to; that document is kept. Documents without words are linked
    with nothing and kept. So are rows without a key, whose component is null. Ids should be unique; rows that
    repeat an id share its component. Other columns are ignored.
    """
    signed = stored(signatures(docs, words, key, text), "signatures")
    distinct = stored(
        signed.where("n_shingles > 0 and id is not null").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "distinct-sets"
    )
    members = distinct.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("bucket"))
    crowds = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").drop("last")
    crowded = stored(members.join(crowds, "bucket"), "buckets")

    sketches = distinct.select("id", "sketch")
    alike = lambda x, y: equal_lanes(x, y, _LONGS) / F.lit(float(_MINIMA))
    share = percent / 100
    least = share - 5 * (share * (1 - share) / _MINIMA) ** 0.5  # five standard deviations of the estimate
    paired = crowded.where("id <> pivot").select("id", "pivot").distinct()
    scored = (
        paired.join(sketches, "id").join(sketches.select(F.col("id").alias("pivot"), F.col("sketch").alias("other")), "pivot")
        .select(F.col("id").alias("a"), F.col("pivot").alias("b"), alike(F.col("sketch"), F.col("other")).alias("alike"))
        .where(F.col("alike") >= least)
    )
    nearest = stored(scored.select("a", "b"), "pivots")

    involved = crowded.select("id").distinct()
    sets = stored(shingle_table(docs.join(involved, docs[key] == involved["id"], "left_semi"), words, key, text).dropDuplicates(["id"]), "shingle-sets")
    links = stored(_confirmed(nearest, sets, percent), "links")

    found = connected_components(links)
    placed = crowded.join(found, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    met = _meetings(placed).join(sets, "id").withColumn("at", F.explode("meetings")).select("bucket", "component", "part", "outside", "shingles", "at.*")
    more = stored(met.groupBy("bucket", "left_part", "right_part").applyInArrow(_links_between(percent), "a long, b long"), "links")

    components = connected_components(links.union(more))
    groups = distinct.select("set_key", F.col("id").alias("first")).join(
        components.withColumnRenamed("id", "first"), "first", "left"
    ).select("set_key", F.coalesce("component", "first").alias("component"))
    component = F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), F.col("id"))
    return signed.select("id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
