"""Cut passages that occur more than once in a corpus, found by merging sorted suffixes.

A window is ``length`` successive bytes of a text. Equal windows have the same smallest hash among their parts
of half that length, at the same place; that part is their anchor. So only windows around equal anchors need to
be compared, and they can be shuffled to one place whatever shard of the corpus they come from. There they are
lined up at the anchor, and the shards' suffixes are merged as in merging Burrows-Wheeler transforms: one more
symbol in front refines the interleaving of the suffixes by a stable partition, and the lengths of the common
prefixes follow from those before. No suffix is sorted anew. A window is repeated if its suffix has a common
prefix of ``length`` bytes with a neighbour.

Many different texts can hold one anchor, such as a common sentence. Their runs of windows are halved first: the
windows that start early all hold some bytes before the anchor, the others some bytes behind it. Only runs that
agree on these bytes too stay together, and so on until each group is small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import stored
from eventtally.llm.textarrays import chunks, span_hashes, utf8

_PLACE_BITS = np.uint64(20)
_PLACES = np.uint64((1 << 20) - 1)
_PIECE = 1 << 19
#: A byte that UTF-8 never uses fills the places beyond a run's text.
_OUTSIDE = 255
#: Runs that one task lines up at a time: 8,192 of them take about 40 MB.
_MERGED_ROWS = 8192
#: Most distinct runs with one anchor that are lined up without being halved.
_CROWD = 1024


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray] | None:
    """The runs of successive windows with the same anchor in texts of up to ``_PIECE`` bytes together."""
    part = length // 2
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not counts.any():
        return None
    begins = np.arange(len(data) - part + 1)
    parts = span_hashes(data, begins, begins + part)
    lowest = (parts & ~_PLACES) | begins.astype(np.uint64)
    covered, width = 1, length - part + 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    owner = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(owner)) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    anchor = (lowest[window] & _PLACES).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    count, start, anchor = np.diff(np.append(first, len(owner))), window[first], anchor[first]
    return {
        "owner": owner[first], "start": start - offsets[owner[first]], "windows": count, "lead": anchor - start,
        "anchor": parts[anchor].view(np.int64), "run": span_hashes(data, start, start + count - 1 + length).view(np.int64),
    }


def window_runs(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Every run of windows: document, first byte, number of windows, distance of the anchor, and the hashes
    of the anchor's and of the whole run's bytes."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets, _PIECE):
                inside = offsets[first : last + 1]
                # A longer text is taken in pieces that overlap, so that each window is in exactly one.
                for begin in range(int(inside[0]), max(int(inside[-1]), int(inside[0]) + 1), _PIECE):
                    bounds = np.clip(inside, begin, begin + _PIECE + length - 1) if last - first == 1 else inside
                    found = _runs(data[bounds[0] : bounds[-1]], bounds - bounds[0], length)
                    if found:
                        ids = batch.column(0)[first:last].take(pa.array(found.pop("owner")))
                        found["start"] = found["start"] + (begin - int(inside[0]) if last - first == 1 else 0)
                        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=["id", *found])
                    if last - first > 1:
                        break

    return docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).mapInArrow(
        runs, "id long, start long, windows long, lead long, anchor long, run long"
    )


def merge_suffixes(symbols: np.ndarray, starts: int, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` symbols with another row's suffix at the same column.

    ``symbols`` has a text in each row; the result covers the first ``starts`` columns. Going from the last
    column to the first, the order of all suffixes is refined by the symbol in front of them. ``differ[i]`` is
    the first column where the i-th suffix differs from the one before it. Two suffixes that become neighbours
    behind equal symbols differ where the least alike of those that stood between them did.
    """
    rows, width = symbols.shape
    repeated = np.zeros((rows, starts), bool)
    order, differ = np.arange(rows), np.full(rows + 1, width)
    for column in range(width - 1, -1, -1):
        symbol = symbols[order, column]
        by = np.argsort(symbol, kind="stable")
        same = np.flatnonzero(symbol[by[1:]] == symbol[by[:-1]]) + 1
        between = np.stack([by[same - 1] + 1, by[same] + 1], axis=1).reshape(-1)
        refined = np.full(rows + 1, column)
        if len(same):
            refined[same] = np.minimum.reduceat(differ, between)[::2]
        order, differ = order[by], refined
        if column < starts:
            alike = differ[:-1] >= column + length
            alike[:-1] |= alike[1:]
            repeated[order[alike], column] = True
        differ[rows] = width
    return repeated


def _repeated_in(length: int):
    before = length - length // 2

    def merged(table: pa.Table) -> pa.Table:
        # A row of ``docs`` that is there twice asks for its runs twice.
        _, once = np.unique(np.stack([table["run"].to_numpy(), table["skip"].to_numpy()]), axis=1, return_index=True)
        table = table.take(pa.array(once))
        lead, windows, run, skip = (table[n].to_numpy() for n in ("lead", "windows", "run", "skip"))
        data, offsets = np.frombuffer(b"".join(table["content"].to_pylist()), np.uint8), np.concatenate([[0], np.cumsum(windows + length - 1)])
        symbols = np.full((len(run), before + length), _OUTSIDE, np.uint8)
        row = np.repeat(np.arange(len(run)), np.diff(offsets))
        symbols[row, np.arange(len(data)) - offsets[row] + (before - lead)[row]] = data
        repeated = merge_suffixes(symbols, before + 1, length)
        own = np.arange(before + 1) - (before - lead)[:, None]
        repeated &= (own >= 0) & (own < windows[:, None])
        change = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, last) = np.nonzero(change == 1), np.nonzero(change == -1)
        shift = (before - lead - skip)[row]
        return pa.table({"run": run[row], "first": first - shift, "last": last - shift})

    return merged


def _contents(requests: DataFrame, docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """The bytes of each requested run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for row in range(batch.num_rows):
                asked = batch["asked"][row].values
                whole, start, windows = data[offsets[row] : offsets[row + 1]], asked.field("start").to_numpy(), asked.field("windows").to_numpy()
                content = [whole[s : s + n + length - 1].tobytes() for s, n in zip(start, windows)]
                fields = [asked.field(n) for n in ("anchor", "run", "lead", "windows")]
                yield pa.RecordBatch.from_arrays([*fields, pa.array(content, pa.binary())], names=["shared", "run", "lead", "windows", "content"])

    asked = requests.groupBy("id").agg(F.collect_list(F.struct("anchor", "run", "lead", "start", "windows")).alias("asked"))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    contents = texts.join(asked, "id").select("text", "asked").mapInArrow(cut, "shared long, run long, lead long, windows long, content binary")
    return contents.withColumn("skip", F.lit(0).cast("long"))


def _halved(runs: DataFrame, length: int) -> DataFrame:
    """Runs cut in two between the columns ``low`` and ``high`` where their windows may start, with the anchor at
    the same column in all. ``skip`` counts the windows of the whole run before the piece, ``shared`` is a hash of
    the bytes that every window between the new bounds holds, and ``piece`` one of all bytes."""
    before = length - length // 2
    middle = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    begin = F.lit(before) - F.col("lead")
    cut = runs.withColumn("half", F.explode(halves)).select(
        "run", "skip", "content", "half.*", begin.alias("begin"), F.greatest(begin, "half.low").alias("first"),
        F.least(begin + F.col("windows") - 1, "half.high").alias("last"),
    ).where("first <= last")
    pieces = cut.select(
        "run", (F.col("skip") + F.col("first") - F.col("begin")).alias("skip"), "low", "high",
        (F.lit(before) - F.col("first")).alias("lead"), (F.col("last") - F.col("first") + 1).alias("windows"),
        F.expr(f"substring(content, int(first - begin + 1), int(last - first + {length}))").alias("content"),
    )
    common = F.expr(f"substring(content, int(high - {before} + lead + 1), int(low + {length} - high))")
    return pieces.withColumns({"shared": F.xxhash64("low", "high", common), "piece": F.xxhash64("low", "high", "lead", "content")})


def _split_crowds(runs: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Halve runs until at most ``_CROWD`` different ones share the bytes that all their windows hold. Returns the
    windows already found to be repeated, and the pieces that are still to be lined up."""
    found, small = [], []
    runs = runs.withColumns({"low": F.lit(0), "high": F.lit(length - length // 2)})
    while not runs.isEmpty():
        pieces = stored(_halved(runs, length), "run-pieces")
        # Equal pieces of several runs are repeated as a whole; one of them goes on, to be compared with others.
        copies = pieces.groupBy("piece").agg((F.min("run") < F.max("run")).alias("several")).where("several").select("piece")
        found.append(pieces.join(copies, "piece").select("run", F.col("skip").alias("first"), (F.col("skip") + F.col("windows")).alias("last")))
        one = pieces.groupBy("piece", "shared").agg(F.min("run").alias("run"))
        sizes = one.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1")
        left = stored(pieces.join(one.join(sizes, "shared").select("piece", "run", "n"), ["piece", "run"]), "different-pieces")
        small.append(left.where(F.col("n") <= _CROWD))
        runs = left.where(F.col("n") > _CROWD)
    return found, small


def _whole_characters(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Only those characters of which all bytes are inside."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    first = first if len(first) and first[0] == 0 else np.insert(first, 0, 0)
    return np.repeat(np.logical_and.reduceat(inside, first), np.diff(np.append(first, len(data))))


def cut_repeats(
    docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", whole_characters: bool = False
) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers, wherever else that string starts.

    One row per document: ``doc_id``, ``kept`` (the remaining bytes) and ``removed`` (the cut spans of bytes, as
    ``start`` and ``end``). Strings may overlap, but do not cross documents; all occurrences are cut, judged on
    the whole input. With ``whole_characters``, characters that are cut in part stay. A null text is empty. Rows without a key are not compared and stay whole. Rows
    that repeat an id are taken for one text, which is not a repetition; their texts must be equal. Other columns
    are ignored.
    """
    runs = stored(window_runs(docs, length, key, text), "window-runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("run") < F.max("run")).alias("several")).where("n > 1")
    shared = stored(runs.join(anchors.drop("n"), "anchor"), "shared-runs")
    place = F.struct("id", "start")
    distinct = shared.groupBy("run").agg(
        (F.min(place) < F.max(place)).alias("copied"), F.min(F.struct("id", "start", "windows", "lead", "anchor", "several")).alias("one")
    )
    distinct = stored(distinct.select("run", "copied", "one.*"), "distinct-runs")

    asked = distinct.where("several")
    crowds = stored(asked.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > _CROWD).select(F.col("anchor").alias("shared")), "crowded-anchors")
    aligned, found, small, rows = _contents(asked, docs, length, key, text), [], [], asked.count()
    if not crowds.isEmpty():
        aligned = stored(aligned, "contents")  # read twice, without shuffling the texts again
        found, small = _split_crowds(aligned.join(crowds, "shared", "left_semi"), length)
        aligned = aligned.join(crowds, "shared", "left_anti")
        rows = aligned.count() + sum(s.count() for s in small)
    for pieces in small:
        aligned = aligned.unionByName(pieces.select(aligned.columns))
    parts = max(1, math.ceil(rows / _MERGED_ROWS))
    merged = aligned.withColumn("part", F.pmod("shared", F.lit(parts))).groupBy("part").applyInArrow(_repeated_in(length), "run long, first long, last long")
    for windows in found:
        merged = merged.union(windows)
    copied = distinct.where("copied").select("run", F.lit(0).cast("long").alias("first"), F.col("windows").alias("last"))
    begin = F.col("start") + F.col("first")
    spans = shared.join(merged.union(copied), "run").groupBy("id").agg(
        F.collect_list(F.struct(begin.alias("start"), (F.col("start") + F.col("last") - 1 + length).alias("end"))).alias("spans")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for first, last in chunks(offsets):
                kept, removed = [], []
                for row in range(first, last):
                    whole, cut = data[offsets[row] : offsets[row + 1]], []
                    if batch["spans"][row].is_valid:
                        found = batch["spans"][row].values
                        covers = np.zeros(len(whole) + 1, np.int32)
                        np.add.at(covers, found.field("start").to_numpy(), 1)
                        np.add.at(covers, found.field("end").to_numpy(), -1)
                        inside = np.cumsum(covers)[:-1] > 0
                        inside = _whole_characters(whole, inside) if whole_characters else inside
                        edges = np.flatnonzero(np.diff(np.pad(inside, 1).astype(np.int8)))
                        cut = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                        whole = whole[~inside]
                    kept.append(whole.tobytes())
                    removed.append(cut)
                yield pa.RecordBatch.from_arrays([batch["id"][first:last], pa.array(kept, pa.binary()), pa.array(removed, span)], names=["doc_id", "kept", "removed"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        remove, "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
    )
