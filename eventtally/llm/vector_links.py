"""Exact near-duplicate vectors: a metric range join over cells around pivot vectors.

On vectors of length 1, a cosine of at least ``t`` is a distance of at most ``reach = sqrt(2 - 2t)``. Some
vectors are pivots, and every vector lives in the cell of its nearest one. By the triangle inequality, a vector
can only have a partner in another cell if it is nearly as close to that cell's pivot as to its own; only then does
it meet that cell. Every two cells meet once, so each pair is compared once. Where vectors point in all directions,
no cell can be ruled out and the comparisons are all pairs; cells are therefore large, so that few copies are dealt
out, and most pairs are ruled out by a quarter of their numbers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.components import connected_components
from eventtally.llm.tables import stored, unit_draw

#: Expected number of pivots at most: they travel with every task.
MOST_PIVOTS = 4096
#: Rows and columns of the similarity matrix that are looked at together.
_TILE = 256, 16384


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one dimension as rows of length 1, in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _kinds(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The rows of each group and dimension."""
    kinds = defaultdict(list)
    for i, kind in enumerate(zip(batch["grp"].to_pylist(), batch["size"].to_pylist())):
        kinds[kind].append(i)
    for kind, members in kinds.items():
        yield kind, batch.take(pa.array(members))


def _cell_sizes(distinct: DataFrame, pivots: dict[tuple[str, int], np.ndarray]) -> DataFrame:
    """``n``, the number of vectors that live in each cell (``grp``, ``size`` and the number ``cell``)."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, rows in _kinds(batch):
                nearest = (_unit(rows["vector"]) @ pivots[kind].T).argmax(axis=1) if kind in pivots else np.zeros(len(rows), np.int64)
                yield rows.select(["grp", "size"]).append_column("cell", pa.array(nearest))

    return distinct.mapInArrow(cells, "grp string, size int, cell long").groupBy("grp", "size", "cell").agg(F.count("*").alias("n"))


def _into_meetings(
    distinct: DataFrame, pivots: dict[tuple[str, int], np.ndarray], crowded: dict[tuple[str, int], dict[int, int]], reach: float
) -> DataFrame:
    """A row for each vector and meeting of two parts of cells, ``low`` and ``high``; ``part`` is the one it lives in.

    ``crowded`` has the number of parts of the cells that are cut into several."""

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, rows in _kinds(batch):
                parts = np.ones(len(pivots.get(kind, [0])), np.int64)
                for cell, number in crowded.get(kind, {}).items():
                    parts[cell] = number
                nearest, near = np.zeros(len(rows), np.int64), np.ones((len(rows), 1), bool)
                if kind in pivots:
                    centre = pivots[kind]
                    cosine = _unit(rows["vector"]) @ centre.T
                    nearest = cosine.argmax(axis=1)
                    # Squared distances to two pivots differ by this much at least when a partner lives with the other.
                    ahead = 2 * (cosine[np.arange(len(rows)), nearest][:, None] - cosine)
                    between = np.sqrt(np.maximum(0, 2 - 2 * centre @ centre.T))[nearest]
                    near = ahead <= 2 * reach * between + 1e-9
                home = (np.cumsum(parts) - parts)[nearest] + rows["draw"].to_numpy() % parts[nearest]
                row, other = np.nonzero(near.repeat(parts, axis=1))
                for start in range(0, len(row), 8192):
                    r, o = row[start : start + 8192], other[start : start + 8192]
                    dealt = rows.select(["id", "grp", "size", "vector", "copies"]).take(pa.array(r))
                    for name, value in (("part", home[r]), ("low", np.minimum(home[r], o)), ("high", np.maximum(home[r], o))):
                        dealt = dealt.append_column(name, pa.array(value))
                    yield dealt

    return distinct.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 40))).mapInArrow(
        meetings, "id long, grp string, size int, vector array<float>, copies long, part long, low long, high long"
    )


def _near_pairs(left: np.ndarray, right: np.ndarray, cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of unit vectors with at least this cosine, some at a time; each pair once if both sides
    are the ``same``.

    The cosine is at most the product of the leading numbers plus that of the lengths of the rest, which single
    precision tells well enough to rule pairs out. The others are compared in double precision."""
    lead = left.shape[1] // 4

    def outline(unit: np.ndarray) -> np.ndarray:
        return np.column_stack([unit[:, :lead], np.linalg.norm(unit[:, lead:], axis=1)]).astype(np.float32)

    height, width = _TILE
    rows, columns = outline(left), outline(right)
    for i in range(0, len(left), height):
        for j in range(i if same else 0, len(right), width):
            a, b = np.divmod(np.flatnonzero(rows[i : i + height] @ columns[j : j + width].T >= np.float32(cosine - 1e-4)), min(width, len(right) - j))
            if len(a) * 64 > height * width:
                a, b = np.nonzero(left[i : i + height] @ right[j : j + width].T >= cosine)
            else:
                sure = np.einsum("ij,ij->i", left[i + a], right[j + b]) >= cosine
                a, b = a[sure], b[sure]
            a, b = a + i, b + j
            if same:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield a, b


def _links_within(cosine: float):
    """For a meeting of two parts: how many vectors each vector links with, and links that join what is joined."""

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, part = (table[n].to_numpy() for n in ("id", "copies", "part"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        unit = _unit(pa.concat_arrays(table["vector"].chunks))
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, lowest = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in _near_pairs(unit[left], unit[right], cosine, low == high):
            a, b = left[a], right[b]
            for one, other in ((a, b), (b, a)):
                links += np.bincount(one, copies[other], len(ids)).astype(np.int64)
            while (apart := lowest[a] != lowest[b]).any():
                a, b = a[apart], b[apart]
                least = np.minimum(lowest[a], lowest[b])
                for end in (a, b):
                    np.minimum.at(lowest, lowest[end], least)
                while (lowest != lowest[lowest]).any():
                    lowest = lowest[lowest]
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "peer": ids[lowest[linked]]})

    return join


def linked_vectors(
    vectors: DataFrame, cosine: float, key: str = "vec_id", vector: str = "embedding", group: str = "label",
    cell_rows: int = 1 << 16, part_rows: int = 1 << 16,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same ``group`` and dimension are linked if their cosine is at least ``cosine``. The component
    is the smallest id that links lead to, and that vector is kept. Vectors that are null, zero, empty, or hold
    null or non-finite numbers, and those without a group, link with nothing. Equal vectors are compared once
    and counted as often as they occur. Other columns are ignored.

    About one vector in ``cell_rows`` is a pivot. Cells of more than ``part_rows`` are cut into parts, and
    every two parts are joined by a task of their own, so no task grows with a dense region.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(group).cast("string").alias("grp"),
        F.when(usable & F.col(group).isNotNull(), F.col(vector).cast("array<float>")).alias("vector"),
    )
    distinct = stored(
        rows.where("vector is not null and id is not null").groupBy("grp", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", "grp", F.size("vector").alias("size"), "vector", "copies"), "distinct-vectors",
    )
    rate = min(1 / cell_rows, MOST_PIVOTS / max(distinct.count(), 1))
    chosen = defaultdict(list)
    for row in distinct.where(unit_draw(F.lit("pivot"), F.col("id")) < rate).orderBy("id").collect():
        chosen[row.grp, row.size].append(row.vector)
    pivots = {k: _unit(pa.array(v, pa.list_(pa.float32()))) for k, v in chosen.items()}

    crowded = defaultdict(dict)
    for row in _cell_sizes(distinct, pivots).where(F.col("n") > part_rows).collect():
        crowded[row.grp, row.size][row.cell] = math.ceil(row.n / part_rows)
    met = _into_meetings(distinct, pivots, crowded, math.sqrt(max(0.0, 2 - 2 * cosine)))
    found = stored(met.groupBy("grp", "size", "low", "high").applyInArrow(_links_within(cosine), "id long, links long, peer long"), "vector-links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    known = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
        .select("grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.join(known, ["grp", "vector"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
