"""A hash tree over the rows of a dataset: one root stands for all rows, and a short path proves that a row is in it.

The tree is persistent: changing a leaf makes a new version that has only the nodes from that leaf to the root of its
own and shares all others, so every changed row gets a version without the tree being built again. Nodes are cut into
aligned blocks that tasks build on their own; the tops of the blocks are the nodes of the next, much smaller table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import stored
from eventtally.operators.ordinal import id_cuts, id_range, with_ordinal

#: Nodes that share a parent.
WIDTH = 8
#: Levels that one task builds at a time: blocks of 4,096 nodes.
BLOCK_LEVELS = 4
#: Rows of a group that are numbered together.
RANGE_ROWS = 20_000

_NODE = "tree string, place long, size long, key long, digest string, changed string"
_PATH = "siblings array<struct<before: string, after: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row as lower-case hex. Each value counts as its length in UTF-8 bytes, a colon and itself, or as
    ``-`` if it is null, so no two rows look the same to the hash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, most: int) -> list[list[str]]:
    """A block's nodes level by level, up to ``most`` levels or the top of a tree that has ``size`` nodes like these."""
    levels = [digests]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + WIDTH])) for i in range(0, len(below), WIDTH)])
        size = -(-size // WIDTH)
    return levels


def _ordered(nodes: pa.Table, most: int) -> tuple[pa.Table, list[list[str]]]:
    nodes = nodes.sort_by("place")
    return nodes, _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), most)


def _block_top(most: int) -> Callable[[pa.Table], pa.Table]:
    def top(nodes: pa.Table) -> pa.Table:
        _, levels = _ordered(nodes, most)
        (digest,) = levels[-1]
        one = nodes.slice(0, 1)
        columns = [one["tree"], one["block"], [-(-one["size"][0].as_py() // WIDTH**most)], pa.nulls(1, pa.int64()), [digest], [digest]]
        return pa.table(columns, names=["tree", "place", "size", "key", "digest", "changed"])

    return top


def _versions(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each node of a block, its siblings up to the root and its version's own nodes. The block's top node, whose
    siblings above are known, comes as the second table."""

    def versions(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, levels = _ordered(nodes, most)
        upper = above["siblings"][0].as_py()
        paths, copies = [], []
        for place, digest in enumerate(nodes["changed"].to_pylist()):
            path, copied = [], [digest]
            for level in levels[:-1]:
                first = place - place % WIDTH
                path.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1 : first + WIDTH])})
                place //= WIDTH
            path += upper
            for step in path:
                copied.append(_hash(step["before"] + copied[-1] + step["after"]))
            paths.append(path)
            copies.append(copied)
        same = {name: pa.chunked_array([above[name].combine_chunks().take(pa.array([0] * len(nodes)))]) for name in ("subroot", "root")}
        siblings = pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        own = [nodes[name] for name in ("tree", "place", "key", "digest")]
        return pa.table(
            [*own, siblings, pa.array(copies, pa.list_(pa.string())), same["subroot"], same["root"]],
            names=["tree", "place", "key", "digest", "siblings", "version", "subroot", "root"],
        )

    return versions


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / WIDTH**most).cast("long"))


def _climb(nodes: DataFrame, size: int, most: int) -> list[DataFrame]:
    """``nodes`` and the tables of nodes above them; the last has one node for each tree. ``size``: nodes of the
    largest tree."""
    tables = [nodes]
    while size > 1 or len(tables) == 1:
        tops = _blocks(tables[-1], most).groupBy("tree", "block").applyInArrow(_block_top(most), _NODE)
        tables.append(stored(tops, "tree-nodes"))
        size = -(-size // WIDTH**most)
    return tables


def _descend(tables: list[DataFrame], top: DataFrame, most: int) -> DataFrame:
    """Give all nodes their siblings and versions, table by table from the top one, whose own are ``top``."""
    schema = f"tree string, place long, key long, digest string, {_PATH}, version array<string>, subroot string, root string"
    for nodes in reversed(tables[:-1]):
        below = _blocks(nodes, most).groupBy("tree", "block")
        top = below.cogroup(top.groupBy("tree", "place")).applyInArrow(_versions(most), schema)
    return top


def hash_tree(
    df: DataFrame, group: str, key: str, leaf: Column, changed: Column | None = None, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Build a tree over the ``leaf`` digests of each ``group`` in order of the whole number ``key``, and one over the
    groups' roots in order of the group (null first, then by UTF-8 bytes).

    One row for each row of ``df``: ``group``, ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``siblings`` (from the
    leaf to the root, what stands before and after it among the nodes that share its parent) and ``version``: the
    nodes that the tree gets of its own when the leaf becomes ``changed``, from that leaf to the new root. All other
    nodes are shared. Without ``changed`` the version repeats the tree's nodes.

    Rows without a key come first; rows with equal keys are ordered by their digests. An empty table gives no rows.
    Other columns are ignored.
    """
    rows = df.select(
        F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).cast("long").alias("key"),
        leaf.alias("digest"), (leaf if changed is None else changed).alias("changed"),
    )
    order = [F.col("key").asc_nulls_first(), F.col("digest"), F.col("changed")]
    buckets = [("_range", id_range("key", id_cuts(rows, "key", RANGE_ROWS)))]
    leaves = stored(with_ordinal(rows, order, buckets, ["tree"], "place"), "leaves").withColumn("place", F.col("place") - 1)
    sizes = stored(leaves.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    trees, largest = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    tables = _climb(leaves.join(sizes, "tree"), largest, block_levels)
    # One row a group is left, so its place among the groups can be counted in one task.
    place = F.row_number().over(Window.orderBy("tree")).cast("long") - 1
    subroots = stored(tables[-1].select("tree", "digest", place.alias("place")), "subroots")
    nodes = subroots.select(F.lit("").alias("tree"), "place", F.lit(trees).cast("long").alias("size"), F.lit(None).cast("long").alias("key"), "digest", F.col("digest").alias("changed"))
    forest = _climb(nodes, trees, block_levels)
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    root = forest[-1].select("tree", "place", nothing.alias("siblings"), "digest", F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(forest, root, block_levels).select("place", "siblings", "root").join(subroots, "place")
    tops = tops.select("tree", F.lit(0).cast("long").alias("place"), "siblings", F.col("digest").alias("subroot"), "root")
    return _descend(tables, tops, block_levels).select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("group"), "key", F.col("digest").alias("leaf"),
        "subroot", "root", "siblings", "version",
    )


def siblings_digest(siblings: Column) -> Column:
    """One digest for all ``siblings`` of a leaf, from its own level to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)
