"""Cluster vectors around centroids in whole numbers, so that every run and every cluster gives the same result.

Which of two centroids is nearer depends only on which side of the plane halfway between them a vector lies: one
product with the plane's normal, compared with a threshold. So a vector's nearest centroid is found by a tournament in
which every centroid meets the winner so far, and a distance is computed only to the last winner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import stored

#: Largest component, either way, for which all sums and squared distances of 64 components fit into 64 bits.
LARGEST = 1 << 27


def whole_vectors(df: DataFrame, key: str, vector: str, components: int, scale: int) -> DataFrame:
    """``key`` and ``vector`` with each component ``x`` as the whole number floor(``scale`` * x).

    Only vectors of exactly ``components`` components stay, none of them null, infinite, not a number or, once scaled,
    beyond ``LARGEST``. Rows with equal or null keys are rows like any other."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall("scaled", lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False)))
    sized = df.where(F.size(vector) == components).select(F.col(key).cast("long").alias("key"), scaled.alias("scaled"))
    return sized.where(fits).select("key", F.transform("scaled", lambda x: F.floor(x).cast("long")).alias("vector"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


class Tournament:
    """Finds the nearest of ``centroids`` by their bisecting planes."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        # [a, b]: positive on the side of b of the plane halfway between a and b.
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid, the smallest of equally near ones."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner

    def distance(self, vectors: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its centroid."""
        apart = vectors - self.centroids[nearest]
        return (apart * apart).sum(axis=1)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the floored mean of their vectors; those without a vector stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            matrix = _matrix(batch)
            nearest = tournament.nearest(matrix)
            np.add.at(totals, nearest, matrix)
            members += np.bincount(nearest, minlength=len(centroids))
        cluster, place = (c.ravel() for c in np.indices(centroids.shape))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (cluster, place, totals.ravel(), members[cluster]))], names=["cluster", "place", "total", "members"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, place long, total long, members long")
    # Sums over all tasks may pass 64 bits.
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(total, F.sum("members").alias("members")).where("members > 0").collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["members"]
    return moved


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move the centroids ``start`` to the means of their vectors ``rounds`` times, and assign every vector once more.

    ``vectors`` has ``key`` and whole-number ``vector`` (see :func:`whole_vectors`) and is read once a round, so it should
    be stored. Returns ``key, cluster, distance`` (squared), and the final centroids. Only the centroids and their sums
    pass through the Spark driver.
    """
    centroids = start
    for _ in range(rounds):
        centroids = _means(vectors, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            matrix = _matrix(batch)
            nearest = tournament.nearest(matrix)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(nearest), pa.array(tournament.distance(matrix, nearest))], names=["key", "cluster", "distance"]
            )

    return stored(vectors.select("key", "vector").mapInArrow(assigned, "key long, cluster long, distance long"), "clusters"), centroids


def drawn_centroids(vectors: DataFrame, count: int, seed: str) -> np.ndarray:
    """``count`` vectors to start from, or all if there are fewer: those with the smallest SHA-256 of ``seed:key``.
    Rows with equal keys are ordered by their vectors."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = [row["vector"] for row in vectors.orderBy(draw, "vector").limit(count).collect()]
    return np.array(drawn, np.int64).reshape(len(drawn), -1 if drawn else 0)
