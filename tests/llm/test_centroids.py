"""Clusters against plain Python integers, with ties, odd vectors and tables without rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from eventtally.llm import centroids, queries


def square(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_clusters(rows, count=8, rounds=10):
    kept = {}
    for key, vector in rows:
        if vector is not None and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            kept[key] = [math.floor(1024 * float(x)) for x in vector]
    order = sorted(kept, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    centres = [kept[k] for k in order[:count]]
    nearest = lambda v: min(range(len(centres)), key=lambda c: (square(v, centres[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for v in kept.values():
            members[nearest(v)].append(v)
        centres = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centres)]
    found = {k: nearest(v) for k, v in kept.items()}
    distance = {k: square(kept[k], centres[c]) for k, c in found.items()}
    inertia = [sum(distance[k] for k in found if found[k] == c) for c in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {(k, c, distance[k], inertia[c], sum(inertia), digest[c]) for k, c in found.items()}


def run(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cluster string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return [tuple(r)[:6] for r in queries.clustered_embeddings(spark, str(folder)).collect()]


def test_clusters_equal_plain_ones(spark, tmp_path):
    rng = random.Random(5)
    near = [[rng.choice([-1.0, 0.0, 0.5]) for _ in range(64)] for _ in range(5)]
    vectors = [[x + rng.choice([0.0, 0.25, -0.001]) for x in rng.choice(near)] for _ in range(200)]
    vectors = [np.array(v, np.float32).tolist() for v in vectors + vectors[:30]]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63, [0.0] * 64]
    rows = [(i * 10, v, i % 3, "clash") for i, v in enumerate(vectors + odd)]
    got = run(spark, tmp_path, rows)
    assert len(got) == len(set(got)) == 231
    assert set(got) == plain_clusters([r[:2] for r in rows])


def test_few_equal_and_no_vectors(spark, tmp_path):
    same = [(i, [0.5] * 64, None, None) for i in range(5)]
    got = run(spark, tmp_path / "same", same)
    assert set(got) == plain_clusters([r[:2] for r in same]) and {r[1] for r in got} == {0}
    assert run(spark, tmp_path / "none", [(1, [1.0], 1, None)]) == []
    assert run(spark, tmp_path / "empty", []) == []
    assert len(run(spark, tmp_path / "unnamed", [(None, [0.5] * 64, None, None), (None, [1.5] * 64, None, None)])) == 2


def test_ties_go_to_the_smaller_number():
    tournament = centroids.Tournament(np.array([[0, 4], [4, 0], [0, 0], [4, 4]]))
    assert tournament.nearest(np.array([[2, 2], [3, 1], [1, 1], [4, 2], [2, 0]])).tolist() == [0, 1, 2, 1, 1]


def test_largest_components_are_exact():
    edge = centroids.LARGEST
    centres = np.full((3, 64), edge)
    centres[1] = -edge
    centres[2, 0] = edge - 1
    tournament = centroids.Tournament(centres)
    vectors = np.stack([centres[1], centres[2], np.full(64, -edge + 1)])
    nearest = tournament.nearest(vectors)
    assert nearest.tolist() == [1, 2, 1]
    assert tournament.distance(vectors, np.array([0, 2, 1])).tolist() == [64 * (2 * edge) ** 2, 0, 64]
