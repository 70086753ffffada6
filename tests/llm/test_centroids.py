"""Clusters against comparing every vector with every centroid in each round."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook.llm import centroids

FIELDS = "vec_id long, embedding array<float>, cluster string, id int"


def by_comparing_all(rows, k, rounds, seed, dimensions):
    """(vec_id, cluster, squared distance) of each vector and the centroids, in whole numbers throughout."""
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    places = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(places))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        places = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if groups[j] else c for j, c in enumerate(places)]
    return [(i, *nearest(v)[::-1]) for i, v in kept], places


@pytest.mark.parametrize("dimensions, spread, copies", [(3, 1.0, 0), (2, 0.01, 0), (64, 0.3, 150)])
def test_clusters_are_exact(spark, dimensions, spread, copies):
    rng = random.Random(dimensions)

    def vector():
        return [float(np.float32(rng.gauss(rng.choice([-1, 0, 1]), spread))) for _ in range(dimensions)]

    rows = [(i, vector()) for i in range(500)]
    rows += [(500 + i, rows[7][1]) for i in range(copies)]  # one very common vector
    rows += [(900, None), (901, []), (902, [None] * dimensions), (903, [math.nan] * dimensions), (904, [math.inf] * dimensions)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], FIELDS)
    got = centroids.cluster_report(frame, k=8, rounds=6, seed=3, dimensions=dimensions).collect()
    want, places = by_comparing_all(rows, 8, 6, 3, dimensions)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(want)
    inertia = Counter()
    for _, cluster, distance in want:
        inertia[cluster] += distance
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (1, [1.0, 2.0], "x", 1), (2, None, None, None)], FIELDS)
    got = centroids.cluster_report(few, dimensions=2).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in got] == [(1, 0, 0)] * 2
    assert centroids.cluster_report(few.where("vec_id = 2"), dimensions=2).collect() == []


def test_settled_vectors_are_not_compared_again():
    rng = np.random.default_rng(1)
    places = np.array([[0, 0], [1000, 0]])
    vectors = (places[rng.integers(0, 2, 400)] + rng.integers(-50, 50, (400, 2))).astype(np.int32)
    block = centroids.Block.new(np.arange(400), vectors, 2)
    assert block.assign(places, np.zeros(2)) == 400
    assert block.assign(places + 5, np.full(2, 15.0)) == 0
    assert 0 < centroids.Block.read(dict(zip(centroids._BLOCK.names, block.row())), 2).assign(places + 300, np.full(2, 940.0)) < 400
