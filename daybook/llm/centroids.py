"""Exact centroid clustering of vectors that looks again only at those whose nearest centroid may have changed.

A vector keeps its nearest centroid as long as the gap between its distances to the second nearest and to the
nearest one exceeds what the centroids have moved since.  Each cluster keeps a heap of its vectors by gap.
Movements add up in one number per cluster, by which gaps are offset when they are stored, so nothing in a heap
is ever updated: a round pops the vectors whose gap has expired and compares only these with all centroids.

Vectors lie in blocks with heaps of their own.  Blocks never leave their partition; a round sends the sums of
its clusters' vectors to the Spark driver, whose number depends on clusters and dimensions alone.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import staged

#: Vectors become whole numbers of this many parts of one.
PARTS = 1024
#: Vectors with a component of this size or more take no part: their squared distances could exceed a long.
LARGEST = 2.0**17
#: By how much, relative to the distances, gaps are taken as smaller and movements as larger than computed.
ROUNDING = 1e-9

_BLOCK = pa.schema([(c, pa.binary()) for c in ("ids", "vectors", "clusters", "gaps", "members", "sizes")] + [("sums", pa.list_(pa.int64()))])
_BLOCK_FIELDS = "ids binary, vectors binary, clusters binary, gaps binary, members binary, sizes binary, sums array<long>"


class Block:
    """Vectors of one block, their clusters, a heap of (gap, vector) per cluster, and each cluster's sum and count."""

    def __init__(self, ids, vectors, clusters, heaps, sums):
        self.ids, self.vectors, self.clusters, self.heaps, self.sums = ids, vectors, clusters, heaps, sums

    @classmethod
    def new(cls, ids: np.ndarray, vectors: np.ndarray, k: int) -> Block:
        clusters = np.full(len(ids), -1, dtype=np.int32)
        return cls(ids, vectors, clusters, [[] for _ in range(k)], np.zeros((k, vectors.shape[1] + 1), dtype=np.int64))

    @classmethod
    def read(cls, row: dict, k: int) -> Block:
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1)
        ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))[:-1]
        gaps, members = (np.split(np.frombuffer(row[c], t), ends) for c, t in (("gaps", np.float64), ("members", np.int64)))
        heaps = [[*zip(g.tolist(), m.tolist())] for g, m in zip(gaps, members)]
        return cls(ids, vectors, np.frombuffer(row["clusters"], np.int32).copy(), heaps, np.array(row["sums"]).reshape(k, -1))

    def row(self) -> tuple:
        pairs = [p for heap in self.heaps for p in heap]
        gaps, members = np.array([g for g, _ in pairs], np.float64), np.array([m for _, m in pairs], np.int64)
        sizes = np.array([len(h) for h in self.heaps], np.int64)
        binary = (self.ids, self.vectors.astype(np.int32), self.clusters, gaps, members, sizes)
        return *(x.tobytes() for x in binary), self.sums.ravel()

    def expired(self, moved: np.ndarray) -> np.ndarray:
        """Takes from the heaps the vectors whose gap is used up by what their cluster's centroids have moved."""
        out = np.flatnonzero(self.clusters < 0).tolist()
        for heap, limit in zip(self.heaps, moved):
            while heap and heap[0][0] <= limit:
                out.append(heapq.heappop(heap)[1])
        return np.array(out, dtype=np.int64)

    def assign(self, centroids: np.ndarray, moved: np.ndarray) -> int:
        """Puts every vector into the cluster of its nearest centroid; returns how many had to be compared."""
        at = self.expired(moved)
        apart = distances(self.vectors[at], centroids)
        nearest = apart.argmin(axis=1)  # the first of equals has the smaller number
        inner = np.sqrt(apart[np.arange(len(at)), nearest])
        apart[np.arange(len(at)), nearest] = np.iinfo(np.int64).max
        outer = np.sqrt(apart.min(axis=1)) if len(centroids) > 1 else np.full(len(at), np.inf)
        gaps = outer * (1 - ROUNDING) - inner * (1 + ROUNDING) + moved[nearest]
        for gap, member, cluster in zip(gaps.tolist(), at.tolist(), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], (gap, member))
        counted = np.column_stack([self.vectors[at].astype(np.int64), np.ones(len(at), np.int64)])
        changed = self.clusters[at] != nearest
        for cluster in range(len(centroids)):
            self.sums[cluster] += counted[changed & (nearest == cluster)].sum(axis=0)
            self.sums[cluster] -= counted[changed & (self.clusters[at] == cluster)].sum(axis=0)
        self.clusters[at] = nearest
        return len(at)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector from every centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids.astype(np.int64)], axis=1)


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOCK)], schema=_BLOCK)


def usable(vectors: DataFrame, id_column: str, vector: str, dimensions: int) -> DataFrame:
    """``id`` and ``v`` of the vectors that take part: of the given length, with finite numbers below ``LARGEST`` only."""
    values = F.col(vector).cast("array<double>")
    # NaN is larger than any number
    fine = F.forall(values, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("v")).where((F.size("v") == dimensions) & fine & F.col("id").isNotNull())


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 together with the seed."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    chosen = rows.orderBy(order, "v").limit(k).select("v").collect()
    return np.floor(np.array([r.v for r in chosen]) * PARTS).astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, id_column: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and ``distance`` (squared) of every vector, and the centroids.

    Components become whole numbers, 1024 parts of one each, rounded down; everything after is exact.  A round
    assigns each vector to its nearest centroid, ties to the smaller number, then moves each centroid to the
    rounded-down mean of its vectors; one without vectors stays.  After the last round vectors are assigned again.

    Null vectors, those of another length, and those with a null, non-finite or huge component take no part, nor
    do rows without an id.  Repeated rows count each time.  With fewer than ``k`` vectors there are fewer clusters.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector, dimensions)
    centroids = first_centroids(rows, k, seed)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], "id long, cluster int, distance long"), centroids
    moved = np.zeros(k)

    def assign_first(batches: Iterator[pa.RecordBatch], centroids=centroids, moved=moved) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, values = (batch.column(i) for i in range(2))
            block = Block.new(ids.to_numpy(), np.floor(values.flatten().to_numpy().reshape(len(ids), -1) * PARTS).astype(np.int32), k)
            block.assign(centroids, moved)
            yield _blocks([block.row()])

    # each state lives in the executors' memory or on their disks until the next one is there; what an
    # executor loses is worked out again from the vectors, as centroids of earlier rounds are part of the tasks
    state = rows.mapInArrow(assign_first, _BLOCK_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        sums = np.zeros((k, dimensions + 1), dtype=object)
        for at, total in state.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n")).collect():
            sums[divmod(at, dimensions + 1)] = total
        means = np.array([s[:-1] // s[-1] if s[-1] else c for s, c in zip(sums, centroids)]).astype(np.int64)
        steps = np.sqrt(((means - centroids) ** 2).sum(axis=1)) * (1 + ROUNDING)
        others = np.array([max([*steps[:i], *steps[i + 1 :]], default=0.0) for i in range(k)])
        centroids, moved = means, moved + steps + others

        def assign_again(batches: Iterator[pa.RecordBatch], centroids=centroids, moved=moved) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block.read(row, k)
                    block.assign(centroids, moved)
                    yield _blocks([block.row()])

        before, state = state, state.mapInArrow(assign_again, _BLOCK_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
        state.count()
        before.unpersist()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row, k)
                away = ((block.vectors - centroids[block.clusters]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(block.clusters), pa.array(away)], ["id", "cluster", "distance"])

    clustered = staged(state.mapInArrow(members, "id long, cluster int, distance long"), "clusters")
    state.unpersist()
    return clustered, centroids


def cluster_report(vectors: DataFrame, **settings) -> DataFrame:
    """Every vector's cluster and distance, how compact the clusters are, and a digest of each one's centroid.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the cluster and over all vectors.  See
    ``cluster_vectors`` for the settings and for which vectors take part.
    """
    clustered, centroids = cluster_vectors(vectors, **settings)
    spark = vectors.sparkSession
    totals = dict(clustered.groupBy("cluster").agg(F.sum("distance")).collect())
    named = [
        (i, totals.get(i, 0), sum(totals.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
    ]
    clusters = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
