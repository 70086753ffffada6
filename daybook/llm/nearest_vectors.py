"""Nearest vectors by inner product, found through multi-index hashing of binary codes.

Vectors become codes of ``BITS`` bits, the signs of learned rotations.  A code is cut into bytes and each
byte has an index of its own.  Two codes that differ in at most r bits differ in at most r / bytes bits in
some byte, so probing every index that closely retrieves every code within the radius r.  Those codes'
vectors are then compared in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import staged

BITS = 256
BYTES = BITS // 8
#: Vectors on which the rotations are fitted, taken by a hash of their ids.
FITTED_ON = 5_000
#: Vectors in an index, and queries that search it together.
SHARD, QUERIES = 8_192, 8_192
#: Candidates first compared to learn how near the wanted neighbours are.
FIRST_LOOK = 100
#: How many standard deviations beyond the expected distance of the last neighbour the radius reaches.
REACH = 1.0

_BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)
_APART = _BIT_COUNT[np.arange(256)[:, None] ^ np.arange(256)]


def learn_rotations(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Columns whose signs code a vector: rotations turned until the data lie near the corners of a cube.

    One rotation gives as many bits as there are dimensions, so several are fitted from different starts.
    """
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    rotations = []
    for _ in range(-(-BITS // size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(15 if len(vectors) > size else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    return np.concatenate(rotations, axis=1)[:, :BITS]


def codes_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


class Index:
    """One index per byte of the codes over a shard of vectors.

    Inner products become angles by one more coordinate that gives all vectors of the shard the same
    length.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotations: np.ndarray):
        self.ids, self.vectors, self.rotations = ids, vectors, rotations
        lengths = (vectors**2).sum(axis=1)
        self.length = float(np.sqrt(lengths.max()))
        rest = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        codes = codes_of(np.column_stack([vectors, rest]), rotations)
        self.words = codes.view(np.uint64)
        # a set of bits for every value of every byte: which vectors have it there
        room = -(-len(ids) // 64) * 8
        self.buckets = np.zeros((BYTES, 256, room), dtype=np.uint8)
        for bucket, column in zip(self.buckets, codes.T):
            has = np.packbits(column == np.arange(256, dtype=np.uint8)[:, None], axis=1)
            bucket[:, : has.shape[1]] = has
        self.near: dict[int, np.ndarray] = {}

    def probe(self, codes: np.ndarray, apart: int) -> np.ndarray:
        """For each query code, the set of vectors with a byte within ``apart`` bits of its own."""
        if apart not in self.near:
            buckets = self.buckets.view(np.uint64)
            near = [np.flatnonzero(row <= apart) for row in _APART]
            self.near = {apart: np.stack([np.bitwise_or.reduce(buckets[:, n], axis=1) for n in near], axis=1)}
        return np.stack([np.bitwise_or.reduce(self.near[apart][np.arange(BYTES), c], axis=0) for c in codes])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The positions and scores of each query's ``k`` nearest vectors, the query's own left out.

        A first look at the nearest codes tells how near the last neighbour is.  The radius is where
        codes of vectors as near as that are expected, with some reach; indexes are probed more widely
        until they cover it.
        """
        codes = codes_of(np.column_stack([queries, np.zeros(len(queries))]), self.rotations)
        out: list = [None] * len(queries)
        waiting, apart = np.arange(len(queries)), 3
        while len(waiting):
            later = []
            for found, q in zip(self.probe(codes[waiting], apart), waiting):
                at = np.flatnonzero(np.unpackbits(found.view(np.uint8), count=len(self.ids)))
                at = at[self.ids[at] != query_ids[q]]
                away = np.bitwise_count(self.words[at] ^ codes[q].view(np.uint64)) @ np.ones(BYTES // 8, dtype=np.uint16)
                scores, chosen = self._best(at, away, queries[q], k)
                covered = BYTES * (apart + 1) - 1
                if covered < BITS and (chosen is None or scores[1] > covered):
                    later.append(q)
                else:
                    out[q] = (chosen, scores[0])
            waiting, apart = np.array(later, dtype=int), apart + 1
        return out

    def _best(self, at: np.ndarray, away: np.ndarray, query: np.ndarray, k: int):
        """Scores and radius, and the positions chosen; no positions if there are too few candidates."""
        if len(at) < min(k, len(self.ids) - 1):
            return (None, BITS), None
        nearest = np.partition(away, FIRST_LOOK)[FIRST_LOOK] if len(at) > FIRST_LOOK else BITS
        first = at[away <= nearest]
        scores = np.einsum("ij,j->i", self.vectors[first], query)
        last = np.sort(scores)[::-1][:k][-1] if len(scores) else 0.0
        share = np.arccos(np.clip(last / (self.length * np.linalg.norm(query)), -1, 1)) / np.pi
        radius = BITS * share + REACH * np.sqrt(BITS * share * (1 - share))
        inside = at[away <= max(radius, nearest)]
        scores = np.einsum("ij,j->i", self.vectors[inside], query)
        order = np.lexsort((self.ids[inside], -scores))[:k]
        return (scores[order], radius), inside[order]


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the vectors that take part: finite, not null in any place, and not zero."""
    values = F.col(vector).cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("v")).where(
        fine & F.exists("v", lambda x: x != 0)
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten()).reshape(len(values), -1)


def nearest_vectors(vectors: DataFrame, every: int, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    Queries are the vectors whose id is divisible by ``every``; all others, and other queries, are
    candidates.  Nearness is the inner product; ties go to the smaller id.  All vectors must have the
    same number of dimensions.  Vectors are dealt into shards and queries into blocks, and each pair of
    them is one group, so no task holds all of either.
    """
    rows = staged(usable(vectors, id_column, vector), "vectors")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FITTED_ON).toPandas()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.stack(sample["v"].to_numpy())
    fitted = fitted / np.linalg.norm(fitted, axis=1, keepdims=True)
    rotations = learn_rotations(np.column_stack([fitted, np.zeros(len(fitted))]))
    asks = F.col("id") % every == 0
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if(asks)).first()
    shards, blocks = -(-total // SHARD), max(1, -(-asked // QUERIES))

    def dealt(count: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    indexed = rows.select("id", "v", dealt(shards).alias("shard"), each(blocks).alias("block"))
    queries = rows.where(asks).select("id", "v", dealt(blocks).alias("block"), each(shards).alias("shard"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        columns: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(candidates) and len(wanted):
            index = Index(candidates.column("id").to_numpy(), _matrix(candidates.column("v")), rotations)
            ids, asked_for = wanted.column("id").to_numpy(), _matrix(wanted.column("v"))
            parts = [columns]
            for a in range(0, len(ids), 1024):
                for query, (chosen, scores) in zip(ids[a:], index.search(ids[a : a + 1024], asked_for[a : a + 1024], k)):
                    parts.append([np.full(len(chosen), query), index.ids[chosen], scores])
            columns = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    found = (
        indexed.groupBy("shard", "block")
        .cogroup(queries.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
