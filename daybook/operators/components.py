"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id it is connected with, for every id in a pair.

    ``edges`` has columns ``a`` and ``b``; order, repeats and pairs of an id with itself don't matter.
    Each round ties every neighbour of a node to the smallest one, first from its larger neighbours and
    then from its smaller ones, until the pairs are stars around the smallest ids.  Rounds grow with
    the logarithm of the longest path.  A round only aggregates and joins, so a node with very many
    neighbours needs no task of its own; its result is staged in the shared folder.
    """
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    pairs = staged(pairs.distinct(), "pairs")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where(F.col("a") != F.col("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = smaller.where(F.col("a") != F.col("b")).unionByName(root.select("a", F.col("m").alias("b")))
        pairs = staged(stars.distinct(), "pairs")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
