"""Groups of near-duplicate documents, by a grouped prefix join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of ``SIMILARITY`` or more.
All sets are put in one order, that of a hash.  The first elements of two linked sets must then
have some in common, so candidates come from these prefixes alone:

1. Documents with equal sets count as one, and sets with the same size and prefix form one group.
2. Groups that share a prefix element are candidates.  An element that many share, as those of a passage
   found in many texts, is left out wherever the rest of the prefix is bound to share another.
3. Candidate groups are expanded to their sets, which are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.session import staged

WORDS = 5
#: In hundredths, so that the comparison is exact.
SIMILARITY = 80
#: A prefix element that more documents share is a frequent one.
FREQUENT = 8
#: Shingles that one comparing task holds; larger sets of candidates are compared block by block.
BLOCK = 2_000_000
#: Ids of candidates that are sent to every task at most, 16 MB.
SENT_IDS = 2_000_000

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64
)


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles.

    Words are divided by ASCII white space, with A-Z in lower case.  A text of fewer words than a
    shingle has one element, all of its words; one without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if 0 < len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype=np.uint64)
    count = max(0, len(words) - WORDS + 1)
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(WORDS if count else 0):
        mixed = (mixed ^ hashes[i : i + count]) * _FACTORS[i]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def can_miss(size):
    """How many elements of a set may be absent from one that it links with."""
    return size - (SIMILARITY * size + 99) // 100


def sure_to_share(size):
    """How many prefix elements a set has beyond those that may be absent: a tenth of its size."""
    return (size + 9) // 10


def repeats_beyond(values: np.ndarray, most: int) -> np.ndarray:
    """Marks those places whose value has stood at ``most`` or more places before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(values) else order
    before = np.arange(len(values)) - np.repeat(begins, np.diff(np.append(begins, len(values))))
    marks = np.zeros(len(values), dtype=bool)
    marks[order] = before >= most
    return marks


def lists_of(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
    """One list of values for each of ``count`` owners."""
    offsets = np.concatenate([[0], np.bincount(owner, minlength=count).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``whole`` (digest of the set), ``grp`` (of size and prefix), ``prefix`` and ``often``.

    Both lists are left empty where the same task has already given those of the same group.  Elements
    that a task has put into the ``prefix`` of more than ``FREQUENT`` groups are sure to be frequent, and go
    to ``often`` from then on.  So an element that most texts share is counted from a few rows per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        known = np.empty(0, np.uint64)
        for batch in batches:
            sizes, wholes, groups, prefixes = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set((text.as_py() or "").encode())
                n = len(shingles)
                prefix = shingles[: min(n, can_miss(n) + sure_to_share(n))]
                group = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n) >> 1
                sizes.append(n)
                wholes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                groups.append(group)
                prefixes.append(prefix[:0] if group in seen else prefix)
                seen.add(group)
            values = np.concatenate([np.empty(0, np.uint64), *prefixes])
            owner = np.repeat(np.arange(len(sizes)), [*map(len, prefixes)])
            beyond = repeats_beyond(values, FREQUENT + 1)
            often = beyond | np.isin(values, known)
            known = np.union1d(known, values[beyond])
            if len(seen) > 500_000 or len(known) > 1_000_000:
                # together, as the rows that make an element frequent must be of different groups
                seen.clear()
                known = known[:0]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(wholes, pa.binary()),
                    pa.array(groups, pa.int64()),
                    *(lists_of(values[marks], owner[marks], len(sizes)) for marks in (~often, often)),
                ],
                names=["doc_id", "n_shingles", "whole", "grp", "prefix", "often"],
            )

    columns = "doc_id long, n_shingles long, whole binary, grp long, prefix array<long>, often array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)


def candidate_groups(sketched: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of groups such that groups of any two linked sets are connected by pairs.

    Linked sets x and y share at least s prefix elements, where s is ``sure_to_share`` of the smaller.
    If x has fewer than s frequent elements in its prefix, one of those shared is not frequent, and both
    sets keep all such elements.  Otherwise x keeps its frequent elements as well.

    - Elements that are not frequent give all pairs of their few groups; a pair needs at least s shared
      elements, less the frequent ones that either side may have in common.
    - Frequent elements, among the sets that keep them, only tie each group to the smallest one.
    """
    counted, sure = (sketched.select("grp", F.col("n_shingles").alias("n"), F.explode(c).alias("e")) for c in ("prefix", "often"))
    same = Window.partitionBy("e")
    counted = counted.select(
        "*", (F.count(F.lit(1)).over(same) > FREQUENT).alias("frequent"), (F.min("grp").over(same) < F.max("grp").over(same)).alias("shared")
    )
    hits = staged(counted.where("shared").drop("shared").unionByName(sure.withColumn("frequent", F.lit(True))), "shared-elements")
    frequent = hits.where("frequent").groupBy("grp").agg(F.count(F.lit(1)).alias("f"))

    # the smallest set that this one can link with is sure to share the fewest
    least = sure_to_share_column(F.ceil(F.col("n") * SIMILARITY / 100))
    keeps = hits.where("frequent").join(frequent, "grp").where(F.col("f") >= least).select("grp", "e")
    centre = keeps.groupBy("e").agg(F.min("grp").alias("b"))
    ties = keeps.join(centre, "e").select(F.col("grp").alias("a"), "b").distinct()

    rare = hits.where(~F.col("frequent")).select("e", "grp", "n")
    other = rare.select("e", F.col("grp").alias("b"), F.col("n").alias("m"))
    fits = (100 * F.least("n", "m") >= SIMILARITY * F.greatest("n", "m")) & (F.col("grp") < F.col("b"))
    met = rare.join(other, "e").where(fits).groupBy(F.col("grp").alias("a"), "b").agg(
        F.count(F.lit(1)).alias("met"), F.min(F.least("n", "m")).alias("n")
    )
    of_a, of_b = (frequent.select(F.col("grp").alias(side), F.col("f").alias(f"f_{side}")) for side in "ab")
    common = F.least(F.coalesce("f_a", F.lit(0)), F.coalesce("f_b", F.lit(0)))
    pairs = met.join(of_a, "a", "left").join(of_b, "b", "left").where(F.col("met") + common >= sure_to_share_column(F.col("n")))
    return ties.unionByName(pairs.select("a", "b"))


def sure_to_share_column(size: Column) -> Column:
    return F.floor((size + 9) / 10)


def linked_in_block(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect all that are linked, comparing every set with all others.

    ``side`` is the block of each set; with two blocks, only pairs across them are compared.
    """
    sizes = np.array([*map(len, sets)])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    value, owner = every[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    ends = np.append(begins[1:], len(value))
    element = value[begins]
    root = np.arange(len(sets))
    links = []
    across = len(set(side.tolist())) > 1
    for i, own in enumerate(sets):
        at = np.searchsorted(element, own)
        at = at[ends[at] - begins[at] > 1]
        if not len(at):
            continue
        # who else holds each element of this set
        counts = ends[at] - begins[at]
        where = np.repeat(begins[at] - (counts.cumsum() - counts), counts) + np.arange(counts.sum())
        common = np.bincount(owner[where], minlength=len(sets))
        union = sizes + sizes[i] - common
        match = 100 * common >= SIMILARITY * union
        match[i:] = False
        if across:
            match &= side != side[i]
        for r in np.unique(root[match]).tolist():
            if r != root[i]:
                j = int(np.flatnonzero(match & (root == r))[0])
                links.append((int(ids[i]), int(ids[j])))
                root[root == r] = root[i]
    return links


def _verify(table: pa.Table) -> pa.Table:
    ids = table.column("set_id").to_numpy()
    sets = [shingle_set(t.as_py().encode()) for t in table.column("text")]
    links = linked_in_block(ids, sets, table.column("own").to_numpy())
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Null texts and texts without words have no shingles and link with nothing.  Rows that repeat a
    ``doc_id`` are one document with all their texts; a null ``doc_id`` takes the component of its text's
    copies, if any.
    """
    sketched = staged(sketches(docs), "sketches")
    sets = staged(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy("whole").agg(
            F.min("doc_id").alias("set_id"), F.min("n_shingles").alias("n"), F.min("grp").alias("grp")
        ),
        "sets",
    )
    groups = connected_components(candidate_groups(sketched))
    several = sets.groupBy("grp").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("grp")
    candidates = sets.join(groups.withColumnRenamed("node", "grp"), "grp", "left").join(
        several.withColumn("several", F.lit(True)), "grp", "left"
    ).where("component is not null or several").select("set_id", "n", F.coalesce("component", "grp").alias("part"))
    sizes = candidates.groupBy("part").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("k"))
    placed = candidates.join(sizes.where("k > 1"), "part").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = staged(placed.select("set_id", "part", "own", other), "candidate-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("set_id"), "text").where("text is not null")
    wanted = placed.select("set_id").distinct()
    if wanted.count() <= SENT_IDS:
        # other texts need not be shuffled; with more candidates, the join below sorts this out alone
        texts = texts.join(F.broadcast(wanted), "set_id", "left_semi")
    compared = (
        placed.join(texts, "set_id")
        .select("set_id", "text", "part", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .groupBy("part", "i", "j")
        .applyInArrow(_verify, "a long, b long")
    )
    found = connected_components(compared)
    named = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "whole", F.coalesce("component", "set_id").alias("component_id")
    )
    return sketched.select("doc_id", "n_shingles", "whole").join(named, "whole", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their component, with all their columns."""
    found = near_duplicates(docs)
    dropped = staged(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
