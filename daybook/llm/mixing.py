"""Interleaving sources to target weights, with Pfair scheduling.

A source with weight w should have had w * t of the first t blocks.  Its block k therefore becomes
available at slot floor(k / w) and is due by slot ceil((k + 1) / w).  Filling each slot with the available
block that is due first keeps every source within one block of its target at every slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import free_name
from daybook.session import staged

#: Slots after which the schedule repeats; weights are rounded to this share.
CYCLE = 1000
#: Documents in a block.
BLOCK = 16
#: Parts in which the documents of a source are numbered, so that no task gets a whole source.
PARTS = 512
#: Documents in a range of the mixed order at least, so that few documents do not make many small files.
LEAST_IN_RANGE = 1000


def share_slots(sources: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """Slots of each source in a cycle, by largest remainder: at least one each, ``cycle`` in all.

    ``sources`` has one row per source with its ``weight``; more sources than slots lengthen the
    cycle to 10 slots a source.
    """
    everything = Window.partitionBy()
    count = F.count(F.lit(1)).over(everything)
    length = F.when(count * 10 > cycle, count * 10).otherwise(F.lit(cycle).cast("long"))
    # one slot each comes first, the rest follows the weights
    sized = sources.withColumn("_length", length).withColumn(
        "_exact", F.col("weight") / F.sum("weight").over(everything) * F.col("_length")
    )
    over = F.greatest(F.col("_exact") - 1, F.lit(0.0))
    spread = sized.withColumn("_over", over).withColumn(
        "_extra", F.col("_over") / F.greatest(F.sum("_over").over(everything), F.lit(1e-300)) * (F.col("_length") - count)
    )
    whole = spread.withColumn("_floor", F.floor("_extra"))
    missing = F.col("_length") - count - F.sum("_floor").over(everything)
    by_rest = Window.partitionBy().orderBy((F.col("_extra") - F.col("_floor")).desc(), "source")
    return whole.withColumn("_missing", missing).select(
        *sources.columns,
        (1 + F.col("_floor") + F.when(F.row_number().over(by_rest) <= F.col("_missing"), 1).otherwise(0)).cast("int").alias("slots"),
        F.col("_length").cast("int").alias("cycle"),
    )


def schedule(shares: DataFrame) -> DataFrame:
    """One cycle of the schedule: ``source``, ``turn`` (its how many-eth block of the cycle), ``at`` (slot).

    One row holds the whole cycle, as its length is bounded by the number of sources.  An aggregate
    over the slots keeps how many blocks each source has had, and takes the available block that is
    due first; ties go to the source listed first.
    """
    one = shares.groupBy("cycle").agg(F.array_sort(F.collect_list(F.struct("source", "slots"))).alias("s"))
    length = F.col("cycle")

    def pick(state: Column, slot: Column) -> Column:
        def due(source: Column, i: Column) -> Column:
            had, slots = F.get(state["had"], i), source["slots"]
            available = had * length < (slot + 1) * slots  # its release time has come
            deadline = F.ceil((had + 1) * length / slots).cast("long")
            return F.struct((~available).alias("late"), deadline.alias("due"), i.alias("i"))

        chosen = F.array_min(F.transform(F.col("s"), due))["i"]
        return F.struct(
            F.transform(state["had"], lambda had, i: had + F.when(i == chosen, 1).otherwise(0)).alias("had"),
            F.concat(state["order"], F.array(F.struct(chosen.alias("i"), F.get(state["had"], chosen).alias("turn"), slot.alias("at")))).alias("order"),
        )

    none = F.struct(
        F.transform(F.col("s"), lambda _: F.lit(0)).alias("had"),
        F.array().cast("array<struct<i:int,turn:int,at:int>>").alias("order"),
    )
    order = F.aggregate(F.sequence(F.lit(0), length - 1), none, pick, lambda state: state["order"])
    return one.select("s", "cycle", F.explode(order).alias("o")).select(
        F.get(F.col("s"), F.col("o.i"))["source"].alias("source"), F.get(F.col("s"), F.col("o.i"))["slots"].alias("slots"),
        F.col("o.turn").alias("turn"), F.col("o.at").alias("at"), "cycle",
    )


def mixed_positions(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``block`` (its source's block), ``slot`` of the schedule, ``position`` in the slot.

    Sorting by (``slot``, ``position``) gives the mixed order.  Documents of a source are taken in the
    order of a hash of their id.  Without ``weights``, a source weighs as the square root of its
    number of documents, which raises small sources; a source without a given weight has weight 1.
    Every document is placed once: when a source runs out, its slots stay empty and the others go on.
    A missing source is a source of its own.
    """
    rows = docs.select("doc_id", "source").withColumn("_hash", F.xxhash64("doc_id"))
    rows = staged(rows.withColumn("_part", _part_of(F.col("_hash"))), "mix-rows")
    parts = staged(rows.groupBy("source", "_part").agg(F.count(F.lit(1)).alias("n")), "mix-parts")
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")
    )
    sources = parts.groupBy("source").agg(F.sum("n").alias("n"))
    weight = F.sqrt("n")
    if weights is not None:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(1.0))
    plan = staged(schedule(share_slots(sources.select("source", weight.cast("double").alias("weight")))), "mix-schedule")
    slots = plan.select(F.col("source").alias("_s"), "slots", "cycle").distinct()
    per_part = offsets.join(slots.withColumnRenamed("_s", "_t"), F.col("_s").eqNullSafe(F.col("_t"))).drop("_t")
    per_part = staged(per_part, "mix-offsets")
    within = Window.partitionBy("source", "_part").orderBy("_hash", "doc_id")
    numbered = rows.withColumn("_number", F.row_number().over(within) - 1)
    number = F.col("_before") + F.col("_number")
    blocks = (
        numbered.join(per_part, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
        .withColumn("block", F.floor(number / BLOCK).cast("long"))
        .withColumn("position", F.pmod(number, F.lit(BLOCK)).cast("int"))
        .select("doc_id", "source", "block", "position", "slots", "cycle")
    )
    turns = plan.select(F.col("source").alias("_s"), "turn", "at")
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.pmod(F.col("block"), F.col("slots")) == F.col("turn"))
    slot = F.floor(F.col("block") / F.col("slots")) * F.col("cycle") + F.col("at")
    return blocks.join(turns, same).select("doc_id", "source", "block", slot.cast("long").alias("slot"), "position")


def _hash_order() -> Column:
    """What the documents of a source are ordered by; ``_part`` comes first, as it has the hash without its sign."""
    return F.struct(_part_of(F.xxhash64("doc_id")), F.xxhash64("doc_id"), "doc_id")


def _part_of(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 55).cast("int")


def placed_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` in mixed order with two more columns, their ``slot`` and ``position``.

    Partitions follow one another and each is sorted.  If ``docs`` has such names, underscores are added
    to the new ones.  Rows that repeat a ``doc_id`` share one place, that of the smallest of their sources.

    The rows themselves are shuffled once.  Slots are cut into ranges, one for each partition.  As a source's
    documents are placed in the order of their hash, the first of them in each range tell every row its range,
    where it meets its place.
    """
    several = (F.min("source") != F.max("source")) | F.count("source").between(1, F.count(F.lit(1)) - 1)
    one_each = staged(docs.groupBy("doc_id").agg(F.min("source").alias("source"), several.alias("several")), "mix-sources")
    places = staged(mixed_positions(one_each.drop("several"), weights).drop("block"), "mix-places")

    most = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, min(most, places.count() // LEAST_IN_RANGE))
    cuts = []
    if ranges > 1:
        cuts = places.agg(F.percentile_approx("slot", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    before = F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut <= F.col("slot"))
    places = places.withColumn("range", F.size(before))
    firsts = places.groupBy("source", "range").agg(F.min(_hash_order()).alias("first"))
    firsts = firsts.groupBy(F.col("source").alias("_s")).agg(F.array_sort(F.collect_list(F.struct("range", "first"))).alias("firsts"))
    firsts = staged(firsts, "mix-ranges")
    moved = staged(one_each.where("several").select(F.col("doc_id").alias("_id"), F.col("source").alias("_least")), "mix-moved")

    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    rows = rows.join(moved, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("source", F.coalesce("_least", "source"))
    begun = F.filter("firsts", lambda x: x["first"] <= _hash_order())
    rows = rows.join(firsts, F.col("source").eqNullSafe(F.col("_s"))).select("doc_id", F.element_at(begun, -1)["range"].alias("range"), "row")
    dealt = rows.unionByName(places.select("doc_id", "range", F.struct("slot", "position").alias("place")), allowMissingColumns=True)
    same = Window.partitionBy("range", "doc_id")
    met = dealt.repartitionById(ranges, F.col("range")).withColumn("place", F.max("place").over(same)).where("row is not null")
    slot, position = (free_name(docs, n) for n in ("slot", "position"))
    placed = met.select("row.*", F.col("place.slot").alias(slot), F.col("place.position").alias(position))
    return placed.sortWithinPartitions(slot, position)


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` in mixed order, which writing them keeps in and across the files.

    Spark reads files back in an order of its own.  Where the order must outlast that, take
    ``placed_documents`` and keep its columns.
    """
    return placed_documents(docs, weights).select(*docs.columns)
