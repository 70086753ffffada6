"""Shards of near-equal size, through a fixed number of virtual slots.

Every record hashes into one of thousands of slots for good.  Only the slots' sizes are added up and
looked at as a whole: a small, versioned map says which shard holds each slot, and rebalancing edits
the map by moving as few slots as bring the shards near their share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import staged

SLOTS = 4096
MAP_COLUMNS = "version int, virtual_slot int, shard int"


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot, at most ``SLOTS`` rows."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def first_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Version 0, made before any size is known: slots dealt out in turn."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(slot_to_shard: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map under which shards are near equal in bytes.

    Shards over their share give up slots, smallest last; those slots go, largest first, to whichever
    shard has least.  Slots of shards within their share stay where they are.
    """
    share = sum(sizes.values()) / shards
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    loose = []
    for slot, shard in slot_to_shard.items():
        (held[shard] if shard in held else loose).append(slot)
    load = {}
    for shard, slots in held.items():
        load[shard] = 0
        # the largest slots are kept as long as they fit, so what moves is small and fills gaps well
        for slot in sorted(slots, key=lambda s: (-sizes.get(s, 0), s)):
            if load[shard] + sizes.get(slot, 0) <= share:
                load[shard] += sizes.get(slot, 0)
            else:
                loose.append(slot)
    moved = {}
    least = [(bytes_, shard) for shard, bytes_ in load.items()]
    heapq.heapify(least)
    for slot in sorted(loose, key=lambda s: (-sizes.get(s, 0), s)):
        bytes_, shard = least[0]
        moved[slot] = shard
        heapq.heapreplace(least, (bytes_ + sizes.get(slot, 0), shard))
    return slot_to_shard | moved


def store_map(df: DataFrame, slot_to_shard: dict[int, int], folder: str, version: int) -> DataFrame:
    """Append one version of the map under ``folder`` and read that version back."""
    spark = df.sparkSession
    rows = [(version, slot, shard) for slot, shard in sorted(slot_to_shard.items())]
    path = f"{folder}/version={version}"
    spark.createDataFrame(rows, MAP_COLUMNS).drop("version").coalesce(1).write.parquet(path)
    return spark.read.schema("virtual_slot int, shard int").parquet(path)


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``shard`` and ``slot``, the record's place within its shard, counted from 0 without gaps.

    Records are numbered within their virtual slot only; the places before a slot come from the
    counts of the slots.  The map and the counts have at most ``SLOTS`` rows.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(slot_sizes(records), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id")
    numbered = records.withColumn("_place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(offsets), "virtual_slot").select(
        *records.columns, "shard", (F.col("_offset") + F.col("_place")).cast("long").alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Every row of ``docs`` with its shard; sizes of shards are near equal in bytes.

    A document's size is its text in UTF-8 plus one, so null and empty texts have size 1.  Rows that
    repeat a ``doc_id`` share a virtual slot.  Columns of ``docs`` other than ``doc_id`` and ``text``
    play no part.  Both versions of the map stay in ``map_folder``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = staged(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        virtual_slot(F.col("doc_id")).alias("virtual_slot"),
    ), "shard-records")
    start = first_map(shards)
    store_map(docs, start, map_folder, 0)
    sizes = {r["virtual_slot"]: r["bytes"] for r in slot_sizes(records).collect()}
    slot_map = store_map(docs, rebalance(start, sizes, shards), map_folder, 1)
    return place(records, slot_map)
