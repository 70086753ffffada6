"""Ranges of message ids that a chat's history lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids are compared within blocks of 2 ** BLOCK_BITS, so that a large chat spreads over many tasks.
BLOCK_BITS = 16


def missing_message_ranges(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Runs of ids between two neighbouring known ids of a chat, and how many of them others replied to.

    Known are all positive ids that landed or are stored, whatever their rows hold.  Nothing is missing before a
    chat's smallest known id or after its largest.
    """
    landed = raw.select(F.col("chat_id").alias("source_chat_id"), F.col("id").alias("own"), F.col("reply_to_msg_id").alias("reply"))
    rows = landed.unionByName(stored.select("source_chat_id", F.col("source_message_id").alias("own"), F.col("reply_to_message_id").alias("reply")))
    named = F.explode(F.array(F.struct(F.col("own").alias("id"), F.lit(True).alias("known")), F.struct(F.col("reply").alias("id"), F.lit(False).alias("known"))))
    ids = rows.where(F.col("source_chat_id").isNotNull()).select("source_chat_id", named.alias("_i")).select("source_chat_id", "_i.*").where("id >= 1")
    ids = ids.groupBy("source_chat_id", "id").agg(F.max("known").alias("known")).withColumn("block", F.shiftright("id", BLOCK_BITS))

    known = F.when(F.col("known"), F.col("id"))
    earlier = Window.partitionBy("source_chat_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ids.groupBy("source_chat_id", "block").agg(F.max(known).alias("last"))
    blocks = blocks.select("source_chat_id", "block", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("source_chat_id", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ids.join(blocks, ["source_chat_id", "block"]).select(
        "source_chat_id", "id", "known", F.coalesce(F.max(known).over(within), "carried").alias("before")
    ).where(F.col("before").isNotNull())

    # a range is named by the known id before it; ids after the last known one have no known id that closes theirs
    end = F.min(F.when(F.col("known"), F.col("id")))
    ranges = placed.groupBy("source_chat_id", "before").agg(end.alias("after"), F.count_if(~F.col("known")).alias("replied_ids"))
    return ranges.where(F.col("after") - F.col("before") > 1).select(
        "source_chat_id", (F.col("before") + 1).alias("first_missing_id"), (F.col("after") - 1).alias("last_missing_id"),
        (F.col("after") - F.col("before") - 1).alias("missing"), "replied_ids",
    )
