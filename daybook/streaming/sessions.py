"""Conversations of each chat, separated by silence, from a stream that accepts messages however late.

Time is cut into slots as long as the silence that ends a conversation, so messages of one slot always belong
together.  A batch only writes what it saw per slot: the first and last time, a count, and who wrote.  These
figures add up in any order.  Conversations are put together from the slots when they are read, so a late message
that joins two of them needs no correction, and no step orders the messages of a busy chat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources import schemas
from daybook.streaming.incremental import batch_path, run_stream, stream_files

SILENCE = 30 * 60
SLOTS = "source_chat_id long, slot long, first timestamp, last timestamp, messages long"
SENDERS = "source_chat_id long, slot long, sender_id long"


def stream_sessions(spark: SparkSession, source: str, root: str, silence: int = SILENCE, max_files: int | None = None) -> None:
    """Take in landed messages; call again with the same ``root`` and ``silence`` (seconds) to go on."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("sent_at")
        rows = batch.withColumn("slot", at - F.pmod(at, F.lit(silence * 1_000_000)))
        slots = rows.groupBy("source_chat_id", "slot").agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"), F.count(F.lit(1)).alias("messages"))
        slots.write.mode("overwrite").parquet(batch_path(os.path.join(root, "slots"), batch_id))
        senders = rows.where(F.col("sender_id").isNotNull()).select("source_chat_id", "slot", "sender_id").distinct()
        senders.write.mode("overwrite").parquet(batch_path(os.path.join(root, "senders"), batch_id))

    run_stream(stream_files(spark, source, schemas.MESSAGES, max_files), handle, os.path.join(root, "checkpoint"))


def read_sessions(spark: SparkSession, root: str, silence: int = SILENCE) -> DataFrame:
    """All conversations as of the latest batch: start, end, messages and different senders.

    A silence of exactly ``silence`` seconds ends a conversation.  A chat has few slots a day however busy it is.
    """
    slots = spark.read.schema(SLOTS).parquet(os.path.join(root, "slots")).groupBy("source_chat_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages")
    )
    order = Window.partitionBy("source_chat_id").orderBy("slot")
    before = F.unix_micros(F.lag("last").over(order))
    begins = before.isNull() | (F.unix_micros("first") - before >= silence * 1_000_000)
    # a session is named by the slot in which it starts
    placed = slots.withColumn("begins", F.when(begins, F.col("slot"))).withColumn("session", F.max("begins").over(order))
    sessions = placed.groupBy("source_chat_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("messages").alias("messages")
    )
    wrote = spark.read.schema(SENDERS).parquet(os.path.join(root, "senders")).join(placed.select("source_chat_id", "slot", "session"), ["source_chat_id", "slot"])
    senders = wrote.groupBy("source_chat_id", "session").agg(F.count_distinct("sender_id").alias("senders"))
    return sessions.join(senders, ["source_chat_id", "session"], "left").select(
        "source_chat_id", "session_start", "session_end", "messages", F.coalesce("senders", F.lit(0).cast("long")).alias("senders")
    )
