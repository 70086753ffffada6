"""Groups of related messages, kept up to date while messages arrive in any order.

Messages are related by replies and by links shared on one local day, as ``operators.threads`` defines it.  A batch
relates its messages to one another and to the groups that they touch; only these groups are joined, and only the
messages that get another group are written again.  A reply whose target has not arrived waits for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.days import local_date
from daybook.functions.urls import message_urls
from daybook.operators.components import connected_components
from daybook.session import staged
from daybook.sources import schemas
from daybook.streaming.incremental import batch_path, run_stream, stream_files

GROUPS = "source_chat_id long, source_message_id long, group_message_id long, batch_id long"
REPLIES = "source_chat_id long, source_message_id long, reply_to_message_id long, batch_id long"
SHARES = "source_chat_id long, source_message_id long, local_date date, url string, batch_id long"
CHAT = "source_chat_id"


def _written(spark: SparkSession, root: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    rows = spark.read.schema(schema).parquet(os.path.join(root, name))
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _current(groups: DataFrame) -> DataFrame:
    latest = F.max_by("group_message_id", "batch_id").alias("group_message_id")
    return groups.groupBy(*schemas.MESSAGE_KEY).agg(latest)


def _node(message: str) -> F.Column:
    return F.struct(CHAT, F.col(message).alias("id"))


def stream_groups(spark: SparkSession, source: str, root: str, zone: str, max_files: int | None = None) -> None:
    """Take in landed messages; call again with the same ``root`` to go on.  A message that arrives again changes nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(batch_path(os.path.join(root, name), batch_id))

        if batch_id == 0:
            for name, schema in (("groups", GROUPS), ("replies", REPLIES), ("shares", SHARES)):
                write(spark.createDataFrame([], schema).drop("batch_id"), name)
        current = _current(_written(spark, root, "groups", GROUPS, batch_id))
        urls = message_urls(F.col("text")).alias("urls")
        arrived = staged(
            batch.select(*schemas.MESSAGE_KEY, "reply_to_message_id", local_date(F.col("sent_at"), zone).alias("local_date"), urls)
            .dropDuplicates(schemas.MESSAGE_KEY).join(current, schemas.MESSAGE_KEY, "left_anti"),
            "arrived-messages",
        )
        ids = arrived.select(*schemas.MESSAGE_KEY)
        replies = arrived.where(F.col("reply_to_message_id").isNotNull()).select(*schemas.MESSAGE_KEY, "reply_to_message_id")
        shares = arrived.select(*schemas.MESSAGE_KEY, "local_date", F.explode("urls").alias("url"))

        # every message stands for its group; one that has just arrived is a group of its own
        known = current.unionByName(ids.withColumn("group_message_id", F.col("source_message_id")))
        earlier = _written(spark, root, "replies", REPLIES, batch_id).drop("batch_id")
        waited = earlier.join(ids.withColumnRenamed("source_message_id", "reply_to_message_id"), [CHAT, "reply_to_message_id"], "left_semi")
        answers = replies.unionByName(waited.select(*replies.columns)).select(CHAT, F.col("source_message_id").alias("m"), F.col("reply_to_message_id").alias("n"))
        same = [CHAT, "local_date", "url"]
        held = _written(spark, root, "shares", SHARES, batch_id).drop("batch_id").join(shares.select(*same).distinct(), same, "left_semi")
        first = shares.unionByName(held).groupBy(*same).agg(F.min("source_message_id").alias("n"))
        # the first holder of a link stands for all of them; earlier holders are in one group already
        shared = shares.unionByName(held.groupBy(*same).agg(F.min("source_message_id").alias("source_message_id"))).join(first, same)
        pairs = answers.unionByName(shared.select(CHAT, F.col("source_message_id").alias("m"), "n"))
        for end in ("m", "n"):
            to = known.select(CHAT, F.col("source_message_id").alias(end), F.col("group_message_id").alias(f"group_{end}"))
            pairs = pairs.join(to, [CHAT, end])
        joined = connected_components(pairs.select(_node("group_m").alias("a"), _node("group_n").alias("b")))
        merged = joined.select(F.col("node.source_chat_id").alias(CHAT), F.col("node.id").alias("group_message_id"), F.col("component.id").alias("now"))
        moved = known.join(merged.where("group_message_id != now"), [CHAT, "group_message_id"]).select(*schemas.MESSAGE_KEY, F.col("now").alias("group_message_id"))
        stayed = ids.join(moved, schemas.MESSAGE_KEY, "left_anti").withColumn("group_message_id", F.col("source_message_id"))
        moved = staged(moved.unionByName(stayed), "moved-messages")
        write(replies, "replies")
        write(shares, "shares")
        write(moved, "groups")

    run_stream(stream_files(spark, source, schemas.MESSAGES, max_files), handle, os.path.join(root, "checkpoint"))


def read_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every message that has arrived, named by its smallest message, and the group's size."""
    current = _current(_written(spark, root, "groups", GROUPS))
    sizes = current.groupBy(CHAT, "group_message_id").agg(F.count(F.lit(1)).alias("group_size"))
    return current.join(sizes, [CHAT, "group_message_id"]).select(*schemas.MESSAGE_KEY, "group_message_id", "group_size")
