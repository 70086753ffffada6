"""Reply threads: every stored message's root and depth, by pointer doubling.

Each message starts pointing at its parent (the stored message of the same chat it replies to)
at distance 1.  Every round replaces a pointer by its target's pointer and adds the distances, so
a chain of length d resolves in about log2(d) rounds of one equi-join each.  A message is resolved
when its pointer reaches a message without a parent.  Chains that end in a cycle never resolve;
when a round resolves nothing new, every resolvable message is done and the rest get nulls.
Rounds are checkpointed to the shared folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.links import dated_links


def reply_thread_roots(messages: DataFrame) -> DataFrame:
    nodes = messages.select("source_chat_id", "source_message_id", "reply_to_message_id")
    ids = nodes.select(F.col("source_chat_id").alias("_chat"), F.col("source_message_id").alias("_target"))
    # a parent exists only when the replied-to id is stored in the same chat
    with_parent = nodes.join(
        ids,
        (F.col("source_chat_id") == F.col("_chat")) & (F.col("reply_to_message_id") == F.col("_target")),
        "left",
    ).select(
        "source_chat_id",
        "source_message_id",
        F.when(F.col("_target").isNotNull(), F.col("reply_to_message_id")).alias("parent"),
    )
    # state: ptr = current ancestor, dist = steps to it, done = ptr has no parent
    state = with_parent.select(
        "source_chat_id",
        "source_message_id",
        F.coalesce("parent", "source_message_id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
        F.lit(False).alias("_seed"),
    )
    parents = with_parent.select("source_chat_id", F.col("source_message_id").alias("ptr"),
                                 F.col("parent").isNull().alias("ptr_is_root"))
    state = state.join(parents, ["source_chat_id", "ptr"], "left").withColumn(
        "done", F.col("done") | F.coalesce("ptr_is_root", F.lit(False))
    ).drop("ptr_is_root", "_seed").checkpoint(eager=True)
    resolved = state.where("done").count()
    while True:
        hop = state.select(
            "source_chat_id",
            F.col("source_message_id").alias("ptr"),
            F.col("ptr").alias("_next"),
            F.col("dist").alias("_add"),
            F.col("done").alias("_next_done"),
        )
        step = state.join(hop, ["source_chat_id", "ptr"], "left")
        state = step.select(
            "source_chat_id",
            "source_message_id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_next")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_add")).alias("dist"),
            (F.col("done") | F.coalesce("_next_done", F.lit(False))).alias("done"),
        ).checkpoint(eager=True)
        now = state.where("done").count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        "source_chat_id",
        "source_message_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_message_id"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )


def related_message_groups(messages: DataFrame, zone: str) -> DataFrame:
    """Messages of a chat connected by replies, or by a link they share on one local day.

    ``group_message_id`` is the smallest message id of the group, ``group_size`` its number of messages.
    Messages with a common link are tied to the first of them rather than to one another.
    """
    nodes = messages.select(F.struct("source_chat_id", "source_message_id").alias("node"), "source_chat_id", "reply_to_message_id")
    replies = nodes.select(F.col("node").alias("a"), F.struct("source_chat_id", F.col("reply_to_message_id").alias("source_message_id")).alias("b"))
    replies = replies.join(nodes.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    shared = ["source_chat_id", "local_date", "url"]
    links = dated_links(messages, zone).select(*shared, "source_message_id")
    first = links.groupBy(*shared).agg(F.min("source_message_id").alias("_first"), F.max("source_message_id").alias("_last"))
    ties = links.join(first.where("_first < _last"), shared).select(
        F.struct("source_chat_id", "source_message_id").alias("a"), F.struct("source_chat_id", F.col("_first").alias("source_message_id")).alias("b")
    )
    groups = connected_components(replies.unionByName(ties))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    found = groups.join(sizes, "component")
    return nodes.join(found, "node", "left").select(
        "node.source_chat_id", "node.source_message_id",
        F.coalesce("component.source_message_id", "node.source_message_id").alias("group_message_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
    )
