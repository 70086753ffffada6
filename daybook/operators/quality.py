"""Data-quality reports and message-graph analytics over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.days import local_date
from daybook.operators.ingest import EXISTING, NEW
from daybook.sources.schemas import FATAL_ERROR_CODES, LINK_KEY, MESSAGE_KEY


def _key_rules(df: DataFrame, key: list[str], null_cond: F.Column) -> DataFrame:
    """One pass over a table: rows breaking ``null_cond`` and rows whose key occurs more than once.

    Rows are counted per key with map-side combining, so a hot key never gathers in one task.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(null_cond).alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum("_null"), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated"),
    )


def audit_constraints(messages: DataFrame, links: DataFrame, digests: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 when none).

    Each table is read once for its own rules; the orphan rule is an anti-join on the message key.
    """
    msg = _key_rules(messages, MESSAGE_KEY, F.col("source_chat_id").isNull() | F.col("source_message_id").isNull()
                     | F.col("sent_at").isNull() | F.col("text").isNull())
    lnk = _key_rules(links, LINK_KEY, F.col("source_chat_id").isNull() | F.col("source_message_id").isNull()
                     | F.col("url").isNull() | F.col("created_at").isNull())
    dig = _key_rules(digests, ["digest_date"], F.coalesce(F.col("message_count") < 0, F.lit(True))
                     | F.coalesce(F.col("link_count") < 0, F.lit(True)))
    orphans = links.join(messages.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").select(F.count(F.lit(1)).alias("v"))
    bad_codes = runs.select(F.count_if(F.col("fatal_error_code").isNotNull()
                                       & ~F.col("fatal_error_code").isin(*FATAL_ERROR_CODES)).alias("v"))

    def rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
        # every rule of a table comes from the same aggregate row, so the table is read once
        cells = [F.struct(F.lit(rule).alias("rule"), F.col(col).cast("long").alias("violations")) for rule, col in pairs]
        return df.select(F.explode(F.array(*cells)).alias("r")).select("r.*")

    return (
        rows(msg, [("messages_not_null", "nulls"), ("messages_unique", "repeated")])
        .unionByName(rows(lnk, [("links_not_null", "nulls"), ("links_unique", "repeated")]))
        .unionByName(rows(orphans, [("links_orphan", "v")]))
        .unionByName(rows(dig, [("digests_unique", "repeated"), ("digests_counts", "nulls")]))
        .unionByName(rows(bad_codes, [("runs_error_code", "v")]))
    )


def dangling_replies(messages: DataFrame) -> DataFrame:
    """Messages replying to an id that no stored message of the same chat has."""
    replies = messages.where(F.col("reply_to_message_id").isNotNull())
    targets = messages.select(F.col("source_chat_id"), F.col("source_message_id").alias("reply_to_message_id"))
    return replies.join(targets, ["source_chat_id", "reply_to_message_id"], "left_anti").select(
        "source_chat_id", "source_message_id", "reply_to_message_id", "sent_at"
    )


def changed_resends(classified: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted re-sends of a known key whose landed text differs from the text kept for the key."""
    existing = classified.where(F.col("outcome") == EXISTING).select(
        *MESSAGE_KEY, "run_seq", "source_seq", F.col("message").alias("landed_text")
    )
    kept_new = classified.where(F.col("outcome") == NEW).select(*MESSAGE_KEY, F.col("message").alias("_new_text"))
    stored = messages.select(*MESSAGE_KEY, F.col("text").alias("_stored_text"))
    kept = stored.join(kept_new, MESSAGE_KEY, "full")
    kept = kept.select(*MESSAGE_KEY, F.coalesce("_stored_text", "_new_text").alias("kept_text"))
    d = existing.join(kept, MESSAGE_KEY, "inner")
    return d.where(~F.col("kept_text").eqNullSafe(F.col("landed_text"))).select(
        *MESSAGE_KEY, "run_seq", "source_seq", "kept_text", "landed_text"
    )


def sender_directory(messages: DataFrame) -> DataFrame:
    """Every sender with its latest non-null display name and activity counts."""
    latest = F.max_by(
        F.col("sender_display_name"),
        F.when(F.col("sender_display_name").isNotNull(), F.struct("sent_at", "source_chat_id", "source_message_id")),
    )
    return messages.where(F.col("sender_id").isNotNull()).groupBy("sender_id").agg(
        latest.alias("display_name"),
        F.max("sent_at").alias("last_sent_at"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("source_chat_id").alias("chats"),
    )


def attachment_mix_daily(messages: DataFrame, zone: str) -> DataFrame:
    """Messages per local day and attachment type (null type = no attachment)."""
    return messages.groupBy(local_date(F.col("sent_at"), zone).alias("local_date"), "attachment_type").agg(
        F.count(F.lit(1)).alias("messages")
    )


def approx_active_senders(messages: DataFrame, zone: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null senders per local day, all chats together."""
    return messages.groupBy(local_date(F.col("sent_at"), zone).alias("local_date")).agg(
        F.approx_count_distinct("sender_id", rsd).cast("double").alias("senders_estimate")
    )
