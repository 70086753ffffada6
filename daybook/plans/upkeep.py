"""Upkeep of the stored tables: compaction by date, an index of message keys, and lasting deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.days import DEFAULT_ZONE, local_date
from daybook.plans.digests import digest_inputs
from daybook.plans.importing import broken_off
from daybook.session import staged
from daybook.sources import key_index
from daybook.sources.schemas import LINK_COLUMNS, MESSAGE_COLUMNS, MESSAGE_KEY
from daybook.sources.tables import Tables


def _rewrite_messages(tables: Tables, rows: DataFrame) -> None:
    if broken_off(tables):
        raise RuntimeError("an import was broken off; finish it before rewriting the stored messages")
    dated = rows.select(*MESSAGE_COLUMNS, F.to_date("sent_at").alias("sent_date"))
    # a date gets as many files as its rows need, rather than one from every task
    tables.rewrite("stored_messages", dated.hint("rebalance", "sent_date").sortWithinPartitions("sent_date", "sent_at"), ("sent_date",))


def compact_messages(tables: Tables) -> DataFrame:
    """Rewrite the stored messages in folders by UTC date; returns the table with ``sent_date``."""
    _rewrite_messages(tables, tables.messages())
    return tables.messages_by_date()


def index_message_keys(tables: Tables, buckets: int | None = None) -> None:
    """Build the index in which imports look up message keys, so that they no longer shuffle all stored ones.

    Every later import keeps it up to date.  ``buckets`` defaults to the number of shuffle partitions; a bucket
    should fit into a task's memory.
    """
    if broken_off(tables):
        raise RuntimeError("an import was broken off; finish it before indexing the stored messages")
    count = buckets or int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    key_index.build(tables.key_folder, tables.known_keys().distinct(), count)


def delete_sender_messages(tables: Tables, sender_ids: list[int], zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delete the messages of these senders and their links, for every later reader.

    The keys of deleted messages are recorded first, and no import stores them again, whatever lands for them.
    Links go next: a stop in between leaves messages that the next call deletes.

    Returns one row per local date that lost a message, with what was deleted and what a digest of
    the date counts now.
    """
    messages, links = tables.messages(), tables.links()
    gone = staged(
        messages.where(F.col("sender_id").isin(sender_ids)).select(*MESSAGE_KEY, local_date(F.col("sent_at"), zone).alias("digest_date")),
        "deleted-messages",
    )
    lost_links = links.join(gone, MESSAGE_KEY).groupBy("digest_date").agg(F.count(F.lit(1)).alias("removed_links"))
    lost = staged(
        gone.groupBy("digest_date").agg(F.count(F.lit(1)).alias("removed_messages")).join(lost_links, "digest_date", "left"), "deleted-per-date"
    )
    if not gone.isEmpty():
        gone.select(*MESSAGE_KEY).write.mode("append").parquet(tables.target("deleted_messages"))
        tables.rewrite("stored_links", links.join(gone, MESSAGE_KEY, "left_anti").select(*LINK_COLUMNS))
        _rewrite_messages(tables, messages.where(~F.coalesce(F.col("sender_id").isin(sender_ids), F.lit(False))))
    counts, _ = digest_inputs(tables.messages_by_date(), None, None, zone, only_dates=lost)
    none = F.lit(0).cast("long")
    return lost.join(counts.withColumnRenamed("local_date", "digest_date"), "digest_date", "left").select(
        "digest_date", "removed_messages",
        *[F.coalesce(c, none).alias(c) for c in ("removed_links", "message_count", "link_count")],
    )
