"""Link extraction and link analytics.

Links are found per message with array expressions, so extraction never shuffles; analytics then
aggregate with map-side combining (counts, distinct counts, first occurrences).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import urls
from daybook.functions.days import local_date
from daybook.sources.schemas import LINK_KEY, MESSAGE_KEY


def url_host() -> F.Column:
    """The host of the canonical URL in the column ``url``."""
    return F.regexp_extract("url", r"^[^:]*://([^:/?]*)", 1)


def urls_of(df: DataFrame) -> F.Column:
    """A row's distinct canonical URLs: the staged ``urls`` column when present, else from ``text``."""
    return F.col("urls") if "urls" in df.columns else urls.message_urls(F.col("text"))


def extract_url_candidates(messages: DataFrame) -> DataFrame:
    """One row per URL match of each text, trimmed, with its 1-based position among the matches."""
    found = messages.select(*MESSAGE_KEY, F.posexplode(urls.find_candidates(F.col("text"))).alias("_pos", "_raw"))
    return found.select(
        *MESSAGE_KEY,
        (F.col("_pos") + 1).cast("long").alias("pos"),
        urls.trim_candidate(F.col("_raw")).alias("candidate"),
    )


def canonicalize_links(candidates: DataFrame, column: str = "candidate") -> DataFrame:
    """Canonical form of each candidate; invalid ones are dropped."""
    out = candidates.withColumn("url", urls.canonical_url(F.col(column))).where(F.col("url").isNotNull())
    return out.drop(column)


def extract_message_links(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct canonical URL of each message, ``link_pos`` in first-seen order."""
    found = messages.select(
        *keep, *[c for c in MESSAGE_KEY if c not in keep],
        F.posexplode(urls_of(messages)).alias("_pos", "url"),
    )
    return found.select(
        *keep, *[c for c in MESSAGE_KEY if c not in keep],
        (F.col("_pos") + 1).cast("long").alias("link_pos"), "url",
    )


def urls_of_text() -> F.Column:
    """Distinct canonical URLs of the ``text`` column."""
    return urls.message_urls(F.col("text"))


def dated_links(messages: DataFrame, zone: str) -> DataFrame:
    """Links of every message with the message's local date and send time."""
    d = messages.select(*MESSAGE_KEY, "sent_at", "text", local_date(F.col("sent_at"), zone).alias("local_date"))
    return extract_message_links(d, keep=("local_date", "sent_at"))


def link_hosts_daily(links: DataFrame) -> DataFrame:
    """Links, distinct messages and distinct chats per local day and host."""
    # a message's links to one host are put together first, so that rows then count messages
    per_message = links.groupBy("local_date", url_host().alias("host"), *MESSAGE_KEY).agg(F.count(F.lit(1)).alias("links"))
    return per_message.groupBy("local_date", "host").agg(
        F.sum("links").alias("links"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("source_chat_id").alias("chats"),
    )


def link_hosts_by_chat(links: DataFrame) -> DataFrame:
    """Per chat and host: links, distinct messages, and the first and last local day it appeared."""
    return links.withColumn("host", url_host()).groupBy("source_chat_id", "host").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct(*MESSAGE_KEY).alias("messages"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    )


def top_links_per_day(links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs of each day shared in the most messages, ties by URL."""
    # A message lists each of its URLs once, so rows per URL are distinct messages.
    per_url = links.groupBy("local_date", "url").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("source_chat_id").alias("chats"),
    )
    w = Window.partitionBy("local_date").orderBy(F.col("messages").desc(), F.col("url").asc())
    ranked = per_url.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select("local_date", "rank", "url", "messages", "chats")


def url_first_seen(links: DataFrame) -> DataFrame:
    """Where and when each URL was first shared, and in how many messages and chats."""
    first = F.min(F.struct("sent_at", "source_chat_id", "source_message_id"))
    out = links.groupBy("url").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("source_chat_id").alias("chats"),
    )
    return out.select(
        "url",
        F.col("_first.sent_at").alias("first_sent_at"),
        F.col("_first.source_chat_id").alias("first_chat_id"),
        F.col("_first.source_message_id").alias("first_message_id"),
        "messages",
        "chats",
    )


def approx_distinct_links_per_day(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per local day (HyperLogLog++, relative error about ``rsd``)."""
    return links.groupBy("local_date").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("distinct_urls_estimate")
    )


def insert_absent_links(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate triples not yet in ``links``, each once, stamped with the write time."""
    fresh = candidates.select(*LINK_KEY).dropDuplicates(LINK_KEY)
    fresh = fresh.join(links.select(*LINK_KEY), LINK_KEY, "left_anti")
    return fresh.withColumn("created_at", F.current_timestamp())


def prune_orphan_links(links: DataFrame, messages: DataFrame) -> DataFrame:
    """Links whose message exists; links of missing messages are removed."""
    return links.join(messages.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
