"""Finding shared links again by the words of the messages that shared them.

The index has two tables: which messages hold a word, in folders by word, and which links they share, in
folders by message.  Only messages with links are in it.  A search opens the folders of its own words and of the
messages found there, however long the history is.  Every import adds its messages under its own label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import distinct_words
from daybook.functions.urls import message_urls
from daybook.sources.files import finished
from daybook.sources.schemas import MESSAGE_KEY
from daybook.sources.tables import Tables

#: Folders that words, and messages, are dealt into.
PARTS = 64
FIRST = "stored"

_KEY = "source_chat_id long, source_message_id long"
WORDS = f"word string, {_KEY}, import string, word_part int"
LINKS = f"{_KEY}, sent_at timestamp, url string, import string, message_part int"


def _part(*columns: str) -> F.Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


def _folder(tables: Tables, name: str, label: str = "") -> str:
    folder = os.path.join(tables.write_root or "", "link_search", name)
    return os.path.join(folder, f"import={label}") if label else folder


def is_indexed(tables: Tables) -> bool:
    return all(finished(_folder(tables, name, FIRST)) for name in ("words", "links"))


def index_messages(tables: Tables, messages: DataFrame, label: str) -> None:
    """Add messages to the index under a label; what is there already is kept."""
    urls = messages.select(*MESSAGE_KEY, "sent_at", "text", message_urls(F.col("text")).alias("urls")).where(F.size("urls") > 0)
    links = urls.select(*MESSAGE_KEY, "sent_at", F.explode("urls").alias("url")).withColumn("message_part", _part(*MESSAGE_KEY))
    words = urls.select(F.explode(distinct_words(F.col("text"))).alias("word"), *MESSAGE_KEY).withColumn("word_part", _part("word"))
    for name, rows, part, order in (("links", links, "message_part", MESSAGE_KEY), ("words", words, "word_part", ["word"])):
        target = _folder(tables, name, label)
        if not finished(target):
            # each folder gets as many files as its rows need; sorted, so that a reader skips most of a file
            dealt = rows.hint("rebalance", part).sortWithinPartitions(part, *order)
            dealt.write.mode("overwrite").partitionBy(part).parquet(target)


def build_link_search(tables: Tables) -> None:
    """Index all stored messages; from then on every import adds its own."""
    index_messages(tables, tables.messages(), FIRST)


def search_links(tables: Tables, queries: list[str]) -> DataFrame:
    """Links shared in messages that hold every word of a query, in any order and place.

    One row per query and url: the ``messages`` and ``chats`` that match and share it, and when that was last.
    Words are compared whole and in lower case.  A query without words matches every message.
    """
    spark = tables.spark
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select("query", distinct_words(F.col("query")).alias("words"))
    wanted = asked.select("query", F.size("words").alias("of"), F.explode("words").alias("word")).withColumn("part", _part("word")).collect()
    terms = spark.createDataFrame([r[:3] for r in wanted], "query string, of int, word string")
    here = F.col("word_part").isin({r.part for r in wanted}) & F.col("word").isin({r.word for r in wanted})
    holding = spark.read.schema(WORDS).parquet(_folder(tables, "words")).where(here).join(F.broadcast(terms), "word")
    matches = holding.groupBy("query", "of", *MESSAGE_KEY).agg(F.count(F.lit(1)).alias("n")).where("n = of")
    links = spark.read.schema(LINKS).parquet(_folder(tables, "links"))
    found = matches.withColumn("message_part", _part(*MESSAGE_KEY)).join(links, ["message_part", *MESSAGE_KEY])
    found = found.select("query", *MESSAGE_KEY, "url", "sent_at")
    wordless = [r.query for r in asked.where(F.size("words") == 0).collect()]
    if wordless:
        found = found.unionByName(links.select(F.explode(F.array(*map(F.lit, wordless))).alias("query"), *MESSAGE_KEY, "url", "sent_at"))
    return found.join(tables.deleted_keys().distinct(), MESSAGE_KEY, "left_anti").groupBy("query", "url").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("source_chat_id").alias("chats"), F.max("sent_at").alias("last_sent_at")
    )
