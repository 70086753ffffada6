"""Texts of messages as they were known at a time: versions, how long each was in force, and what digests saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.days import local_date
from daybook.operators.ingest import EXISTING, NEW
from daybook.sources.schemas import MESSAGE_KEY

#: Of several versions the latest is the largest in these columns.
VERSION_ORDER = ["known_at", "run_seq", "source_seq", "sent_at", "text"]


def message_versions(stored: DataFrame, classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Every version of every message: its stored row, and each accepted landed row, known from its run's start."""
    landed = classified.where(F.col("outcome").isin(NEW, EXISTING)).join(runs.select("run_seq", "started_at"), "run_seq")
    return stored.select(*MESSAGE_KEY, F.col("imported_at").alias("known_at"), *VERSION_ORDER[1:]).unionByName(
        landed.select(*MESSAGE_KEY, F.col("started_at").alias("known_at"), "run_seq", "source_seq", "sent_at", F.col("message").alias("text"))
    )


def in_force(versions: DataFrame) -> DataFrame:
    """Each version with ``until``, when the next one became known, and ``last_text``, that of the message's latest version.

    A version that another one known at the same moment replaced was never in force and ends when it begins.
    """
    order = Window.partitionBy(*MESSAGE_KEY).orderBy(*VERSION_ORDER)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return versions.withColumns({"until": F.lead("known_at").over(order), "last_text": F.last("text").over(every)})


def digest_source_texts(digests: DataFrame, versions: DataFrame) -> DataFrame:
    """The text of each message of a digest's day that was in force when the digest was last written.

    ``changed_since`` tells whether the message's latest text differs from it.  Messages first known later give no row.
    The day is that of the digest's own time zone.  Digests meet versions by UTC date, of which a local day touches
    at most three.
    """
    near = F.explode(F.array(*[F.date_add("digest_date", n) for n in (-1, 0, 1)])).alias("sent_date")
    written = digests.select("digest_id", "digest_date", "timezone", "updated_at", near)
    met = in_force(versions).withColumn("sent_date", F.to_date("sent_at")).join(written, "sent_date")
    held = (F.col("known_at") <= F.col("updated_at")) & (F.col("until").isNull() | (F.col("until") > F.col("updated_at")))
    return met.where(held & (local_date(F.col("sent_at"), F.col("timezone")) == F.col("digest_date"))).select(
        "digest_id", "digest_date", *MESSAGE_KEY, "text", "known_at", (F.col("text") != F.col("last_text")).alias("changed_since")
    )
