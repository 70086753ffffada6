"""Daily digests: for every date of a range, store the day's links, summarize, validate, publish.

For each local day the job reads the day's messages (a pushed-down UTC range), applies the
200-message cap and the character budget, stores the capped texts' new links, builds one request
per active day and asks the summarizer - once per day, replies staged before anything reads them.
Replies are decoded and validated; valid digests and fixed empty-day digests are appended as new
versions and exported as text files.  A failed day publishes nothing, so its old digest stays.
With ``group_cols=("source_chat_id",)`` the same job runs per chat and day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.days import DEFAULT_ZONE, as_date, check_zone, local_date, previous_local_day
from daybook.functions.responses import LLM_ERROR
from daybook.operators import days as day_ops
from daybook.operators import digest as dg
from daybook.operators import links as link_ops
from daybook.plans import linking, publishing
from daybook.sources.tables import Tables

DIGEST_COLUMNS = ["digest_date", "status", "reject_reason", "message_count", "link_count", "model", "markdown"]


def digest_inputs(
    messages: DataFrame,
    first: dt.date | None,
    last: dt.date | None,
    zone: str = DEFAULT_ZONE,
    group_cols: tuple[str, ...] = (),
    only_dates: DataFrame | None = None,
    stage: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(per-day counts, kept rows) for local days ``first`` to ``last`` (all days when None).

    Counts hold ``message_count`` before the caps, ``link_count`` after them, and the truncation
    flags; kept rows are what a summarizer sees.  ``only_dates`` (a ``digest_date`` column)
    restricts the days further.  With a ``stage`` folder both are written there and read back, so that
    any number of steps can use them; kept rows then have their URLs in ``urls``.
    """
    scoped = scope_days(messages, first, last, zone, only_dates)
    kept = day_ops.capped_messages(scoped.drop("local_date"), zone, group_cols)
    if stage is None:
        return day_counts(scoped, kept, group_cols), kept
    spark = messages.sparkSession
    kept.withColumn("urls", link_ops.urls_of_text()).write.parquet(os.path.join(stage, "kept"))
    kept = spark.read.parquet(os.path.join(stage, "kept"))
    day_counts(scoped, kept, group_cols).write.parquet(os.path.join(stage, "counts"))
    return spark.read.parquet(os.path.join(stage, "counts")), kept


def scope_days(
    messages: DataFrame,
    first: dt.date | None,
    last: dt.date | None,
    zone: str = DEFAULT_ZONE,
    only_dates: DataFrame | None = None,
) -> DataFrame:
    """Messages of the selected local days, with ``local_date``; the UTC range is pushed down."""
    if only_dates is not None:
        messages = day_ops.on_local_dates(messages, [r.digest_date for r in only_dates.select("digest_date").distinct().collect()], zone)
    scoped = messages
    if first is not None and last is not None:
        scoped = day_ops.in_local_days(messages, first, last, zone)
        scoped = day_ops.with_local_date(scoped, zone).where(F.col("local_date").between(F.lit(first), F.lit(last)))
    else:
        scoped = day_ops.with_local_date(scoped, zone)
    return scoped.drop("sent_date")


def day_counts(scoped: DataFrame, kept: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per-day counts from the day's messages (with ``local_date``) and its kept rows."""
    totals = scoped.groupBy(*group_cols, "local_date").agg(F.count(F.lit(1)).alias("message_count"))
    kept_stats = kept.groupBy(*group_cols, "local_date").agg(
        F.count(F.lit(1)).alias("kept_count"),
        F.sum(F.length("text")).cast("long").alias("kept_chars"),
        F.sum(F.size(link_ops.urls_of(kept))).cast("long").alias("link_count"),
        F.max(F.col("is_cut").cast("int")).alias("_any_cut"),
    )
    return totals.join(kept_stats, [*group_cols, "local_date"], "left").select(
        *group_cols,
        "local_date",
        "message_count",
        F.coalesce("kept_count", F.lit(0).cast("long")).alias("kept_count"),
        F.coalesce("kept_chars", F.lit(0).cast("long")).alias("kept_chars"),
        F.coalesce("link_count", F.lit(0).cast("long")).alias("link_count"),
        (F.col("message_count") > day_ops.MAX_MESSAGES).alias("count_capped"),
        (
            (F.coalesce("kept_count", F.lit(0)) < F.least(F.col("message_count"), F.lit(day_ops.MAX_MESSAGES)))
            | (F.coalesce("_any_cut", F.lit(0)) == 1)
        ).alias("budget_cut"),
    ).withColumn("is_truncated", F.col("count_capped") | F.col("budget_cut"))


def daily_counts(messages: DataFrame, first, last, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every date of the range with its message count (before caps) and link count (after)."""
    first, last = as_date(first), as_date(last)
    counts, _ = digest_inputs(messages, first, last, zone)
    spine = day_ops.date_spine(messages.sparkSession, first, last)
    return spine.join(
        counts.withColumnRenamed("local_date", "digest_date"), "digest_date", "left"
    ).select(
        "digest_date",
        F.coalesce("message_count", F.lit(0).cast("long")).alias("message_count"),
        F.coalesce("link_count", F.lit(0).cast("long")).alias("link_count"),
    )


def run_daily_digests(
    tables: Tables,
    first,
    last,
    summarizer,
    zone: str = DEFAULT_ZONE,
    title: str = dg.DEFAULT_TITLE,
    model: str = dg.DEFAULT_MODEL,
    group_cols: tuple[str, ...] = (),
    export_folder: str | None = None,
    only_dates: DataFrame | None = None,
    inputs: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Digest every date of [first, last] (all active days when both are None, per chat and day).

    ``inputs`` are the staged ``digest_inputs`` of the same days, if the caller has them already.
    Returns one status row per date, or per chat and date with ``group_cols``.
    """
    spark = tables.spark
    first = as_date(first) if first is not None else None
    last = as_date(last) if last is not None else None
    check_zone(zone)
    label = uuid.uuid4().hex[:12]
    stage = os.path.join(tables.target("digest_staging"), label)
    keys = [*group_cols, "digest_date"]

    counts, kept = inputs or digest_inputs(tables.messages_by_date(), first, last, zone, group_cols, only_dates, stage)
    counts = counts.withColumnRenamed("local_date", "digest_date")

    # links of the capped texts are stored before any summarizer call and stay if it fails
    linking.store_links(tables, link_ops.extract_message_links(kept))

    prompts = dg.assemble_prompts(kept, group_cols)
    requests = dg.build_requests(prompts, model=model, title=title, group_cols=group_cols)
    summarizer.replies(requests, keys).write.parquet(os.path.join(stage, "replies"))
    replies = spark.read.parquet(os.path.join(stage, "replies"))

    link_ids = dg.day_link_ids(kept, group_cols)
    checked = dg.validate_replies(replies, link_ids, title, group_cols)
    active = counts.join(checked, keys, "left").select(
        *group_cols,
        "digest_date",
        F.when(F.col("reject_reason").isNull(), F.lit(dg.OK))
        .when(F.col("reject_reason") == LLM_ERROR, F.lit(LLM_ERROR))
        .otherwise(F.lit(dg.INVALID)).alias("status"),
        F.when(~F.col("reject_reason").isin(LLM_ERROR), F.col("reject_reason")).alias("reject_reason"),
        "message_count",
        "link_count",
        F.when(F.col("reject_reason").isNull(), F.col("model")).alias("model"),
        F.when(F.col("reject_reason").isNull(), F.col("markdown")).alias("markdown"),
    )
    results = active
    if not group_cols and first is not None:
        spine = day_ops.date_spine(spark, first, last)
        if only_dates is not None:
            spine = spine.join(only_dates.select("digest_date").distinct(), "digest_date", "left_semi")
        empty = dg.empty_day_digests(spine, counts, zone, title)
        results = active.unionByName(
            empty.select(
                "digest_date",
                F.lit(dg.EMPTY).alias("status"),
                F.lit(None).cast("string").alias("reject_reason"),
                "message_count",
                "link_count",
                "model",
                "markdown",
            )
        )
    results.write.parquet(os.path.join(stage, "results"))
    results = spark.read.parquet(os.path.join(stage, "results"))

    if not group_cols:
        published = results.where(F.col("status").isin(dg.OK, dg.EMPTY)).select(
            "digest_date", F.lit(zone).alias("timezone"), "message_count", "link_count", "markdown", "model"
        )
        publishing.upsert_digests(tables, published)
        if export_folder:
            publishing.export_digest_text(published, export_folder)
    else:
        published = results.where(F.col("status") == dg.OK)
        versioned = published.withColumn("version", F.unix_micros(F.current_timestamp()))
        versioned.write.mode("append").parquet(tables.target("chat_digests"))
    return results.select(*group_cols, *DIGEST_COLUMNS)


def scheduled_digest(tables: Tables, as_of, summarizer, zone: str = DEFAULT_ZONE, **kwargs) -> DataFrame:
    """The scheduler's entry: digest the local day before ``as_of`` (an aware clock time)."""
    day = previous_local_day(as_of, zone)
    return run_daily_digests(tables, day, day, summarizer, zone=zone, **kwargs)


def dates_to_refresh(messages: DataFrame, digests: DataFrame, first, last, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Dates whose digest is missing, older than a stored message, or counts differently."""
    first, last = as_date(first), as_date(last)
    scoped = day_ops.in_local_days(messages, first, last, zone)
    per_day = scoped.groupBy(local_date(F.col("sent_at"), zone).alias("digest_date")).agg(
        F.count(F.lit(1)).alias("message_count"), F.max("imported_at").alias("_last_import")
    ).where(F.col("digest_date").between(F.lit(first), F.lit(last)))
    dig = digests.where(F.col("digest_date").between(F.lit(first), F.lit(last))).select(
        "digest_date", F.col("message_count").alias("digest_message_count"), "updated_at",
        F.lit(True).alias("_has_digest"),
    )
    d = per_day.join(dig, "digest_date", "full")
    n = F.coalesce("message_count", F.lit(0).cast("long"))
    has = F.coalesce("_has_digest", F.lit(False))
    reason = (
        F.when((n > 0) & ~has, F.lit("missing"))
        .when(has & F.coalesce(F.col("_last_import") > F.col("updated_at"), F.lit(False)), F.lit("late_messages"))
        .when(has & ~F.col("digest_message_count").eqNullSafe(n), F.lit("count_changed"))
    )
    return d.select("digest_date", reason.alias("reason"), n.alias("message_count"), "digest_message_count").where(
        F.col("reason").isNotNull()
    )
