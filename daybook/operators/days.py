"""Local days: bucketing, ordering, the 200-message cap and the 60,000-character budget.

Messages of a local day are ordered by ``sent_at``, then arrival (``run_seq``, ``source_seq``),
then the message key.  A digest sees the first 200; their texts are then kept until 60,000 code
points, the message crossing the limit cut to fit.  The cap runs as a window with a row limit,
which Spark plans as a per-partition top-200 before the shuffle, so a busy day ships at most 200
rows per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.days import check_zone, day_end, day_start, local_date, utc_bounds
from daybook.operators.ranking import number_within_groups

MAX_MESSAGES = 200
MAX_CHARACTERS = 60_000
DAY_ORDER = ["sent_at", "run_seq", "source_seq", "source_chat_id", "source_message_id"]
# Key buckets of the first round of the per-day cap.
TOP_K_BUCKETS = 64


def with_local_date(messages: DataFrame, zone: str, name: str = "local_date") -> DataFrame:
    check_zone(zone)
    return messages.withColumn(name, local_date(F.col("sent_at"), zone))


def in_local_days(messages: DataFrame, first: dt.date, last: dt.date, zone: str) -> DataFrame:
    """Messages whose local date lies in [first, last]; the UTC range is a pushed-down filter.

    Where messages carry ``sent_date``, by which a compacted store is laid out, other dates' folders stay closed.
    """
    start, end = utc_bounds(first, last, zone)
    if "sent_date" in messages.columns:
        messages = messages.where(F.col("sent_date").between(F.lit(start.date()), F.lit(end.date())))
    return messages.where((F.col("sent_at") >= F.lit(start)) & (F.col("sent_at") < F.lit(end)))


def on_local_dates(messages: DataFrame, days: list[dt.date], zone: str) -> DataFrame:
    """Messages of single local dates.

    A calendar has few dates however many messages there are, so they go into the plan as values, where they
    keep other dates' files from being read.
    """
    if not days:
        return messages.where(F.lit(False))
    near = {day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)}
    if "sent_date" in messages.columns:
        messages = messages.where(F.col("sent_date").isin(near))
    return in_local_days(messages, min(days), max(days), zone).where(local_date(F.col("sent_at"), zone).isin(days))


def bucket_local_days(messages: DataFrame, zone: str) -> DataFrame:
    """Each message with its local date and the UTC bounds of that day (23 to 25 hours long)."""
    d = with_local_date(messages, zone)
    return d.select(
        "source_chat_id",
        "source_message_id",
        "sent_at",
        "local_date",
        day_start(F.col("local_date"), zone).alias("day_start"),
        day_end(F.col("local_date"), zone).alias("day_end"),
    )


def order_day_messages(messages: DataFrame, zone: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every message of each local day with its 1-based rank; ranks are computed across tasks."""
    d = with_local_date(messages, zone).select(
        *group_cols, "local_date", "source_chat_id", "source_message_id", "sent_at", "run_seq", "source_seq"
    )
    ranked = number_within_groups(d, [*group_cols, "local_date"], DAY_ORDER, "msg_rank")
    return ranked.select(*group_cols, "local_date", "msg_rank", "source_chat_id", "source_message_id", "sent_at")


def first_messages_per_day(
    messages: DataFrame,
    zone: str,
    limit: int = MAX_MESSAGES,
    group_cols: tuple[str, ...] = (),
    buckets: int = TOP_K_BUCKETS,
) -> DataFrame:
    """The earliest ``limit`` messages of each local day; per chat when ``group_cols`` names it.

    ``group_cols`` is empty (all chats together) or ``("source_chat_id",)``.  The cap is taken in
    two rounds: the first ``limit`` per (day, key bucket), then the first ``limit`` per day.  Each
    round is a ranked window with a limit, which Spark plans as a per-task group limit before the
    shuffle, and the final round of a day meets at most ``buckets * limit`` rows however many
    tasks held that day.
    """
    d = with_local_date(messages, zone)
    bucket = F.pmod(F.xxhash64("source_chat_id", "source_message_id"), F.lit(buckets))
    w1 = Window.partitionBy(*group_cols, "local_date", "_bucket").orderBy(*DAY_ORDER)
    first_round = (
        d.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= limit)
        .drop("_r", "_bucket")
    )
    w = Window.partitionBy(*group_cols, "local_date").orderBy(*DAY_ORDER)
    ranked = first_round.withColumn("msg_rank", F.row_number().over(w).cast("long")).where(F.col("msg_rank") <= limit)
    return ranked.select("local_date", "msg_rank", "source_chat_id", "source_message_id", "sent_at", "text")


def apply_char_budget(
    first: DataFrame, budget: int = MAX_CHARACTERS, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Keep texts until ``budget`` code points per day; the crossing text is cut to fit.

    The window holds at most the capped rows of one day, so it is bounded by the message cap.
    """
    prior_w = (
        Window.partitionBy(*group_cols, "local_date")
        .orderBy("msg_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = F.coalesce(F.sum(F.length("text")).over(prior_w), F.lit(0))
    d = first.withColumn("_prior", prior).where(F.col("_prior") < budget)
    kept = F.substring(F.col("text"), F.lit(1), F.lit(budget) - F.col("_prior"))
    return d.withColumn("_kept", kept).select(
        "local_date",
        "msg_rank",
        "source_chat_id",
        "source_message_id",
        "sent_at",
        F.col("_kept").alias("text"),
        (F.length("_kept") < F.length("text")).alias("is_cut"),
    )


def capped_messages(
    messages: DataFrame,
    zone: str,
    group_cols: tuple[str, ...] = (),
    limit: int = MAX_MESSAGES,
    budget: int = MAX_CHARACTERS,
) -> DataFrame:
    """What a digest reads: the first ``limit`` messages of a day within the character budget."""
    return apply_char_budget(first_messages_per_day(messages, zone, limit, group_cols), budget, group_cols)


def date_spine(spark, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date of [first, last]; its size is fixed by the range, so it may broadcast."""
    if last < first:
        raise ValueError("the last date precedes the first")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("digest_date")
    )
