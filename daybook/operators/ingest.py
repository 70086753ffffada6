"""Import rules: normalize landed records, keep content, validate, and classify every row.

Every landed row of a listed run gets one outcome, tested in order: ``skipped`` (service record, or
null or empty text), ``error`` (a reject reason), then by message key ``existing`` (already stored,
or an accepted row earlier in (run_seq, source_seq) has the key) or ``new``.  The first accepted
occurrence of a key wins; text differences do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import profiles, timestamps
from daybook.sources.schemas import MESSAGE_KEY

NEW, EXISTING, SKIPPED, ERROR = "new", "existing", "skipped", "error"

# Why a line that holds no record is rejected.
UNREADABLE = "unreadable_line"

# Order of outcomes among rows that share a source position, used for progress checkpoints.
OUTCOME_ORDER = (NEW, EXISTING, SKIPPED, ERROR)

# Which of several rows landed at one source position is taken: the smallest in these columns, which are
# all that a stored message is made from.
CONTENT_ORDER = (
    "message", "date", "sender_id", "media_class", "reply_to_msg_id", "sender",
)


def normalize_messages(raw: DataFrame) -> DataFrame:
    """One normalized row per landed record: ids defaulted to 0, send time parsed, names derived."""
    return raw.select(
        "run_seq",
        "source_seq",
        F.coalesce("chat_id", F.lit(0).cast("long")).alias("source_chat_id"),
        F.coalesce("id", F.lit(0).cast("long")).alias("source_message_id"),
        timestamps.parse_aware(F.col("date")).alias("sent_at"),
        F.col("date").alias("date_text"),
        F.col("message").alias("text"),
        "sender_id",
        profiles.display_name(F.col("sender")).alias("sender_display_name"),
        profiles.attachment_type(F.col("media_class")).alias("attachment_type"),
        F.col("reply_to_msg_id").alias("reply_to_message_id"),
        profiles.is_service(F.col("record_class"), F.col("action")).alias("is_service"),
    )


def content_condition() -> F.Column:
    """Rows that carry content: not a service record, text neither null nor empty."""
    return ~profiles.is_service(F.col("record_class"), F.col("action")) & F.coalesce(
        F.col("message") != F.lit(""), F.lit(False)
    )


def filter_content_messages(raw: DataFrame) -> DataFrame:
    """Landed records with content; white-space-only text is content."""
    return raw.where(content_condition()).select("run_seq", "source_seq", "chat_id", "id", "date", "message")


def validate_messages(content: DataFrame) -> DataFrame:
    """Reject reason and UTC send time for content rows (null reason means accepted)."""
    reason = timestamps.reject_reason(F.col("id"), F.col("date"))
    return content.select(
        "run_seq",
        "source_seq",
        F.coalesce("chat_id", F.lit(0).cast("long")).alias("source_chat_id"),
        F.coalesce("id", F.lit(0).cast("long")).alias("source_message_id"),
        F.when(reason.isNull(), timestamps.parse_aware(F.col("date"))).alias("sent_at"),
        reason.alias("reject_reason"),
    )


def listed_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows whose run is listed in the runs table; rows of other runs are ignored."""
    return raw.join(runs.select("run_seq"), "run_seq", "left_semi")


def judge(raw: DataFrame) -> DataFrame:
    """Landed rows with their message key, whether they carry content (``_content``), and the reject reason of those that do.

    A row with content and no reject reason is accepted, whatever is stored.  Rows that have their message key
    already keep it, and with it any arrangement by key.
    """
    content = content_condition()
    keys = {} if set(MESSAGE_KEY) <= set(raw.columns) else dict(zip(MESSAGE_KEY, ("chat_id", "id")))
    return raw.select(
        "*",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(key) for key, c in keys.items()],
        F.when(content, timestamps.reject_reason(F.col("id"), F.col("date"))).alias("reject_reason"),
        content.alias("_content"),
    )


def classify_import(raw: DataFrame, known: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every landed row with its outcome, reject reason and the fields a stored message takes.

    ``known`` holds the message keys that are not to be stored again; repeated keys do no harm.  If it is
    bucketed by key, ``buckets`` deals the landed keys out likewise, and only they are shuffled.

    Rows are dealt out by key once.  In each key's rows the accepted one with the smallest (run_seq, source_seq) comes
    first, and of several at that position the first by content, so nothing depends on how rows happen to be
    partitioned or read.  It is ``new`` unless its key is known.  No row is filtered on the way, as a filter on
    fields that are parsed from text would parse them again.
    """
    judged = judge(raw).withColumn("_accepted", F.col("_content") & F.col("reject_reason").isNull())
    if buckets:
        judged = judged.repartition(buckets, *MESSAGE_KEY)
    same_key = Window.partitionBy(*MESSAGE_KEY).orderBy(F.desc("_accepted"), "run_seq", "source_seq", *CONTENT_ORDER)
    placed = judged.withColumn("_place", F.row_number().over(same_key)).alias("landed")
    stored = [F.col(key) == F.col(f"landed.{key}").outer() for key in MESSAGE_KEY]
    out = placed.withColumn("_known", known.where(stored[0] & stored[1]).exists())
    outcome = (
        F.when(~F.col("_content"), F.lit(SKIPPED))
        .when(F.col("reject_reason").isNotNull(), F.lit(ERROR))
        .when((F.col("_place") == 1) & ~F.col("_known"), F.lit(NEW))
        .otherwise(F.lit(EXISTING))
    )
    return out.select(
        *[c for c in raw.columns if c not in MESSAGE_KEY],
        *MESSAGE_KEY,
        outcome.alias("outcome"),
        "reject_reason",
        F.when(F.col("_accepted"), timestamps.parse_aware(F.col("date"))).alias("sent_at"),
        profiles.display_name(F.col("sender")).alias("sender_display_name"),
        profiles.attachment_type(F.col("media_class")).alias("attachment_type"),
    )


def unreadable_outcomes(classified: DataFrame, line: str) -> DataFrame:
    """Classified rows, with those that hold no record but a ``line`` as errors without an id or a key.

    The line itself takes the place of the message.
    """
    instead = {"message": F.col(line), "outcome": F.lit(ERROR), "reject_reason": F.lit(UNREADABLE)}
    instead |= {key: F.lit(None) for key in ("id", *MESSAGE_KEY)}
    broken = F.col(line).isNotNull()
    return classified.withColumns({c: F.when(broken, value).otherwise(F.col(c)) for c, value in instead.items()}).drop(line)


def new_messages(classified: DataFrame) -> DataFrame:
    """Stored-message rows for the ``new`` outcomes (``imported_at`` set by the writer)."""
    return classified.where(F.col("outcome") == NEW).select(
        "source_chat_id",
        "source_message_id",
        "sent_at",
        "sender_id",
        "sender_display_name",
        F.col("message").alias("text"),
        "attachment_type",
        F.col("reply_to_msg_id").alias("reply_to_message_id"),
        F.current_timestamp().alias("imported_at"),
        "run_seq",
        "source_seq",
    )
