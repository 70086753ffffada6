"""Explicit schemas: nothing is inferred from landed data."""

from __future__ import annotations

from pyspark.sql import types as T

SENDER = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("username", T.StringType()),
    ]
)

# A landed source record, as a chat export delivers it.
RAW = T.StructType(
    [
        T.StructField("chat_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("sender", SENDER),
        T.StructField("media_class", T.StringType()),
        T.StructField("reply_to_msg_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("record_class", T.StringType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("source_seq", T.LongType()),
    ]
)

IMPORT_RUNS = T.StructType(
    [
        T.StructField("run_seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_chat_ref", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("fatal_error_code", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("source_chat_id", T.LongType()),
        T.StructField("source_message_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("sender_display_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("attachment_type", T.StringType()),
        T.StructField("reply_to_message_id", T.LongType()),
        T.StructField("imported_at", T.TimestampType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("source_seq", T.LongType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

LINKS = T.StructType(
    [
        T.StructField("source_chat_id", T.LongType()),
        T.StructField("source_message_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
LINK_COLUMNS = [f.name for f in LINKS.fields]

DIGESTS = T.StructType(
    [
        T.StructField("digest_id", T.StringType()),
        T.StructField("digest_date", T.DateType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("link_count", T.LongType()),
        T.StructField("markdown", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
DIGEST_COLUMNS = [f.name for f in DIGESTS.fields]

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("digest_date", T.DateType()),
        T.StructField("source_chat_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("response", T.StringType()),
    ]
)

MESSAGE_KEY = ["source_chat_id", "source_message_id"]
MESSAGE_KEYS = T.StructType([f for f in MESSAGES.fields if f.name in MESSAGE_KEY])
LINK_KEY = ["source_chat_id", "source_message_id", "url"]

FATAL_ERROR_CODES = (
    "telegram_auth_error",
    "telegram_access_error",
    "telegram_rate_limit_error",
    "telegram_connection_error",
    "database_error",
    "internal_error",
)

PUBLIC_SUFFIXES = T.StructType([T.StructField("rule", T.StringType())])

RUN_FINISHES = T.StructType([T.StructField("run_seq", T.LongType()), T.StructField("finished_at", T.TimestampType())])
