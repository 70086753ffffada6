"""Small inline tables for tests; every chat, sender and text in them is made up for the tests."""

from __future__ import annotations

import datetime as dt

from daybook.sources import schemas


def raw(spark, records):
    """Raw records from dicts; missing fields are null, positions default to their order."""
    rows = []
    for i, r in enumerate(records):
        sender = r.get("sender")
        rows.append((
            r.get("chat_id", -100123), r.get("id"), r.get("date"), r.get("message"), r.get("sender_id"),
            None if sender is None else tuple(sender.get(k) for k in ("first_name", "last_name", "title", "username")),
            r.get("media_class"), r.get("reply_to_msg_id"), r.get("action"), r.get("record_class", "Message"),
            r.get("run_seq", 1), r.get("source_seq", i + 1),
        ))
    return spark.createDataFrame(rows, schemas.RAW)


def runs(spark, seqs=(1,), fatal=None):
    rows = [(s, f"run-{s}", "@chat", dt.datetime(2026, 7, 12, tzinfo=dt.UTC), (fatal or {}).get(s)) for s in seqs]
    return spark.createDataFrame(rows, schemas.IMPORT_RUNS)


def messages(spark, records):
    rows = []
    for i, r in enumerate(records):
        rows.append((
            r.get("chat", -100123), r.get("id", i + 1), r["sent_at"], r.get("sender_id"), r.get("name"),
            r.get("text", "x"), r.get("attachment_type"), r.get("reply_to"),
            r.get("imported_at", dt.datetime(2026, 7, 13, tzinfo=dt.UTC)), r.get("run_seq", 1), r.get("source_seq", i + 1),
        ))
    return spark.createDataFrame(rows, schemas.MESSAGES)


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.UTC)
