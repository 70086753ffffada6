"""What reports say about a few messages, written out.  All chats, senders and digests are made up for the tests."""

import datetime as dt
import json

import pytest

import rows
from daybook import session
from daybook.operators import gaps, ingest, links, quality, runs, threads, versions
from daybook.plans.digests import dates_to_refresh
from daybook.sources import schemas
from daybook.sources.tables import scan_messages_between

ZONE, CHAT = "Europe/Moscow", -100123
AT = rows.utc(2026, 7, 12, 9)
LATE = rows.utc(2026, 7, 12, 22)  # 13 July in Moscow
DAY, NEXT = dt.date(2026, 7, 12), dt.date(2026, 7, 13)


@pytest.fixture(autouse=True)
def settings(spark):
    session.prepare(spark)


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_on_messages(spark):
    m = rows.messages(spark, [
        {"id": 1, "sent_at": AT, "sender_id": 5, "name": "Ada", "attachment_type": "photo"},
        {"id": 2, "sent_at": LATE, "sender_id": 5, "name": None, "reply_to": 1},
        {"id": 3, "sent_at": AT, "sender_id": None, "reply_to": 99, "chat": 7},
        {"id": 4, "sent_at": LATE, "sender_id": 5, "name": "Ada L.", "reply_to": 2, "chat": CHAT},
        {"id": 5, "sent_at": AT, "reply_to": 6}, {"id": 6, "sent_at": AT, "reply_to": 5},
    ])
    assert values(quality.attachment_mix_daily(m, ZONE)) == [(DAY, "photo", 1), (DAY, None, 3), (NEXT, None, 2)]
    assert [(r.source_message_id, r.reply_to_message_id) for r in quality.dangling_replies(m).collect()] == [(3, 99)]
    assert [(r.sender_id, r.display_name, r.messages, r.chats) for r in quality.sender_directory(m).collect()] == [(5, "Ada L.", 3, 1)]
    roots = {r.source_message_id: (r.root_message_id, r.depth) for r in threads.reply_thread_roots(m).collect()}
    assert roots == {1: (1, 0), 2: (1, 1), 3: (3, 0), 4: (1, 2), 5: (None, None), 6: (None, None)}
    between = scan_messages_between(m, AT, LATE)
    assert sorted(r.source_message_id for r in between.collect()) == [1, 3, 5, 6]  # the end is left out


def test_reports_on_links(spark):
    m = rows.messages(spark, [
        {"id": 1, "sent_at": AT, "text": "https://a.example/1 https://a.example/2 https://b.example/"},
        {"id": 2, "sent_at": rows.utc(2026, 7, 12, 8), "text": "https://a.example/1", "chat": 7}, {"id": 3, "sent_at": LATE, "text": "https://b.example/"},
    ])
    dated = links.dated_links(m, ZONE)
    assert values(links.link_hosts_daily(dated)) == [(DAY, "a.example", 3, 2, 2), (DAY, "b.example", 1, 1, 1), (NEXT, "b.example", 1, 1, 1)]
    assert values(links.link_hosts_by_chat(dated)) == [
        (CHAT, "a.example", 2, 1, DAY, DAY), (CHAT, "b.example", 2, 2, DAY, NEXT), (7, "a.example", 1, 1, DAY, DAY),
    ]
    assert values(links.top_links_per_day(dated, 2)) == [
        (DAY, 1, "https://a.example/1", 2, 2), (DAY, 2, "https://a.example/2", 1, 1), (NEXT, 1, "https://b.example/", 1, 1),
    ]
    seen = {r.url: (r.first_chat_id, r.first_message_id, r.messages, r.chats) for r in links.url_first_seen(dated).collect()}
    assert seen == {"https://a.example/1": (7, 2, 2, 2), "https://a.example/2": (CHAT, 1, 1, 1), "https://b.example/": (CHAT, 1, 2, 1)}


def test_reports_on_imports(spark):
    iso = "2026-07-12T09:00:00Z"
    raw = rows.raw(spark, [
        {"id": 1, "date": iso, "message": "changed"}, {"id": 2, "date": iso, "message": "same"}, {"id": 0, "date": iso, "message": "x"},
        {"id": 3, "date": "2026-07-12T09:00:00", "message": "x"}, {"id": 4, "date": iso, "message": "first"}, {"id": 4, "date": iso, "message": "second", "run_seq": 2},
    ])
    stored = rows.messages(spark, [{"id": 1, "sent_at": AT, "text": "old"}, {"id": 2, "sent_at": AT, "text": "same"}])
    table = rows.runs(spark, (1, 2), {2: "internal_error"})
    found = ingest.classify_import(raw, stored)
    assert values(quality.changed_resends(found, stored)) == [(CHAT, 1, 1, 1, "old", "changed"), (CHAT, 4, 2, 6, "first", "second")]
    assert values(runs.reject_reasons_by_run(found, table)) == [("run-1", "bad_message_id", 1), ("run-1", "no_timezone", 1)]
    assert [(r.run_seq, r.error_code, r.landed_rows) for r in runs.runs_to_retry(table, raw).collect()] == [(2, "internal_error", 1)]
    # ids 1, 2, 3 and 4 are known; 9 and 10 are missing before 11, and 9 was replied to
    more = rows.messages(spark, [{"id": 8, "sent_at": AT, "reply_to": 9}, {"id": 70_000, "sent_at": AT, "reply_to": 9}, {"id": 11, "sent_at": AT, "reply_to": 80_000}])
    assert values(gaps.missing_message_ranges(raw, more)) == [(CHAT, 12, 69_999, 69_988, 0), (CHAT, 5, 7, 3, 0), (CHAT, 9, 10, 2, 1)]


def test_audit_counts_each_broken_rule(spark):
    # every rule is broken on purpose
    m = rows.messages(spark, [{"id": 1, "sent_at": AT}, {"id": 1, "sent_at": AT}, {"id": 2, "sent_at": None}])
    url = "https://a.example/"
    lnk = spark.createDataFrame([(CHAT, 1, url, AT), (CHAT, 1, url, AT), (CHAT, 9, url, None)], schemas.LINKS)
    dig = spark.createDataFrame([("a", DAY, ZONE, -1, 0, "", "m", AT, AT), ("b", DAY, ZONE, 0, None, "", "m", AT, AT), ("c", NEXT, ZONE, 0, 0, "", "m", AT, AT)], schemas.DIGESTS)
    found = dict(quality.audit_constraints(m, lnk, dig, rows.runs(spark, (1, 2), {1: "internal_error", 2: "other"})).collect())
    assert found == {
        "messages_not_null": 1, "messages_unique": 2, "links_not_null": 1, "links_unique": 2, "links_orphan": 1,
        "digests_unique": 2, "digests_counts": 2, "runs_error_code": 1,
    }


def test_texts_in_force(spark):
    hour = dt.timedelta(hours=1)
    known = [(1, AT, "a"), (1, AT + 2 * hour, "b"), (1, AT + 4 * hour, "a"), (2, AT + 2 * hour, "x"), (3, AT, "old"), (3, AT, "kept")]
    frame = spark.createDataFrame([(CHAT, i, t, 1, n, AT, x) for n, (i, t, x) in enumerate(known)], "source_chat_id long, source_message_id long, known_at timestamp, run_seq long, source_seq long, sent_at timestamp, text string")
    table = spark.createDataFrame([(str(n), DAY, ZONE, 0, 0, "", "m", AT, AT + n * hour) for n in (-1, 1, 2)], schemas.DIGESTS)
    got = {(r.digest_id, r.source_message_id): (r.text, r.changed_since) for r in versions.digest_source_texts(table, frame).collect()}
    assert got == {("1", 1): ("a", False), ("1", 3): ("kept", False), ("2", 1): ("b", True), ("2", 2): ("x", False), ("2", 3): ("kept", False)}
