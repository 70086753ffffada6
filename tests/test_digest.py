"""Prompts, reply decoding, validation, summarizer calls and publishing."""

import datetime as dt
import json
import os
from daybook.plans import digests as digest_plan
from daybook.plans import publishing
from daybook.plans.summarizers import CallableSummarizer, RecordedReplies
from daybook.sources import schemas
from daybook.sources.tables import Tables
from rows import messages, utc

Z = "Europe/Moscow"
GOOD = "# Chat digest — {d}\n\n## Кратко\nx\n## Основные темы\ny\n## Полезные ссылки\nmessage 77\n"


def _tables(spark, scratch, msgs):
    folder = os.path.join(scratch, "in")
    msgs.write.parquet(os.path.join(folder, "stored_messages.parquet"))
    spark.createDataFrame([], schemas.LINKS).write.parquet(os.path.join(folder, "stored_links.parquet"))
    spark.createDataFrame([], schemas.DIGESTS).write.parquet(os.path.join(folder, "stored_digests.parquet"))
    return Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))


def test_daily_digests_with_a_callable_summarizer(spark, scratch):
    msgs = messages(spark, [{"sent_at": utc(2026, 7, 12, 9), "id": 77, "text": "look https://a.com/x"},
                            {"sent_at": utc(2026, 7, 13, 9), "id": 78, "text": "no links"}])
    t = _tables(spark, scratch, msgs)

    def summarize(request):
        body = json.loads(request)
        day = body["instructions"].split("— ")[1][:10]
        if day == "2026-07-13":
            raise RuntimeError("secret-token-123 made up for this test")
        return json.dumps({"output_text": GOOD.format(d=day)})

    res = {r.digest_date: r for r in digest_plan.run_daily_digests(
        t, "2026-07-11", "2026-07-13", CallableSummarizer(summarize, "m1", max_concurrent=2), Z,
        export_folder=os.path.join(scratch, "texts")).collect()}
    assert res[dt.date(2026, 7, 11)].status == "empty" and res[dt.date(2026, 7, 11)].model == "none"
    assert res[dt.date(2026, 7, 12)].status == "ok" and res[dt.date(2026, 7, 12)].link_count == 1
    assert res[dt.date(2026, 7, 13)].status == "llm_error" and res[dt.date(2026, 7, 13)].markdown is None
    assert t.links().count() == 1
    stored = {r.digest_date: r for r in t.digests().collect()}
    assert set(stored) == {dt.date(2026, 7, 11), dt.date(2026, 7, 12)}
    texts = {r.digest_date: r.content for r in publishing.read_digest_texts(spark, os.path.join(scratch, "texts")).collect()}
    assert texts[dt.date(2026, 7, 12)] == GOOD.format(d="2026-07-12")

    # a rerun replaces the content but keeps identity; a failure keeps the old digest
    first_id = stored[dt.date(2026, 7, 12)].digest_id
    calls = []

    def second(request):
        calls.append(1)
        day = json.loads(request)["instructions"].split("— ")[1][:10]
        return json.dumps({"output_text": GOOD.format(d=day) + "v2"}) if day == "2026-07-12" else "garbage"

    digest_plan.run_daily_digests(t, "2026-07-12", "2026-07-12", CallableSummarizer(second, "m2"), Z)
    again = {r.digest_date: r for r in t.digests().collect()}
    assert again[dt.date(2026, 7, 12)].digest_id == first_id and again[dt.date(2026, 7, 12)].model == "m2"
    digest_plan.run_daily_digests(t, "2026-07-12", "2026-07-12", CallableSummarizer(lambda r: json.dumps({"output_text": "bad"}), "m3"), Z)
    assert {r.digest_date: r.model for r in t.digests().collect()}[dt.date(2026, 7, 12)] == "m2"
    assert t.links().count() == 1


def test_recorded_replies_pick_latest_attempt(spark):
    d = dt.date(2026, 7, 12)
    rows = [(1, d, None, 1, "a", None, "r1"), (2, d, None, 2, "b", None, None), (3, d, 5, 9, "c", None, "chat"),
            (4, dt.date(2026, 7, 13), None, 1, "a", None, "x"), (5, dt.date(2026, 7, 13), None, 1, "z", None, "y")]
    replies = spark.createDataFrame(rows, schemas.RESPONSES)
    reqs = spark.createDataFrame([(d, "{}"), (dt.date(2026, 7, 13), "{}"), (dt.date(2026, 7, 14), "{}")],
                                 "digest_date date, request string")
    got = {r.digest_date: (r.response, r.error_code) for r in RecordedReplies(replies).replies(reqs, ["digest_date"]).collect()}
    assert got == {d: (None, "llm_error"), dt.date(2026, 7, 13): ("y", None), dt.date(2026, 7, 14): (None, "llm_error")}


def test_scheduled_run_rejects_naive_clocks_and_unknown_zones_before_writing(spark, scratch):
    import pytest

    msgs = messages(spark, [{"sent_at": utc(2026, 7, 12, 9), "text": "x"}])
    t = _tables(spark, scratch, msgs)
    summarizer = CallableSummarizer(lambda r: "{}", "m")
    with pytest.raises(ValueError):
        digest_plan.scheduled_digest(t, "2026-07-13T01:00:00", summarizer, Z)
    with pytest.raises(ValueError):
        digest_plan.scheduled_digest(t, "2026-07-13T01:00:00+00:00", summarizer, "Nowhere/Town")
    assert not os.path.exists(os.path.join(scratch, "out"))
    day = digest_plan.scheduled_digest(t, "2026-07-13T01:00:00+00:00", summarizer, Z).first()
    assert day.digest_date == dt.date(2026, 7, 12) and day.status == "llm_error"


def test_range_without_messages_publishes_only_empty_days(spark, scratch):
    msgs = messages(spark, [{"sent_at": utc(2026, 7, 12, 9), "text": "x"}])
    t = _tables(spark, scratch, msgs)
    def never(request):
        raise AssertionError("an empty day must not reach the summarizer")

    res = digest_plan.run_daily_digests(t, "2026-08-01", "2026-08-02", CallableSummarizer(never, "m"), Z).collect()
    # a call would have produced an llm_error row; only the two empty days come back
    assert sorted((r.digest_date.day, r.status, r.model) for r in res) == [(1, "empty", "none"), (2, "empty", "none")]
    assert t.links().count() == 0
    assert {r.digest_date for r in t.digests().collect()} == {dt.date(2026, 8, 1), dt.date(2026, 8, 2)}


def test_a_summarizer_call_over_its_time_limit_is_an_error(spark):
    import time

    def slow(request):
        time.sleep(5)
        return json.dumps({"output_text": "late"})

    reqs = spark.createDataFrame([(dt.date(2026, 7, 12), "{}")], "digest_date date, request string")
    row = CallableSummarizer(slow, "m", max_concurrent=1, timeout=0.5).replies(reqs, ["digest_date"]).first()
    assert (row.response, row.error_code) == (None, "llm_error")
