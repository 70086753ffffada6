"""What is rewritten, deleted or finished later holds for every later reader.  All chats are made up for the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

import rows
from daybook import jobs
from daybook.operators import runs as run_ops
from daybook.operators import threads
from daybook.plans import digests, importing, linking, upkeep
from daybook.plans.summarizers import CallableSummarizer, RecordedReplies
from daybook.sources import schemas
from daybook.sources.tables import Tables
from test_plans import plan_of

KEY = ["source_chat_id", "source_message_id"]


def tables(spark, folder, root):
    return Tables.in_folder(spark, folder, write_root=os.path.join(root, "out"))


def write(folder, **frames):
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_broken_off_import_is_finished_with_its_own_counts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    whole = importing.import_history(tables(spark, folder, os.path.join(scratch, "whole")))
    t = tables(spark, folder, os.path.join(scratch, "parts"))
    importing.store_new_messages(t, importing.begin_import(t))
    assert {r.status for r in importing.read_ledger(t).collect()} == {"running"}
    with pytest.raises(RuntimeError):
        upkeep.compact_messages(t)
    finished = importing.import_history(tables(spark, folder, os.path.join(scratch, "parts")))
    assert sorted(finished.summary.collect()) == sorted(whole.summary.collect())
    assert sorted(finished.ledger.collect(), key=str) == sorted(whole.ledger.collect(), key=str)
    assert t.messages().groupBy(*KEY).count().where("count > 1").count() == 0
    # a further import stores no second copy of anything
    rejects, states = (spark.read.parquet(t.target(n)).count() for n in ("quarantine", "import_ledger"))
    assert importing.import_history(t).summary.agg(F.sum("new_count")).first()[0] == 0
    assert (rejects, states) == tuple(spark.read.parquet(t.target(n)).count() for n in ("quarantine", "import_ledger"))


def test_compacted_messages_are_read_by_date_and_known_to_imports(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    t = tables(spark, folder, scratch)
    before = sorted(t.messages().collect(), key=str)
    compacted = upkeep.compact_messages(t)
    assert sorted(compacted.drop("sent_date").collect(), key=str) == before
    assert compacted.where("sent_date != to_date(sent_at)").count() == 0
    day = compacted.first().sent_date
    one = compacted.where(F.col("sent_date") == F.lit(day))
    assert "PartitionFilters: [isnotnull(sent_date" in one._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    added = importing.import_history(t).added
    assert added.join(compacted, KEY, "left_semi").count() == 0
    assert t.messages().count() == len(before) + added.count() == t.messages_by_date().count()
    assert t.messages().groupBy(*KEY).count().where("count > 1").count() == 0


def test_pruned_links_stay_away_and_later_links_are_seen(spark, scratch):
    at = rows.utc(2026, 7, 12, 9)
    message = rows.messages(spark, [{"id": 1, "sent_at": at, "text": "https://a.example/x"}])
    links = spark.createDataFrame([(-100123, 1, "https://b.example/", at), (-100123, 2, "https://c.example/", at)], schemas.LINKS)
    folder = write(os.path.join(scratch, "in"), stored_messages=message, stored_links=links)
    linking.prune_orphan_links(tables(spark, folder, scratch))
    later = tables(spark, folder, scratch)
    assert [r.url for r in later.links().collect()] == ["https://b.example/"]
    linking.store_links(later, links.limit(1).withColumn("url", F.lit("https://a.example/x")))
    assert {r.url for r in tables(spark, folder, scratch).links().collect()} == {"https://b.example/", "https://a.example/x"}


def test_deleted_senders_are_gone_with_their_links(spark, scratch):
    at = rows.utc(2026, 7, 12, 22)  # 13 July in Moscow
    message = rows.messages(spark, [
        {"id": 1, "sent_at": at, "sender_id": 5, "text": "https://a.example/"},
        {"id": 2, "sent_at": at, "sender_id": None, "text": "https://b.example/ and https://c.example/"},
        {"id": 3, "sent_at": rows.utc(2026, 7, 1), "sender_id": 5},
        {"id": 4, "sent_at": rows.utc(2026, 7, 5), "sender_id": 6},
    ])
    links = spark.createDataFrame([(-100123, 1, "https://a.example/", at), (-100123, 2, "https://b.example/", at)], schemas.LINKS)
    folder = write(os.path.join(scratch, "in"), stored_messages=message, stored_links=links)
    got = upkeep.delete_sender_messages(tables(spark, folder, scratch), [5])
    assert sorted(map(tuple, got.collect())) == [(dt.date(2026, 7, 1), 1, 0, 0, 0), (dt.date(2026, 7, 13), 1, 1, 1, 2)]
    later = tables(spark, folder, scratch)
    assert {r.source_message_id for r in later.messages().collect()} == {2, 4}
    assert [r.url for r in later.links().collect()] == ["https://b.example/"]
    assert upkeep.delete_sender_messages(later, [5]).count() == 0


def test_related_messages_share_a_group_within_their_chat(spark):
    at, next_day = rows.utc(2026, 7, 12, 9), rows.utc(2026, 7, 13, 9)
    url = "see https://a.example/x"
    message = rows.messages(spark, [
        {"id": 1, "sent_at": at}, {"id": 2, "sent_at": at, "reply_to": 1}, {"id": 3, "sent_at": at, "reply_to": 2, "text": url},
        {"id": 4, "sent_at": at, "text": url}, {"id": 5, "sent_at": next_day, "text": url}, {"id": 6, "sent_at": at, "reply_to": 6},
        {"id": 7, "sent_at": at, "reply_to": 99}, {"id": 8, "sent_at": at, "reply_to": 9}, {"id": 9, "sent_at": at, "reply_to": 8},
        {"id": 4, "chat": 7, "sent_at": at, "text": url, "reply_to": 1},
    ])
    got = {(r[0], r[1]): (r[2], r[3]) for r in threads.related_message_groups(message, "Europe/Moscow").collect()}
    chat = {i: got.pop((-100123, i)) for i in range(1, 10)}
    assert chat == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 2), 9: (8, 2)}
    assert got == {(7, 4): (4, 1)}


def test_run_durations(spark):
    finishes = spark.createDataFrame([(1, rows.utc(2026, 7, 12, 0, 0, 1, 500000)), (9, rows.utc(2026, 7, 12))], schemas.RUN_FINISHES)
    raw = rows.raw(spark, [{"run_seq": 1}, {"run_seq": 1}, {"run_seq": 9}])
    got = run_ops.import_run_durations(rows.runs(spark, (1, 2)), finishes, raw).collect()
    assert {(r.run_seq, r.duration_seconds, r.processed) for r in got} == {(1, 1.5, 2), (2, None, 0)}


def test_chat_digests_are_replaced_by_a_rerun(spark, data_root, scratch):
    t = tables(spark, os.path.join(data_root, "sf0.001"), scratch)
    for _ in range(2):
        done = digests.run_daily_digests(t, None, None, RecordedReplies(t.responses(), per_chat=True), group_cols=("source_chat_id",))
    assert t.chat_digests().count() == done.where("status = 'ok'").count()


def test_timed_out_calls_keep_their_slot(spark):
    running, most = [0], [0]

    def slow(request):
        running[0] += 1
        most[0] = max(most[0], running[0])
        time.sleep(0.5)
        running[0] -= 1
        return str(most[0])

    requests = spark.createDataFrame([(i, "{}") for i in range(6)], "k int, request string").coalesce(1)
    got = CallableSummarizer(slow, "m", max_concurrent=1, timeout=0.3).replies(requests, ["k"]).collect()
    assert len(got) == 6 and any(r.error_code for r in got)
    assert {r.response for r in got} <= {None, "1"}


def test_requests_after_a_hung_call_are_answered(spark):
    def answer(request):
        if request == "3":
            time.sleep(600)
        if request == "4":
            raise ValueError("made up for the test")
        if request == "5":
            os._exit(1)
        return "re: " + request

    requests = spark.createDataFrame([(i, str(i)) for i in range(8)], "k int, request string").coalesce(1)
    got = CallableSummarizer(answer, "m", max_concurrent=1, timeout=3).replies(requests, ["k"]).collect()
    assert {r.k: r.response for r in got} == {i: None if i in (3, 4, 5) else f"re: {i}" for i in range(8)}
    assert {r.k for r in got if r.error_code} == {3, 4, 5}


def test_digests_of_a_compacted_store_open_only_their_dates(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    plain = tables(spark, folder, os.path.join(scratch, "plain"))
    t = tables(spark, folder, scratch)
    upkeep.compact_messages(t)
    day = dt.date(2026, 4, 12)
    dates = spark.createDataFrame([(day,), (dt.date(2026, 3, 7),)], "digest_date date")
    for scope in ({"first": day, "last": day}, {"first": None, "last": None, "only_dates": dates}):
        counts, _ = digests.digest_inputs(t.messages_by_date(), **scope)
        assert sorted(counts.collect()) == sorted(digests.digest_inputs(plain.messages(), **scope)[0].collect())
        scans = [part for part in plan_of(counts).split("\n\n") if "stored_messages_rewritten" in part]
        assert scans and all("sent_date" in s.split("PartitionFilters: [")[1].splitlines()[0] for s in scans)


def test_jobs_over_the_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    resumed = jobs.resume_import(spark, folder)
    assert {r.status_at_stop for r in resumed.collect()} == {"running"}
    want = jobs.import_summary(spark, folder).select("run_seq", "run_id", "status", *run_ops.COUNTERS, "error_code")
    assert sorted(resumed.drop("status_at_stop").collect(), key=str) == sorted(want.collect(), key=str)
