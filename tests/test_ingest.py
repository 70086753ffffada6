"""Normalizing, validating and classifying landed records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions import profiles, timestamps
from daybook.operators import ingest, runs as run_ops
from daybook.sources import schemas
from rows import messages, raw, runs, utc

T = "2026-07-12T12:00:00+00:00"


def _outcomes(spark, records, stored=None, run_seqs=(1,)):
    stored_df = messages(spark, stored or [])
    c = ingest.classify_import(ingest.listed_rows(raw(spark, records), runs(spark, run_seqs)), stored_df)
    return {(r.run_seq, r.source_seq): (r.outcome, r.reject_reason) for r in c.collect()}, c


def test_two_valid_messages_are_new(spark):
    out, c = _outcomes(spark, [
        {"id": 1, "date": T, "message": "hello", "sender_id": 42, "sender": {"first_name": "Ann"}},
        {"id": 2, "date": T, "message": "photo", "media_class": "MessageMediaPhoto", "reply_to_msg_id": 1},
    ])
    assert [v[0] for v in out.values()] == ["new", "new"]
    new = ingest.new_messages(c).orderBy("source_message_id").collect()
    assert new[1].attachment_type == "photo" and new[1].reply_to_message_id == 1 and new[1].sender_id is None
    assert new[0].sender_display_name == "Ann" and new[0].sent_at == dt.datetime(2026, 7, 12, 12, 0)


def test_order_of_tests(spark):
    out, _ = _outcomes(spark, [
        {"id": 1, "date": T, "message": "stored"},
        {"id": 2, "date": T, "message": None},
        {"id": 3, "date": T, "message": "x", "record_class": "MessageService", "action": "MessageActionPinMessage"},
        {"id": 0, "date": T, "message": "x", "record_class": "MessageService"},
        {"id": 0, "date": T, "message": "x"},
        {"id": 7, "date": T, "message": " "},
        {"id": 8, "date": "2026-07-12T12:00:00", "message": "naive"},
        {"id": 9, "date": "вчера", "message": "bad"},
        {"id": 10, "date": T, "message": ""},
        {"id": 11, "date": T, "message": "x", "record_class": None, "action": "MessageActionChatAddUser"},
    ], stored=[{"id": 1, "sent_at": utc(2026, 7, 12, 12)}])
    assert [out[(1, i)] for i in range(1, 11)] == [
        ("existing", None), ("skipped", None), ("skipped", None), ("skipped", None),
        ("error", "bad_message_id"), ("new", None), ("error", "no_timezone"), ("error", "bad_timestamp"),
        ("skipped", None), ("skipped", None),
    ]


def test_first_accepted_occurrence_wins(spark):
    out, c = _outcomes(spark, [
        {"id": 5, "date": "bad", "message": "rejected first"},
        {"id": 5, "date": T, "message": "first text"},
        {"id": 5, "date": T, "message": "edited text"},
        {"id": 6, "date": T, "message": "copy", "source_seq": 9},
        {"id": 6, "date": T, "message": "copy", "source_seq": 9},
        {"id": 5, "date": T, "message": "earlier run", "run_seq": 2, "source_seq": 1},
    ], run_seqs=(1, 2))
    assert out[(1, 1)][0] == "error" and out[(1, 2)][0] == "new" and out[(1, 3)][0] == "existing"
    assert out[(2, 1)][0] == "existing"
    sixes = [r.outcome for r in c.where("source_message_id = 6").collect()]
    assert sorted(sixes) == ["existing", "new"]
    assert ingest.new_messages(c).where("source_message_id = 5").first().text == "first text"


def test_missing_chat_is_zero_and_accepted(spark):
    out, c = _outcomes(spark, [{"chat_id": None, "id": 3, "date": T, "message": "m"}])
    assert out[(1, 1)][0] == "new" and c.first().source_chat_id == 0


def test_unlisted_runs_are_ignored(spark):
    out, _ = _outcomes(spark, [{"id": 1, "date": T, "message": "m", "run_seq": 5}], run_seqs=(1,))
    assert out == {}


@pytest.mark.parametrize("text,expected", [
    ("2026-03-05T20:12:44+03:00", dt.datetime(2026, 3, 5, 17, 12, 44)),
    ("2026-03-05T17:12:44Z", dt.datetime(2026, 3, 5, 17, 12, 44)),
    ("2026-03-05T17:12:44.5-04:00", dt.datetime(2026, 3, 5, 21, 12, 44, 500000)),
    ("2026-03-05T17:12:44.123456+05:30", dt.datetime(2026, 3, 5, 11, 42, 44, 123456)),
    ("2026-03-05T01:00:00+23:59", dt.datetime(2026, 3, 4, 1, 1)),
    ("2026-02-29T00:00:00+00:00", None),
    ("2026-13-05T17:12:44+00:00", None),
    ("2026-03-05T24:00:00+00:00", None),
    ("2026-03-05T17:12:60+00:00", None),
    ("2026-03-05T17:12:44+24:00", None),
    ("2026-03-05T17:12:44.1234567+00:00", None),
    ("2026-03-05 17:12:44+00:00", None),
    ("", None),
    (None, None),
])
def test_send_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(timestamps.parse_aware(F.col("d")).alias("t")).first().t == expected


def test_reject_reasons(spark):
    df = spark.createDataFrame([(1, "2026-03-05T17:12:44"), (1, "2026-03-05T17:12:44.12"), (0, "x"),
                                (None, T), (1, "2026-13-01T00:00:00"), (1, None), (1, T)], "id long, d string")
    got = [r.r for r in df.select(timestamps.reject_reason(F.col("id"), F.col("d")).alias("r")).collect()]
    assert got == ["no_timezone", "no_timezone", "bad_message_id", "bad_message_id", "no_timezone", "bad_timestamp", None]


def test_names_and_attachments(spark):
    df = spark.createDataFrame(
        [(("Ann", "Lee", None, None), "MessageMediaPhoto"), (("Ann", None, None, None), "MessageMediaWebPage"),
         (("", "", "Channel", "u"), "MessageMediaEmpty"), (("", "", None, "u"), "MessageMedia"),
         ((" ", None, None, None), "MessageMediaGeoLive"), (None, None), ((None, None, None, None), "Other")],
        "sender struct<first_name:string,last_name:string,title:string,username:string>, m string")
    got = [(r.n, r.a) for r in df.select(profiles.display_name(F.col("sender")).alias("n"),
                                         profiles.attachment_type(F.col("m")).alias("a")).collect()]
    assert got == [("Ann Lee", "photo"), ("Ann", "web_page"), ("Channel", None), ("u", "unknown"),
                   (" ", "geo_live"), (None, None), (None, "other")]


def test_checkpoints(spark):
    _, c = _outcomes(spark, [
        {"id": 1, "date": T, "message": "a"}, {"id": 2, "date": T, "message": None}, {"id": 3, "date": T, "message": "b"},
    ])
    cps = run_ops.import_checkpoints(c, runs(spark), interval=2).collect()
    assert [(r.checkpoint, r.processed, r.new_count, r.skipped_count) for r in cps] == [(1, 2, 1, 1)]
    with pytest.raises(ValueError):
        run_ops.import_checkpoints(c, runs(spark), interval=0)


def test_summary_status_and_empty_runs(spark):
    _, c = _outcomes(spark, [
        {"id": 1, "date": T, "message": "a"}, {"id": 0, "date": T, "message": "bad"},
    ], run_seqs=(1, 2, 3))
    s = {r.run_seq: r for r in run_ops.import_summary(c, runs(spark, (1, 2, 3), {3: "telegram_connection_error"})).collect()}
    assert (s[1].status, s[1].processed, s[1].error_count, s[1].consistent) == ("partial", 2, 1, True)
    assert (s[2].status, s[2].processed) == ("success", 0)
    assert (s[3].status, s[3].error_code) == ("failed", "telegram_connection_error")


def test_scan_history_reads_json_lines_with_the_declared_schema(spark, scratch):
    import json
    import os

    from daybook.sources.tables import scan_history

    path = os.path.join(scratch, "landed.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        # records made up for the test; the second lacks most fields
        f.write(json.dumps({"chat_id": -1, "id": 5, "date": " 2026-07-12T12:00:00Z", "message": "  hi ",
                            "sender": {"first_name": "Ann"}, "run_seq": 1, "source_seq": 1}) + "\n")
        f.write(json.dumps({"run_seq": 1, "source_seq": 2}) + "\n")
    rows = scan_history(spark, [path], fmt="json").orderBy("source_seq").collect()
    assert rows[0].date == " 2026-07-12T12:00:00Z" and rows[0].message == "  hi " and rows[0].sender.first_name == "Ann"
    assert rows[1].chat_id is None and rows[1].sender is None and rows[1].record_class is None


def test_classification_does_not_depend_on_partitioning(spark, data_root):
    import os

    import daybook.jobs as jobs

    folder = os.path.join(data_root, "sf0.001")
    a = sorted(jobs.classify_import(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(jobs.classify_import(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_a_hot_key_gets_exactly_one_new_row(spark):
    # one key re-sent 2,000 times over 20 runs, plus a few ordinary keys
    records = [{"id": 1, "date": T, "message": f"v{i}", "run_seq": 20 - i % 20, "source_seq": 1000 + i} for i in range(2000)]
    records += [{"id": 100 + i, "date": T, "message": "other", "run_seq": 1, "source_seq": i + 1} for i in range(20)]
    out, c = _outcomes(spark, records, run_seqs=tuple(range(1, 21)))
    hot = c.where("source_message_id = 1")
    assert hot.where("outcome = 'new'").count() == 1 and hot.where("outcome = 'existing'").count() == 1999
    winner = hot.where("outcome = 'new'").first()
    assert (winner.run_seq, winner.source_seq) == (1, 1019)
    assert c.where("source_message_id >= 100 and outcome = 'new'").count() == 20


def test_repeated_rows_and_rows_without_ids(spark):
    records = [
        {"id": None, "date": T, "message": "no id"},
        {"id": None, "date": T, "message": "no id"},
        {"id": 5, "date": T, "message": "b", "source_seq": 7},
        {"id": 5, "date": T, "message": "a", "source_seq": 7},
        {"id": 5, "date": T, "message": None, "source_seq": 7},
        {"id": 6, "date": T, "message": "x", "chat_id": None},
        {"id": 6, "date": T, "message": "x", "chat_id": None},
        {"id": 7, "date": T, "message": "x"},
    ]
    known = spark.createDataFrame([(-100123, 7), (-100123, 7), (None, 6), (0, None)], schemas.MESSAGE_KEYS)
    found = ingest.classify_import(raw(spark, records), known)
    assert sorted((r.source_chat_id, r.source_message_id, str(r.message), r.outcome) for r in found.collect()) == [
        (-100123, 0, "no id", "error"), (-100123, 0, "no id", "error"),
        (-100123, 5, "None", "skipped"), (-100123, 5, "a", "new"), (-100123, 5, "b", "existing"),
        (-100123, 7, "x", "existing"), (0, 6, "x", "existing"), (0, 6, "x", "new"),
    ]
