"""Deleted messages stay away, and imports look keys up without shuffling stored ones.  All chats are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import rows
from daybook import jobs
from daybook.operators import ingest
from daybook.plans import importing, upkeep
from daybook.sources import schemas
from daybook.sources.tables import Tables
from daybook.streaming import incremental
from test_plans import plan_of

AT = "2026-07-12T09:00:00+00:00"


def landed(spark, folder, records, runs=(1, 2)):
    rows.raw(spark, records).write.mode("overwrite").parquet(os.path.join(folder, "raw_messages.parquet"))
    rows.runs(spark, runs).write.mode("overwrite").parquet(os.path.join(folder, "import_runs.parquet"))


def parents(plan: str, scan: str) -> list[str]:
    """The plan's steps that a scan's rows pass through, nearest first."""
    lines = plan.split("\n\n")[0].splitlines()
    at = next(i for i, line in enumerate(lines) if scan in line)
    depth, out = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            out.append(line)
    return out


@pytest.mark.parametrize("indexed", [False, True])
def test_deleted_messages_are_never_imported_again(spark, scratch, indexed):
    folder = os.path.join(scratch, "in")
    at = rows.utc(2026, 7, 12, 9)
    stored = [{"id": 1, "sent_at": at, "sender_id": 5, "text": "https://a.example/"}, {"id": 2, "sent_at": at, "sender_id": 6}]
    rows.messages(spark, stored).write.parquet(os.path.join(folder, "stored_messages.parquet"))
    spark.createDataFrame([(-100123, 1, "https://a.example/", at)], schemas.LINKS).write.parquet(os.path.join(folder, "stored_links.parquet"))
    # the deleted message lands again under another sender and with another text; a new one of the same sender lands too
    landed(spark, folder, [
        {"id": 1, "date": AT, "message": "again", "sender_id": 7}, {"id": 2, "date": AT, "message": "x", "sender_id": 6},
        {"id": 3, "date": AT, "message": "new", "sender_id": 5}, {"id": 1, "date": AT, "message": "once more", "sender_id": 5, "run_seq": 2},
    ])
    t = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))
    if indexed:
        upkeep.index_message_keys(t, 4)
    assert upkeep.delete_sender_messages(t, [5]).count() == 1
    for _ in range(2):
        summary = {r.run_seq: (r.new_count, r.existing_count) for r in importing.import_history(t).summary.collect()}
        assert {r.source_message_id for r in t.messages().collect()} == {2, 3}
        assert t.links().count() == 0
    assert summary == {1: (0, 3), 2: (0, 1)}
    layout = incremental.incremental_import(t, os.path.join(folder, "raw_messages.parquet"), os.path.join(scratch, "stream"))
    assert {r.source_message_id for r in incremental.imported_messages(t, layout).collect()} == {2, 3}
    # what an import added can be deleted as well, and another reader of the same folders sees all of it
    later = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))
    upkeep.delete_sender_messages(later, [5, 6])
    assert importing.import_history(later).added.count() == later.messages().count() == 0


def test_import_after_deletion_is_the_import_less_the_deleted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    columns = [c for c in schemas.MESSAGE_COLUMNS if c != "imported_at"]
    got = sorted(jobs.import_after_deletion(spark, folder).select(*columns).collect(), key=str)
    gone = spark.read.parquet(f"{folder}/stored_messages.parquet").where(F.col("sender_id").isin(jobs.DELETED_SENDERS))
    want = jobs.insert_messages(spark, folder).join(gone, schemas.MESSAGE_KEY, "left_anti").select(*columns)
    assert gone.count() > 0 and got == sorted(want.collect(), key=str)


def test_indexed_keys_are_not_shuffled_and_give_the_same_outcomes(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    plain = Tables.in_folder(spark, folder)
    t = Tables.in_folder(spark, folder, write_root=scratch)
    upkeep.index_message_keys(t, 5)
    raw = ingest.listed_rows(t.raw_messages(), t.import_runs())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ingest.classify_import(raw, t.known_keys(), t.key_buckets())
        plan = plan_of(found)
        assert sorted(found.collect(), key=str) == sorted(ingest.classify_import(raw, plain.known_keys()).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # from the scan of the index up to the join, keys are at most filtered and sorted
    above = parents(plan, "message_keys_")
    assert not any("Exchange" in step for step in above[: next(i for i, step in enumerate(above) if "Join" in step)])
    import_into = importing.import_history(t)
    assert import_into.added.join(t.known_keys(), schemas.MESSAGE_KEY, "left_anti").count() == 0


def test_stream_knows_what_other_imports_store(spark, scratch):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "stream")
    landed(spark, folder, [{"id": 1, "date": AT, "message": "x"}, {"id": 2, "date": AT, "message": "x"}])
    t = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))
    files = os.path.join(scratch, "files")
    rows.raw(spark, [{"id": 1, "date": AT, "message": "x"}]).write.mode("append").parquet(files)

    def streamed():
        layout = incremental.incremental_import(t, files, root)
        return sorted(r.source_message_id for r in spark.read.parquet(layout.messages).collect())

    assert streamed() == [1]
    importing.import_history(t)
    rows.raw(spark, [{"id": i, "date": AT, "message": "x", "source_seq": 9} for i in (1, 2, 3, 3)]).write.mode("append").parquet(files)
    assert streamed() == [1, 3]
    upkeep.compact_messages(t)
    rows.raw(spark, [{"id": i, "date": AT, "message": "x"} for i in (2, 3, 4)]).write.mode("append").parquet(files)
    assert streamed() == [1, 3, 4]


def test_rows_tied_but_for_their_sender(spark):
    tied = [{"id": 1, "date": AT, "message": "x", "source_seq": 1, "sender": {"first_name": n}} for n in ("Bea", None, "Ada")]
    none = spark.createDataFrame([], schemas.MESSAGE_KEYS)
    for order in (tied, tied[::-1]):
        for partitions in (1, 3):
            raw = rows.raw(spark, order).repartition(partitions)
            new = ingest.new_messages(ingest.classify_import(raw, none)).collect()
            assert [r.sender_display_name for r in new] == [None]
