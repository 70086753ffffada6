"""Batch import idempotence, and streams that resume and replay without double counting."""

import glob
import os
import random
import shutil
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

import rows
from daybook import jobs, session
from daybook.operators import days as day_ops
from daybook.operators import ingest
from daybook.plans import importing
from daybook.sources import schemas
from daybook.sources.tables import Tables
from daybook.streaming import incremental
from test_deletion import parents
from test_plans import plan_of

KEY = ["source_chat_id", "source_message_id"]
COLS = [c for c in schemas.MESSAGE_COLUMNS if c != "imported_at"]


def _land(df, scratch, landing, name):
    """Write ``df`` as one Parquet file named ``name`` directly inside the landing folder."""
    tmp = os.path.join(scratch, "tmp-" + name)
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(landing, exist_ok=True)
    shutil.copy(glob.glob(os.path.join(tmp, "part-*.parquet"))[0], os.path.join(landing, name + ".parquet"))


def _sample(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "in")
    for name in ["raw_messages", "import_runs", "stored_messages", "stored_links", "stored_digests", "model_responses"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_second_import_adds_nothing(spark, data_root, scratch):
    folder = _sample(spark, data_root, scratch)
    t = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))
    first = importing.import_history(t)
    added = first.summary.agg(F.sum("new_count")).first()[0]
    after_first = t.messages().count()
    assert added > 0 and after_first == spark.read.parquet(os.path.join(folder, "stored_messages.parquet")).count() + added
    assert t.messages().groupBy(*KEY).count().where("count > 1").count() == 0
    second = importing.import_history(t)
    assert second.summary.agg(F.sum("new_count")).first()[0] == 0
    assert t.messages().count() == after_first
    latest = importing.latest_run_states(second.ledger)
    assert latest.join(second.summary.select("run_id", "status"), ["run_id", "status"]).count() == second.summary.count()


def test_stream_resumes_and_replays_to_the_batch_result(spark, data_root, scratch):
    folder = _sample(spark, data_root, scratch)
    raw = spark.read.parquet(os.path.join(folder, "raw_messages.parquet"))
    landing = os.path.join(scratch, "landing")
    # runs land in order, so each file holds a contiguous range of runs
    bounds = raw.approxQuantile("run_seq", [1 / 3, 2 / 3], 0.0)
    parts = [raw.where(F.col("run_seq") <= bounds[0]),
             raw.where((F.col("run_seq") > bounds[0]) & (F.col("run_seq") <= bounds[1])),
             raw.where(F.col("run_seq") > bounds[1])]
    t = Tables.in_folder(spark, folder)
    root = os.path.join(scratch, "stream")

    _land(parts[0], scratch, landing, "p0")
    incremental.incremental_import(t, landing, root, max_files=1)
    for i in (1, 2):
        _land(parts[i], scratch, landing, f"p{i}")
    incremental.incremental_import(t, landing, root, max_files=1)
    # forget that the last batch committed, as after a crash between its writes and its commit
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for stale in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, stale)):
            os.remove(os.path.join(commits, stale))
    incremental.incremental_import(t, landing, root, max_files=1)

    streamed = incremental.imported_messages(t, incremental.ImportStreamLayout(root))
    batch_t = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "batch"))
    batch = importing.import_history(batch_t)
    assert streamed.groupBy(*KEY).count().where("count > 1").count() == 0
    assert sorted(streamed.select(*COLS).collect()) == sorted(batch_t.messages().select(*COLS).collect())
    s_stream = sorted(incremental.stream_run_summaries(t, incremental.ImportStreamLayout(root)).collect())
    s_batch = sorted(batch.summary.select(*[c for c in incremental.stream_run_summaries(
        t, incremental.ImportStreamLayout(root)).columns]).collect())
    assert s_stream == s_batch


def test_streamed_counts_and_links(spark, data_root, scratch):
    folder = _sample(spark, data_root, scratch)
    msgs = spark.read.parquet(os.path.join(folder, "stored_messages.parquet"))
    landing = os.path.join(scratch, "landing")
    for i in range(2):
        _land(msgs.where(F.col("source_message_id") % 2 == i), scratch, landing, f"p{i}")
    root = os.path.join(scratch, "counts")
    got = incremental.streaming_daily_message_counts(spark, landing, root, max_files=1)
    from daybook.functions.days import local_date

    expect = msgs.groupBy(local_date(F.col("sent_at"), "Europe/Moscow").alias("local_date")).count()
    assert sorted(got.collect()) == sorted(expect.withColumnRenamed("count", "message_count").collect())

    t = Tables.in_folder(spark, folder)
    links = incremental.incremental_links(t, landing, os.path.join(scratch, "links"), max_files=1)
    assert links.groupBy("source_chat_id", "source_message_id", "url").count().where("count > 1").count() == 0
    assert links.count() >= t.links().count()


def test_replayed_import_keeps_one_quarantine_copy_and_one_state_per_step(spark, data_root, scratch):
    folder = _sample(spark, data_root, scratch)
    t = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))
    first = importing.import_history(t)
    rejects, states = importing.read_quarantine(t).count(), first.ledger.count()
    second = importing.import_history(t)
    assert importing.read_quarantine(t).count() == rejects
    assert second.ledger.count() == states
    assert second.ledger.groupBy("run_id", "state_seq").count().where("count > 1").count() == 0


def _landed_texts(spark, scratch, count):
    """Tables with made-up messages of random digits, which do not compress to less than half."""
    rng = random.Random(4)
    records = [{"id": i, "date": "2026-07-12T09:00:00Z", "message": f"{rng.getrandbits(2000):x}"} for i in range(1, count + 1)]
    rows.raw(spark, records).write.parquet(f"{scratch}/in/raw_messages.parquet")
    rows.runs(spark).write.parquet(f"{scratch}/in/import_runs.parquet")
    return Tables.in_folder(spark, f"{scratch}/in"), sum(len(r["message"]) for r in records)


def test_stream_writes_landed_texts_once_before_it_stores_them(spark, scratch):
    session.prepare(spark)
    t, size = _landed_texts(spark, scratch, 4000)

    def written():
        return sum(f.stat().st_size for root in (session.shared_root(spark), f"{scratch}/stream") for f in Path(root).rglob("*.parquet"))

    before = written()
    layout = incremental.incremental_import(t, f"{scratch}/in/raw_messages.parquet", f"{scratch}/stream")
    assert spark.read.parquet(layout.messages).count() == 4000
    assert written() - before < 1.4 * size


def test_batches_landed_without_outcomes_are_stored(spark, scratch, monkeypatch):
    t, _ = _landed_texts(spark, scratch, 3)
    source, root = f"{scratch}/in/raw_messages.parquet", f"{scratch}/stream"
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "_store_fresh_messages", lambda *_: None)
        layout = incremental.incremental_import(t, source, root)
    path = incremental.batch_path(layout.landed, 0)
    kept = spark.read.parquet(path).select(*schemas.RAW.fieldNames(), *KEY).collect()
    plain = spark.createDataFrame(kept, T.StructType([*schemas.RAW.fields, *schemas.MESSAGE_KEYS.fields]))
    plain.write.mode("overwrite").parquet(path)
    incremental.incremental_import(t, source, root)
    assert spark.read.parquet(layout.messages).count() == 3


def test_rows_arranged_by_key_are_classified_where_they_are(spark):
    keyed = ingest.judge(rows.raw(spark, [{"id": 1, "date": "2026-07-12T09:00:00Z", "message": "x"}])).drop("reject_reason", "_content")
    found = ingest.classify_import(keyed.repartition(3, *KEY), spark.createDataFrame([], schemas.MESSAGE_KEYS))
    assert sum(" Exchange" in step for step in parents(plan_of(found), "Scan ExistingRDD")) == 1
    assert [(r.source_message_id, r.outcome) for r in found.collect()] == [(1, "new")]


def test_refresh_caps_each_day_once(spark, data_root, monkeypatch):
    calls, capped = [], day_ops.capped_messages
    monkeypatch.setattr(day_ops, "capped_messages", lambda *a, **b: calls.append(1) or capped(*a, **b))
    assert jobs.refresh_digests_after_import(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert len(calls) == 1
