"""Restartable streams over landed and stored files.

Each stream reads files with a declared schema and processes them in micro-batches through
``foreachBatch``.  Every write of a batch goes to a location keyed by its batch id and replaces
what a previous attempt of the same batch wrote, and a batch only ever reads what earlier batches
wrote, so a batch replayed after a stop stores nothing twice and leaves every counter unchanged.
There is no watermark: late rows are always accepted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.days import DEFAULT_ZONE, local_date
from daybook.operators import ingest, links as link_ops, runs as run_ops
from daybook.plans.importing import quarantine_rows
from daybook.session import staged
from daybook.sources import schemas
from daybook.sources.files import exists, finished, is_file, subfolders
from daybook.sources.tables import Tables


def _earlier(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` under ``folder/batch_id=N``."""
    if not exists(folder):
        return None
    # a declared schema, as a stop within the first batch leaves a folder without any finished file
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(folder)
    return df.where(F.col("batch_id") < batch_id).select([f.name for f in schema.fields])


def batch_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch_id={batch_id}")


def stream_files(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet data; ``source`` is a folder or a single file."""
    # no file is too old to import: late files are always processed
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def run_stream(stream: DataFrame, handler, checkpoint: str):
    """Process all that has landed since the checkpoint, batch by batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


@dataclass
class ImportStreamLayout:
    """Where the import stream keeps its state and output, all under one shared folder."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("checkpoint", "landed", "keys", "key_state", "fresh", "messages", "quarantine", "counters", "fed"):
            return os.path.join(self.root, name)
        raise AttributeError(name)


_LANDED = T.StructType([
    *schemas.RAW.fields, *schemas.MESSAGE_KEYS.fields, T.StructField("outcome", T.StringType()), T.StructField("batch_id", T.LongType())
])
_KEYS = T.StructType([*schemas.MESSAGE_KEYS.fields, T.StructField("batch_id", T.LongType())])


def _batches(folder: str) -> list[int]:
    """Numbers of the complete batches in a folder, in order."""
    numbers = [int(n.removeprefix("batch_id=")) for n in subfolders(folder) if n.startswith("batch_id=")]
    return sorted(n for n in numbers if finished(batch_path(folder, n)))


def _feed_stored_keys(tables: Tables, layout: ImportStreamLayout) -> int:
    """Hand over the keys of what other imports stored since the last call; returns the lowest number used for them.

    The store consists of a snapshot or its latest rewrite, and one folder for each import since.
    """
    copy = tables.rewritten("stored_messages") or "snapshot"
    parts = {os.path.basename(copy): tables.messages().select(*schemas.MESSAGE_KEY).unionByName(tables.deleted_keys())}
    if tables.write_root:
        target = tables.target("stored_messages")
        for label in subfolders(target):
            parts[f"{os.path.basename(copy)}-{label}"] = tables.spark.read.schema(schemas.MESSAGES).parquet(os.path.join(target, label))
    known = {n for n in subfolders(layout.fed) if finished(os.path.join(layout.fed, n))}
    if os.path.basename(copy) not in known:
        # the whole table holds what its parts hold
        whole = next(iter(parts))
        fed, names = [parts[whole]], list(parts)
    else:
        names = [n for n in parts if n not in known]
        fed = [parts[n] for n in names]
    lowest = min([0, *_batches(layout.keys)])
    for keys in fed:
        lowest -= 1
        keys.select(*schemas.MESSAGE_KEY).write.mode("overwrite").parquet(batch_path(layout.keys, lowest))
    for name in names:
        tables.spark.createDataFrame([], schemas.MESSAGE_KEYS).write.mode("overwrite").parquet(os.path.join(layout.fed, name))
    return lowest


def _find_fresh_keys(spark: SparkSession, layout: ImportStreamLayout) -> None:
    """Pass landed keys through the key state, which lets each key through once, the first time it comes."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        # negative numbers mark keys that are stored already
        rows = batch.where("batch_id >= 0").withColumnRenamed("batch_id", "landed_in")
        rows.write.mode("overwrite").parquet(batch_path(layout.fresh, batch_id))

    run_stream(stream_files(spark, layout.keys, _KEYS).dropDuplicates(schemas.MESSAGE_KEY), keep, layout.key_state)


def _store_fresh_messages(tables: Tables, layout: ImportStreamLayout, since: int = 0) -> None:
    """Store the first accepted row of every fresh key among the batches that landed since the last call.

    They are written at once under the number of the last of them, so a stop midway stores none.  Keys that were fed
    from number ``since`` on came together with landed ones, so they are taken out here.
    """
    spark = tables.spark
    last = max(_batches(layout.messages), default=-1)
    waiting = [n for n in _batches(layout.keys) if n > last]
    if not waiting:
        return
    fresh = spark.read.schema("source_chat_id long, source_message_id long, landed_in long").parquet(layout.fresh)
    fresh = fresh.where(F.col("landed_in") > last).select(*schemas.MESSAGE_KEY)
    if since:
        fresh = fresh.join(spark.read.schema(_KEYS).parquet(layout.keys).where(F.col("batch_id").between(since, -1)), schemas.MESSAGE_KEY, "left_anti")
    landed = spark.read.schema(_LANDED).parquet(layout.landed).where(F.col("batch_id") > last)
    # batches that an earlier version landed hold accepted rows only, without an outcome
    accepted = landed.where(F.coalesce("outcome", F.lit(ingest.EXISTING)) == ingest.EXISTING)
    # with their keys, rows stay arranged as the join left them
    rows = accepted.join(fresh, schemas.MESSAGE_KEY, "left_semi").select(*schemas.RAW.fieldNames(), *schemas.MESSAGE_KEY)
    nothing = spark.createDataFrame([], schemas.MESSAGE_KEYS)
    new = ingest.new_messages(ingest.classify_import(rows, nothing))
    new.write.mode("overwrite").parquet(batch_path(layout.messages, waiting[-1]))


def incremental_import(tables: Tables, source: str, root: str, max_files: int | None = None) -> ImportStreamLayout:
    """Import landed files as a stream into ``root``; restart with the same ``root`` to resume.

    Which keys are known is kept as the state of a stream of its own, so a batch looks up its own keys only.
    That state is given the stored and the deleted keys once, and later those of other imports.
    """
    spark = tables.spark
    layout = ImportStreamLayout(root)
    runs_df = tables.import_runs()

    def land(batch: DataFrame, batch_id: int) -> None:
        judged = ingest.judge(ingest.listed_rows(batch, runs_df))
        accepted = F.col("_content") & F.col("reject_reason").isNull()
        state = F.when(~F.col("_content"), ingest.SKIPPED).when(~accepted, ingest.ERROR).otherwise(ingest.EXISTING)
        rows = staged(judged.withColumn("outcome", state), "landed-rows", batch_path(layout.landed, batch_id))
        quarantine_rows(rows).write.mode("overwrite").parquet(batch_path(layout.quarantine, batch_id))
        counts = rows.groupBy("run_seq").agg(
            F.count(F.lit(1)).alias("processed"),
            *[F.count_if(F.col("outcome") == o).alias(c) for o, c in zip(ingest.OUTCOME_ORDER, run_ops.COUNTERS[1:])],
        )
        counts.write.mode("overwrite").parquet(batch_path(layout.counters, batch_id))
        # last, as a batch counts as landed once its keys are there
        rows.where(accepted).select(*schemas.MESSAGE_KEY).distinct().write.mode("overwrite").parquet(batch_path(layout.keys, batch_id))

    before = min([0, *_batches(layout.keys)])
    lowest = _feed_stored_keys(tables, layout)
    _find_fresh_keys(spark, layout)
    _store_fresh_messages(tables, layout, lowest if lowest < before else 0)
    run_stream(stream_files(spark, source, schemas.RAW, max_files), land, layout.checkpoint)
    _find_fresh_keys(spark, layout)
    _store_fresh_messages(tables, layout)
    return layout


def imported_messages(tables: Tables, layout: ImportStreamLayout) -> DataFrame:
    """The stored messages table after the stream: the snapshot plus every batch's new rows."""
    spark = tables.spark
    base = tables.messages()
    if not exists(layout.messages):
        return base
    added = spark.read.schema(schemas.MESSAGES).parquet(layout.messages).select(*schemas.MESSAGE_COLUMNS)
    return base.unionByName(added)


def stream_run_summaries(tables: Tables, layout: ImportStreamLayout) -> DataFrame:
    """Per-run summaries summed over batches; a replayed batch replaced its own counters.

    Batches count accepted rows as existing; those that were stored are moved to the new ones here.
    """
    runs_df = tables.import_runs()
    spark = tables.spark
    if exists(layout.counters):
        c = spark.read.parquet(layout.counters).groupBy("run_seq").agg(
            *[F.sum(col).cast("long").alias(col) for col in run_ops.COUNTERS]
        )
    else:
        c = spark.createDataFrame([], "run_seq long, " + ", ".join(f"{x} long" for x in run_ops.COUNTERS))
    if exists(layout.messages):
        added = spark.read.schema(schemas.MESSAGES).parquet(layout.messages).groupBy("run_seq").agg(F.count(F.lit(1)).alias("_added"))
        n = F.coalesce("_added", F.lit(0))
        c = c.join(added, "run_seq", "left").withColumns({"new_count": F.col("new_count") + n, "existing_count": F.col("existing_count") - n})
    d = runs_df.join(c, "run_seq", "left").fillna(0, subset=run_ops.COUNTERS)
    status = (
        F.when(F.col("fatal_error_code").isNotNull(), F.lit("failed"))
        .when(F.col("error_count") > 0, F.lit("partial"))
        .otherwise(F.lit("success"))
    )
    return d.select("run_id", "source_chat_ref", *run_ops.COUNTERS, status.alias("status"),
                    F.col("fatal_error_code").alias("error_code"))


def incremental_links(tables: Tables, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Extract links from a stream of stored messages and append the absent ones.

    Returns the links table after the stream: the stored links plus every batch's additions.
    """
    spark = tables.spark
    out = os.path.join(root, "links")
    base = tables.links()

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier(spark, out, batch_id, schemas.LINKS)
        known = base if earlier is None else base.unionByName(earlier)
        fresh = link_ops.insert_absent_links(known, link_ops.extract_message_links(batch))
        fresh.select(*schemas.LINK_COLUMNS).write.mode("overwrite").parquet(batch_path(out, batch_id))

    run_stream(stream_files(spark, source, schemas.MESSAGES, max_files), handle, os.path.join(root, "checkpoint"))
    if not exists(out):
        return base
    return base.unionByName(spark.read.parquet(out).select(*schemas.LINK_COLUMNS))


def streaming_daily_message_counts(
    spark: SparkSession, source: str, root: str, zone: str = DEFAULT_ZONE, max_files: int | None = None
) -> DataFrame:
    """Running message counts per local day from a stream of stored messages.

    The count per day lives in the stream's state store; each batch publishes the days whose
    count changed.  The published table's latest value per day is the current count.
    """
    out = os.path.join(root, "counts")
    counts = stream_files(spark, source, schemas.MESSAGES, max_files).groupBy(
        local_date(F.col("sent_at"), zone).alias("local_date")
    ).agg(F.count(F.lit(1)).alias("message_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out, batch_id))

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    published = spark.read.parquet(out)
    return published.groupBy("local_date").agg(
        F.max_by("message_count", "batch_id").cast("long").alias("message_count")
    )
