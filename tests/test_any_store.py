"""Imports give the same result however joins are planned, and on stores that only Spark can reach."""

import os

import pytest
from pyspark.sql import functions as F

from daybook.plans import importing
from daybook.sources.tables import Tables
from daybook.streaming import incremental

NEW_AT_FULL_SAMPLE = 39_443


@pytest.fixture()
def shuffled_joins(spark):
    """Every join shuffles, over more partitions than cores, and adaptive execution may merge them."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_import_without_broadcasts_stores_every_new_message(spark, data_root, scratch, shuffled_joins):
    tables = Tables.in_folder(spark, os.path.join(data_root, "sf0.1"), write_root=scratch)
    result = importing.import_history(tables)
    assert result.outcomes.where("outcome = 'new'").count() == NEW_AT_FULL_SAMPLE
    assert result.added.count() == NEW_AT_FULL_SAMPLE


@pytest.fixture()
def remote(spark, scratch):
    """A folder named by an address that plain file functions cannot open."""
    # an address may hold no underscores
    name = os.path.basename(scratch).replace("_", "-")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(f"fs.viewfs.mounttable.{name}.link./lake", f"file://{scratch}")
    return f"viewfs://{name}/lake"


def test_writes_and_streams_on_a_shared_store(spark, data_root, remote):
    folder = os.path.join(data_root, "sf0.001")
    tables = Tables.in_folder(spark, folder, write_root=f"{remote}/batch")
    added = importing.import_history(tables).added.count()
    assert added > 0 and importing.read_quarantine(tables).count() > 0
    apart = Tables.in_folder(spark, folder, write_root=f"{remote}/apart")
    layout = incremental.incremental_import(apart, os.path.join(folder, "raw_messages.parquet"), f"{remote}/stream")
    assert spark.read.parquet(layout.messages).count() == added


def test_stream_restarts_after_a_stop_within_its_first_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    tables = Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "tables"))
    # what a job that stopped while writing leaves behind
    os.makedirs(os.path.join(scratch, "stream/messages/batch_id=0/_temporary/0"))
    os.makedirs(os.path.join(scratch, "stream/outcomes/batch_id=0/_temporary/0"))
    layout = incremental.incremental_import(tables, os.path.join(folder, "raw_messages.parquet"), os.path.join(scratch, "stream"))
    stored = incremental.imported_messages(tables, layout)
    assert stored.groupBy("source_chat_id", "source_message_id").count().where(F.col("count") > 1).count() == 0
    assert spark.read.parquet(layout.messages).count() > 0
