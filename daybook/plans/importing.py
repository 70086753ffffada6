"""Batch import: landed records into the stored messages table, exactly once per key.

An import first records its runs as ``running``.  Outcomes are then computed once and staged to the shared
folder before anything is appended, because re-evaluating the classification after the append would see
the new rows as already stored.  New messages, quarantined rejects and run states are written from
the staged outcomes, final states last.  An import that was broken off is found by its missing final
states, and the next call finishes it from where it stopped.

Only one import may run on a write folder at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators import ingest, runs
from daybook.plans import search
from daybook.sources import key_index
from daybook.sources.files import finished, subfolders
from daybook.sources.json_lines import UNREADABLE_LINE, read_json_lines
from daybook.sources.tables import Tables

QUARANTINE_COLUMNS = ["run_seq", "source_seq", "chat_id", "id", "date", "message", "reject_reason"]


@dataclass
class ImportResult:
    """What one import wrote: staged outcomes, per-run summaries and the ledger."""

    outcomes: DataFrame
    summary: DataFrame
    ledger: DataFrame
    added: DataFrame
    tables: Tables


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows exactly as they landed, with the reason."""
    return classified.where(F.col("outcome") == ingest.ERROR).select(*QUARANTINE_COLUMNS)


def latest_run_states(ledger: DataFrame) -> DataFrame:
    """The latest recorded state of each run (highest ``state_seq``)."""
    cols = [c for c in ledger.columns if c not in ("run_id",)]
    best = ledger.groupBy("run_id").agg(F.max_by(F.struct(*cols), F.col("state_seq")).alias("_s"))
    return best.select("run_id", "_s.*")


def _states_folder(tables: Tables, label: str, phase: str) -> str:
    return os.path.join(tables.target("import_ledger"), f"_import={label}", f"phase={phase}")


def broken_off(tables: Tables) -> str | None:
    """The label of an import that began and has not recorded its final states."""
    for name in subfolders(tables.target("import_ledger")):
        label = name.removeprefix("_import=")
        if finished(_states_folder(tables, label, "begun")) and not finished(_states_folder(tables, label, "ended")):
            return label
    return None


def begin_import(tables: Tables) -> str:
    """Record every run that has no state yet as ``running``; returns the import's label."""
    # labels sort by start time
    label = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    new_runs = tables.import_runs()
    if any(finished(_states_folder(tables, n.removeprefix("_import="), "begun")) for n in subfolders(tables.target("import_ledger"))):
        new_runs = new_runs.join(read_ledger(tables).select("run_id"), "run_id", "left_anti")
    runs.running_states(new_runs).write.mode("overwrite").parquet(_states_folder(tables, label, "begun"))
    return label


def append_messages(tables: Tables, outcomes: DataFrame, label: str) -> str:
    """Append the new messages of an import under its label, and their keys to the index; what is done is kept."""
    added = os.path.join(tables.target("stored_messages"), f"import={label}")
    if not finished(added):
        # sorted by send time within each file, so Parquet statistics let day-range scans skip row groups
        ingest.new_messages(outcomes).sortWithinPartitions("sent_at").write.mode("overwrite").parquet(added)
    index = key_index.latest(tables.key_folder)
    if index:
        # after a stop the same keys may be added again, which does no harm
        index.add(outcomes.where(F.col("outcome") == ingest.NEW))
    if search.is_indexed(tables):
        search.index_messages(tables, tables.spark.read.parquet(added), label)
    return added


def store_new_messages(tables: Tables, label: str, lines: str | None = None) -> tuple[DataFrame, str]:
    """Stage the outcomes of all landed rows and append the new messages; steps already done are kept."""
    staging = os.path.join(tables.target("import_staging"), label)
    if not finished(staging):
        landed = read_json_lines(tables.spark, lines) if lines else tables.raw_messages()
        rows = ingest.listed_rows(landed, tables.import_runs())
        if lines:
            # unreadable lines have no key; numbered by where they were read, they don't all meet in one task
            place = -1 - F.spark_partition_id()
            rows = rows.withColumn("id", F.when(F.col(UNREADABLE_LINE).isNotNull(), place).otherwise(F.col("id")))
        outcomes = ingest.classify_import(rows, tables.known_keys(), tables.key_buckets())
        if lines:
            outcomes = ingest.unreadable_outcomes(outcomes, UNREADABLE_LINE)
        outcomes.write.mode("overwrite").parquet(staging)
    outcomes = tables.spark.read.parquet(staging)
    return outcomes, append_messages(tables, outcomes, label)


def import_history(tables: Tables, interval: int = runs.DEFAULT_CHECKPOINT_INTERVAL, lines: str | None = None) -> ImportResult:
    """Import every landed row of the listed runs; returns what was written, read back from storage.

    Rows come from the table of raw messages, or from a folder of JSON Lines files, ``lines``.  A line that holds no
    record is an error of its run.  It is quarantined as it arrived, as the ``message`` of a row without other fields.

    If an earlier import was broken off, this finishes that one, over the rows it had taken; rows that
    landed since are left to the next call.  Rejected rows and states are stored once per run, by the
    import that recorded the run first.
    """
    spark = tables.spark
    label = broken_off(tables) or begin_import(tables)
    outcomes, added = store_new_messages(tables, label, lines)
    runs_df = tables.import_runs()
    begun = spark.read.parquet(_states_folder(tables, label, "begun"))
    own_runs = runs_df.join(begun.select("run_id"), "run_id", "left_semi")
    rejects = quarantine_rows(outcomes).join(own_runs.select("run_seq"), "run_seq", "left_semi").select(*QUARANTINE_COLUMNS)
    rejects.write.mode("overwrite").parquet(os.path.join(tables.target("quarantine"), f"_import={label}"))
    summary = runs.import_summary(outcomes, runs_df)
    checkpoints = runs.import_checkpoints(outcomes, own_runs, interval)
    states = runs.import_run_ledger(runs.import_summary(outcomes, own_runs), checkpoints, interval)
    states.where("state_seq > 0").write.mode("overwrite").parquet(_states_folder(tables, label, "ended"))
    ledger = read_ledger(tables).join(runs_df.select("run_id"), "run_id", "left_semi")
    return ImportResult(outcomes=outcomes, summary=summary, ledger=ledger, added=spark.read.parquet(added), tables=tables)


def read_quarantine(tables: Tables) -> DataFrame:
    """Quarantined rows of every imported run."""
    return tables.spark.read.parquet(tables.target("quarantine")).select(*QUARANTINE_COLUMNS)


def read_ledger(tables: Tables) -> DataFrame:
    """All states of every imported run, those of an import under way included."""
    return tables.spark.read.parquet(tables.target("import_ledger")).drop("_import", "phase")
