"""Import-run bookkeeping: summaries, progress checkpoints, the state ledger and retries.

``processed = new + existing + skipped + error`` always holds, because every counter is derived
from row outcomes.  A run is ``failed`` when its source failed, else ``partial`` when any row was
an error, else ``success``; a run that landed nothing is a success with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.ingest import ERROR, EXISTING, NEW, OUTCOME_ORDER, SKIPPED, UNREADABLE
from daybook.operators.ranking import running_totals

COUNTERS = ["processed", "new_count", "existing_count", "skipped_count", "error_count"]
DEFAULT_CHECKPOINT_INTERVAL = 100


def _status(error_count: F.Column) -> F.Column:
    return (
        F.when(F.col("fatal_error_code").isNotNull(), F.lit("failed"))
        .when(error_count > 0, F.lit("partial"))
        .otherwise(F.lit("success"))
    )


def import_summary(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per listed run: counters, their sum check, status and error code."""
    counts = classified.groupBy("run_seq").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("outcome") == NEW).alias("new_count"),
        F.count_if(F.col("outcome") == EXISTING).alias("existing_count"),
        F.count_if(F.col("outcome") == SKIPPED).alias("skipped_count"),
        F.count_if(F.col("outcome") == ERROR).alias("error_count"),
    )
    d = runs.join(counts, "run_seq", "left").fillna(0, subset=COUNTERS)
    return d.select(
        "run_seq",
        "run_id",
        "source_chat_ref",
        "started_at",
        *COUNTERS,
        (F.col("processed") == F.col("new_count") + F.col("existing_count") + F.col("skipped_count")
         + F.col("error_count")).alias("consistent"),
        _status(F.col("error_count")).alias("status"),
        F.col("fatal_error_code").alias("error_code"),
    )


def json_lines_summary(summary: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Run summaries with the number of landed lines that held no record, which count among the errors."""
    broken = outcomes.where(F.col("reject_reason") == UNREADABLE).groupBy("run_seq").agg(F.count(F.lit(1)).alias("unreadable_count"))
    return summary.join(broken, "run_seq", "left").select(
        "run_seq", "run_id", "processed", F.coalesce("unreadable_count", F.lit(0).cast("long")).alias("unreadable_count"),
        *COUNTERS[1:], "status", "error_code",
    )


def import_checkpoints(classified: DataFrame, runs: DataFrame, interval: int = DEFAULT_CHECKPOINT_INTERVAL) -> DataFrame:
    """Cumulative counters of each run after every ``interval`` processed rows.

    Rows are processed in ``source_seq`` order; rows sharing a position are taken new, existing,
    skipped, error.  Rows are first pre-aggregated per (run, position, outcome), so copies collapse
    before the shuffle; a distributed running sum over those groups (no task holds a whole run)
    places every checkpoint inside the group that reaches it.  A last incomplete interval gives no
    checkpoint.
    """
    if interval < 1:
        raise ValueError("the checkpoint interval must be at least 1")
    rank = F.array_position(F.array(*[F.lit(o) for o in OUTCOME_ORDER]), F.col("outcome"))
    groups = classified.groupBy("run_seq", "source_seq", rank.alias("_o")).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.select(
        "run_seq", "source_seq", "_o", "_n",
        *[F.when(F.col("_o") == i + 1, F.col("_n")).otherwise(0).alias(f"_c_{o}") for i, o in enumerate(OUTCOME_ORDER)],
    )
    values = ["_n", *[f"_c_{o}" for o in OUTCOME_ORDER]]
    g = running_totals(groups, ["run_seq"], ["source_seq", "_o"], values).select(
        "run_seq", "_o", "_n", F.col("_n_before").alias("_before"),
        *[F.col(f"_c_{o}_before").alias(f"_b_{o}") for o in OUTCOME_ORDER],
    )
    k_lo = F.floor(F.col("_before") / interval) + 1
    k_hi = F.floor((F.col("_before") + F.col("_n")) / interval)
    g = g.where(k_hi >= k_lo).withColumn("checkpoint", F.explode(F.sequence(k_lo, k_hi)))
    processed = F.col("checkpoint") * interval
    inside = processed - F.col("_before")
    counts = [
        (F.col(f"_b_{o}") + F.when(F.col("_o") == i + 1, inside).otherwise(0)).cast("long").alias(name)
        for i, (o, name) in enumerate(zip(OUTCOME_ORDER, COUNTERS[1:]))
    ]
    out = g.select("run_seq", F.col("checkpoint").cast("long"), processed.cast("long").alias("processed"), *counts)
    return out.join(runs.select("run_seq", "run_id"), "run_seq").select(
        "run_id", "checkpoint", "processed", *COUNTERS[1:]
    )


def running_states(runs: DataFrame) -> DataFrame:
    """The first state of each run, ``running`` with nothing processed."""
    return runs.select(
        "run_id", F.lit(0).cast("long").alias("state_seq"), "source_chat_ref", "started_at", F.lit("running").alias("status"),
        *[F.lit(0).cast("long").alias(c) for c in COUNTERS], F.lit(None).cast("string").alias("error_code"),
    )


def import_run_ledger(
    summary: DataFrame, checkpoints: DataFrame, interval: int = DEFAULT_CHECKPOINT_INTERVAL
) -> DataFrame:
    """Every state of each run: ``running`` at 0, one per checkpoint, then the final status."""
    ident = summary.select("run_id", "source_chat_ref", "started_at")
    start = running_states(summary).drop("source_chat_ref", "started_at")
    middle = checkpoints.select(
        "run_id", F.col("checkpoint").alias("state_seq"), F.lit("running").alias("status"),
        *COUNTERS, F.lit(None).cast("string").alias("error_code"),
    )
    n_checkpoints = F.floor(F.col("processed") / F.lit(interval)).cast("long")
    final = summary.select(
        "run_id", (n_checkpoints + 1).alias("state_seq"), "status", *COUNTERS, "error_code",
    )
    states = start.unionByName(middle).unionByName(final)
    return states.join(ident, "run_id").select(
        "run_id", "state_seq", "source_chat_ref", "started_at", "status", *COUNTERS, "error_code"
    )


def reject_reasons_by_run(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Rejected rows per run and reason."""
    errors = classified.where(F.col("outcome") == ERROR).groupBy("run_seq", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    return errors.join(runs.select("run_seq", "run_id"), "run_seq").select("run_id", "reject_reason", "rejected")


def runs_to_retry(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Chats whose latest run stopped with a fatal error, with the rows that run landed."""
    latest = runs.groupBy("source_chat_ref").agg(
        F.max_by(F.struct("run_seq", "run_id", "fatal_error_code", "started_at"), F.col("run_seq")).alias("_r")
    ).select("source_chat_ref", "_r.*").where(F.col("fatal_error_code").isNotNull())
    landed = raw.groupBy("run_seq").agg(F.count(F.lit(1)).alias("landed_rows"))
    return latest.join(landed, "run_seq", "left").select(
        "source_chat_ref", "run_seq", "run_id", F.col("fatal_error_code").alias("error_code"), "started_at",
        F.coalesce("landed_rows", F.lit(0).cast("long")).alias("landed_rows"),
    )


def import_run_durations(runs: DataFrame, finishes: DataFrame, raw: DataFrame) -> DataFrame:
    """Wall time and landed rows of every run; a run without a finish time has no duration."""
    landed = raw.groupBy("run_seq").agg(F.count(F.lit(1)).alias("processed"))
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return runs.join(finishes, "run_seq", "left").join(landed, "run_seq", "left").select(
        "run_seq", "run_id", "source_chat_ref", "started_at", "finished_at", seconds.alias("duration_seconds"),
        F.coalesce("processed", F.lit(0).cast("long")).alias("processed"),
    )
