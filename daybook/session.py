"""Session settings every job relies on, and the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on.

    Timestamps are instants; every local-time conversion names its zone explicitly, so the session
    zone is pinned to UTC to make dates, casts and printed values independent of the host.  Written
    tables store timestamps as UTC-adjusted microseconds, the standard Parquet type other engines
    read as instants (Spark's legacy INT96 default reads as a zone-less time elsewhere).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # message texts take about half of what they do with Snappy, and an import writes each several times
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    # a reply that names a field twice is read with its last value
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  When that is unset on a local session (tests, a
    laptop), a fresh folder is made and registered; on a cluster an unset value is an error,
    because a machine-local folder would vanish with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="daybook-")
    sc.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:
        # core settings can be read-only at run time; the context keeps the folder either way
        pass
    return root


def new_area(spark: SparkSession, label: str) -> str:
    """A fresh, empty location under the shared folder for one run of one job."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """The rows written to the shared folder and read back; with a ``path``, they are kept there in place of any before.

    This cuts the lineage, so a lost executor costs a read rather than the work before, and it tells
    the planner the table's size, so that it broadcasts only what it has seen to be small.
    """
    if path:
        df.write.mode("overwrite").parquet(path)
    else:
        path = new_area(df.sparkSession, label)
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
