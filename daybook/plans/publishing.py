"""Publishing digests: append versions to the digest table and export one text per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.tables import Tables


def upsert_digests(tables: Tables, candidates: DataFrame) -> DataFrame:
    """Append a new version for each candidate date and return the digest table after it.

    ``candidates`` has ``digest_date, timezone, message_count, link_count, markdown, model``.
    Versions are only appended: a date without a candidate keeps its latest version, so a failed
    digest never replaces a good one.  The view keeps the first version's id and creation time.
    """
    now = F.current_timestamp()
    versions = candidates.select(
        F.expr("uuid()").alias("digest_id"),
        "digest_date",
        "timezone",
        F.col("message_count").cast("long"),
        F.col("link_count").cast("long"),
        "markdown",
        "model",
        now.alias("created_at"),
        now.alias("updated_at"),
        F.unix_micros(now).alias("version"),
    )
    versions.write.mode("append").parquet(tables.target("digest_versions"))
    return tables.digests()


def export_digest_text(digests: DataFrame, folder: str) -> None:
    """Write each digest's Markdown as one UTF-8 text under ``digest_date=<date>``.

    Only the dates written are replaced (dynamic partition overwrite).  The text writer ends every
    row with a newline, so one final newline is removed first to keep the content exact.
    """
    body = F.regexp_replace(F.col("markdown"), F.lit(r"\n\z"), F.lit(""))
    (
        digests.select("digest_date", body.alias("value"))
        .repartition("digest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy("digest_date")
        .text(folder)
    )


def read_digest_texts(spark, folder: str) -> DataFrame:
    """The exported texts, one row per date with the file content."""
    df = spark.read.text(folder, wholetext=True)
    return df.select(F.col("digest_date").cast("date").alias("digest_date"), F.col("value").alias("content"))
