"""Readers for a folder of tables, one Parquet dataset per table name.

``Tables`` maps a table name to its locations.  A stored table may span several locations - the
snapshot it started from plus the folders appended by later jobs - and is read as their union, so
appending never rewrites or copies what is already stored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources import key_index, schemas
from daybook.sources.files import finished, has_data, subfolders


def read_parquet(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet locations with a declared schema; absent or empty locations read as no rows."""
    live = [p for p in paths if has_data(p)]
    if not live:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(*live)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """Locations of the landed and stored tables a job reads, and the folder its writes go to.

    Each stored table is read as the union of its snapshot locations and its folder under
    ``write_root``, where appends land.  A rewrite puts a whole new copy under ``write_root``; once it is
    complete, every reader and every later append uses it in place of all before it.  Digests are kept
    as versions and read through a latest-version view.
    """

    spark: SparkSession
    locations: dict[str, list[str]] = field(default_factory=dict)
    write_root: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, write_root: str | None = None) -> "Tables":
        names = ["raw_messages", "import_runs", "stored_messages", "stored_links",
                 "stored_digests", "model_responses", "run_finishes", "public_suffixes"]
        return cls(spark, {n: [os.path.join(folder, f"{n}.parquet")] for n in names}, write_root)

    def rewritten(self, name: str) -> str | None:
        """The latest complete rewrite of a stored table."""
        if not self.write_root:
            return None
        folder = os.path.join(self.write_root, f"{name}_rewritten")
        complete = [n for n in subfolders(folder) if finished(os.path.join(folder, n, "base"))]
        return os.path.join(folder, complete[-1]) if complete else None

    def rewrite(self, name: str, rows: DataFrame, by: tuple[str, ...] = ()) -> None:
        """Replace a stored table for every later reader, arranged in folders of the columns ``by``.

        The rows may come from the table itself: what is stored stays in place until the new copy is
        complete, so a stop midway changes nothing.
        """
        folder = os.path.join(self.write_root or "", f"{name}_rewritten")
        begun = subfolders(folder)
        following = os.path.join(folder, f"{int(begun[-1]) + 1 if begun else 1:08d}")
        rows.write.partitionBy(*by).parquet(os.path.join(following, "base"))

    def paths(self, name: str) -> list[str]:
        copy = self.rewritten(name)
        if copy:
            return [os.path.join(copy, "base"), self.target(name)]
        out = list(self.locations.get(name, []))
        if self.write_root and name in _APPENDABLE:
            out.append(self.target(name))
        return out

    def target(self, name: str) -> str:
        if not self.write_root:
            raise ValueError("these tables are read-only: no write_root was given")
        copy = self.rewritten(name) if name in _APPENDABLE else None
        return os.path.join(copy, "added") if copy else os.path.join(self.write_root, name)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        frames = [read_parquet(self.spark, [p], schema) for p in self.paths(name) if has_data(p)]
        if not frames:
            return read_parquet(self.spark, [], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def raw_messages(self) -> DataFrame:
        return read_parquet(self.spark, self.locations.get("raw_messages", []), schemas.RAW)

    def import_runs(self) -> DataFrame:
        return read_parquet(self.spark, self.locations.get("import_runs", []), schemas.IMPORT_RUNS)

    def messages(self) -> DataFrame:
        return self._read("stored_messages", schemas.MESSAGES)

    @property
    def key_folder(self) -> str | None:
        return os.path.join(self.write_root, "message_keys") if self.write_root else None

    def deleted_keys(self) -> DataFrame:
        """Keys of messages that were deleted for good."""
        return read_parquet(self.spark, [self.target("deleted_messages")] if self.write_root else [], schemas.MESSAGE_KEYS)

    def known_keys(self) -> DataFrame:
        """Keys that no import may store: those of stored and of deleted messages, some of them repeated.

        They come from the key index where there is one, and from the messages themselves otherwise.
        """
        index = key_index.latest(self.key_folder)
        if index:
            return index.read(self.spark)
        return self.messages().select(*schemas.MESSAGE_KEY).unionByName(self.deleted_keys())

    def key_buckets(self) -> int | None:
        """Into how many buckets the key index deals its keys."""
        index = key_index.latest(self.key_folder)
        return index.buckets if index else None

    def messages_by_date(self) -> DataFrame:
        """Stored messages with ``sent_date``, the UTC date of ``sent_at``.

        After ``plans.upkeep.compact_messages`` a filter on ``sent_date`` opens only the files of those dates,
        besides what later imports added.
        """
        copy = self.rewritten("stored_messages")
        dated = T.StructType([*schemas.MESSAGES.fields, T.StructField("sent_date", T.DateType())])
        by_hand = F.to_date("sent_at")
        if not copy:
            return self.messages().withColumn("sent_date", by_hand)
        base = read_parquet(self.spark, [os.path.join(copy, "base")], dated)
        added = read_parquet(self.spark, [os.path.join(copy, "added")], schemas.MESSAGES)
        return base.unionByName(added.withColumn("sent_date", by_hand))

    def links(self) -> DataFrame:
        return self._read("stored_links", schemas.LINKS)

    def run_finishes(self) -> DataFrame:
        return read_parquet(self.spark, self.locations.get("run_finishes", []), schemas.RUN_FINISHES)

    def public_suffixes(self) -> DataFrame:
        return read_parquet(self.spark, self.locations.get("public_suffixes", []), schemas.PUBLIC_SUFFIXES)

    def chat_digests(self) -> DataFrame:
        """The latest published digest of each chat and date."""
        versions = self.spark.read.parquet(self.target("chat_digests"))
        columns = [c for c in versions.columns if c not in ("source_chat_id", "digest_date")]
        latest = F.max_by(F.struct(*columns), F.col("version")).alias("_latest")
        return versions.groupBy("source_chat_id", "digest_date").agg(latest).select("source_chat_id", "digest_date", "_latest.*")

    def responses(self) -> DataFrame:
        return read_parquet(self.spark, self.locations.get("model_responses", []), schemas.RESPONSES)

    def digest_versions(self) -> DataFrame:
        """Every digest version: the snapshot at version 0 plus each appended version."""
        base = read_parquet(self.spark, self.locations.get("stored_digests", []), schemas.DIGESTS)
        base = base.withColumn("version", F.lit(0).cast("long"))
        versions_path = self.target("digest_versions") if self.write_root else None
        if versions_path and has_data(versions_path):
            versions = read_parquet(self.spark, [versions_path], DIGEST_VERSION)
            base = base.unionByName(versions)
        return base

    def digests(self) -> DataFrame:
        """Latest version per date; identity and creation time come from the first version."""
        v = self.digest_versions()
        order = F.struct("version", "updated_at", "digest_id")
        latest = v.groupBy("digest_date").agg(
            F.max_by(F.struct("timezone", "message_count", "link_count", "markdown", "model", "updated_at"), order).alias("_c"),
            F.min_by(F.struct("digest_id", "created_at"), order).alias("_i"),
        )
        return latest.select(
            "_i.digest_id", "digest_date", "_c.timezone", "_c.message_count", "_c.link_count",
            "_c.markdown", "_c.model", "_i.created_at", "_c.updated_at",
        )


_APPENDABLE = {"stored_messages", "stored_links"}

DIGEST_VERSION = T.StructType([*schemas.DIGESTS.fields, T.StructField("version", T.LongType())])


def scan_history(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Landed raw records with the declared schema; copies and values kept exactly.

    ``fmt`` is ``parquet`` or ``json`` (JSON Lines); a field absent from a record reads as null.
    """
    reader = spark.read.schema(schemas.RAW)
    df = reader.parquet(*paths) if fmt == "parquet" else reader.json(list(paths))
    return df.select([F.col(f.name) for f in schemas.RAW.fields])


def scan_messages_between(messages: DataFrame, start, end) -> DataFrame:
    """Stored messages of every chat with ``start <= sent_at < end`` and the columns a digest uses.

    The bounds are literals, so the range reaches the Parquet scan as pushed filters.
    """
    return messages.where((F.col("sent_at") >= F.lit(start)) & (F.col("sent_at") < F.lit(end))).select(
        "source_chat_id", "source_message_id", "sent_at", "text", "run_seq", "source_seq"
    )
