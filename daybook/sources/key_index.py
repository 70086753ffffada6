"""An index of message keys, bucketed by key, in which imports look up what they may not store again.

It holds the keys of all messages ever stored, deleted ones included.  A join with it shuffles only the other
side, so an import's cost lies in its own rows and one narrow scan.  Keys are only ever added; each import
appends a few files, and building the index anew merges them.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import schemas
from daybook.sources.files import finished, subfolders


@dataclass(frozen=True)
class KeyIndex:
    """A complete index: its location, and into how many buckets it deals the keys."""

    path: str
    buckets: int

    def _table(self, spark: SparkSession) -> str:
        """The catalog's name for the location; only through the catalog does Spark make use of buckets."""
        name = f"message_keys_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(name):
            keys = ", ".join(schemas.MESSAGE_KEY)
            spark.sql(
                f"CREATE TABLE {name} ({', '.join(f'{k} BIGINT' for k in schemas.MESSAGE_KEY)}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )
        return name

    def read(self, spark: SparkSession) -> DataFrame:
        name = self._table(spark)
        # other sessions may have added files
        spark.catalog.refreshTable(name)
        return spark.table(name)

    def add(self, keys: DataFrame) -> None:
        dealt = keys.select(*schemas.MESSAGE_KEY).repartition(self.buckets, *schemas.MESSAGE_KEY)
        dealt.write.insertInto(self._table(keys.sparkSession))


def latest(folder: str | None) -> KeyIndex | None:
    """The newest complete index in a folder of them."""
    complete = [n for n in subfolders(folder) if finished(os.path.join(folder, n))] if folder else []
    return KeyIndex(os.path.join(folder, complete[-1]), int(complete[-1].split("-")[1])) if complete else None


def build(folder: str, keys: DataFrame, buckets: int) -> KeyIndex:
    """Write a new index of these keys; readers use it once it is complete."""
    begun = subfolders(folder)
    number = int(begun[-1].split("-")[0]) + 1 if begun else 1
    index = KeyIndex(os.path.join(folder, f"{number:08d}-{buckets}"), buckets)
    index.add(keys)
    return index
