"""Link-table maintenance: insert absent links, and rewrite the table without orphans."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from daybook.operators import links as link_ops
from daybook.sources.schemas import LINK_COLUMNS
from daybook.sources.tables import Tables


def store_links(tables: Tables, candidates: DataFrame) -> DataFrame:
    """Append candidate (chat, message, url) triples not yet stored; returns the rows added.

    Stored links are never changed or removed, and an empty candidate set writes nothing.
    """
    fresh = link_ops.insert_absent_links(tables.links(), candidates).select(*LINK_COLUMNS)
    path = os.path.join(tables.target("stored_links"), f"insert={uuid.uuid4().hex[:12]}")
    fresh.write.mode("overwrite").parquet(path)
    return tables.spark.read.parquet(path).select(*LINK_COLUMNS)


def prune_orphan_links(tables: Tables) -> Tables:
    """Rewrite the links table, for every later reader, keeping only links whose message is stored."""
    kept = link_ops.prune_orphan_links(tables.links(), tables.messages())
    tables.rewrite("stored_links", kept.select(*LINK_COLUMNS))
    return tables
