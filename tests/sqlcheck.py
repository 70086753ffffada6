"""Helpers that compare a Spark job's rows with a DuckDB statement's rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from daybook.duckdb_sql import WRITE_TIME_COLUMNS as UNCOMPARED

TABLES = ["raw_messages", "import_runs", "stored_messages", "stored_links", "stored_digests", "model_responses", "public_suffixes"]


def duck_rows(folder: str, sql: str, zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def compare(spark_cols, spark_rows, duck_cols, duck_rows_, skip=()):
    """(ok, message): equal as multisets over the Spark columns minus ``skip``."""
    cols = [c for c in spark_cols if c not in skip]
    missing = [c for c in cols if c not in duck_cols]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    si = [spark_cols.index(c) for c in cols]
    di = [duck_cols.index(c) for c in cols]
    a = Counter(tuple(_norm(r[i]) for i in si) for r in spark_rows)
    b = Counter(tuple(_norm(r[i]) for i in di) for r in duck_rows_)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only spark: {only_a}; only sql: {only_b}")
