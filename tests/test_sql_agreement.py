"""Every job agrees with its DuckDB statement, as a multiset of rows, on the sample tables."""

import os

import pytest

import daybook.jobs as jobs
from daybook.duckdb_sql import ORACLES
from sqlcheck import UNCOMPARED, compare, duck_rows

# Jobs whose rules meet nulls, repeated rows and repeated keys most directly.
ODD_CASES = [
    "classify_import", "insert_messages", "import_history", "import_checkpoints", "changed_resends",
    "normalize_messages", "validate_messages", "canonicalize_links", "extract_message_links",
    "capped_days", "daily_digests", "audit_constraints", "reply_thread_roots", "sender_directory",
    "extract_response_text", "incremental_import", "search_links", "link_domains_by_chat", "check_digest_sources",
]


def _check(spark, folder, name, zone="UTC"):
    df = getattr(jobs, name)(spark, folder)
    cols, rows = df.columns, df.collect()
    dcols, drows = duck_rows(folder, ORACLES[name], zone)
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    ok, msg = compare(cols, rows, dcols, drows, UNCOMPARED.get(name, ()))
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_small_sample(spark, data_root, name):
    # a DuckDB session zone other than UTC shows the statements name their zones explicitly
    _check(spark, os.path.join(data_root, "sf0.001"), name, zone="America/Sao_Paulo")


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd sample folder")
    _check(spark, folder, name)
