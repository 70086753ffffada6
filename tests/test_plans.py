"""Physical plans: filters reach the scan, the cap is a group limit, no Python runs per row."""

import contextlib
import io
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

import daybook.jobs as jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_range_is_pushed_to_the_scan(spark, data_root):
    plan = plan_of(jobs.scan_messages_between(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(sent_at), GreaterThanOrEqual(sent_at" in plan
    assert "sender_display_name" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_digest_range_is_pushed_and_capped_by_group_limit(spark, data_root):
    plan = plan_of(jobs.daily_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(sent_at" in plan and "LessThan(sent_at" in plan
    assert "WindowGroupLimit" in plan_of(jobs.first_messages_per_day(spark, os.path.join(data_root, "sf0.001")))


@pytest.mark.parametrize("name", ["classify_import", "extract_message_links", "assemble_prompts", "validate_digests",
                                  "top_links_per_day", "capped_days", "extract_response_text", "normalize_messages"])
def test_no_python_per_row(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def _local_date(ts):
    return ts.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo("Europe/Moscow")).date()


def test_approximate_senders_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = defaultdict(set)
    for r in spark.read.parquet(os.path.join(folder, "stored_messages.parquet")).collect():
        exact[_local_date(r.sent_at)]
        if r.sender_id is not None:
            exact[_local_date(r.sent_at)].add(r.sender_id)
    got = {r.local_date: r.senders_estimate for r in jobs.approx_active_senders(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, senders in exact.items():
        assert abs(got[day] - len(senders)) <= 0.1 * len(senders)


def test_approximate_links_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    links = jobs.extract_message_links(spark, folder).collect()
    sent = {(r.source_chat_id, r.source_message_id): r.sent_at
            for r in spark.read.parquet(os.path.join(folder, "stored_messages.parquet")).collect()}
    exact = defaultdict(set)
    for r in links:
        exact[_local_date(sent[(r.source_chat_id, r.source_message_id)])].add(r.url)
    got = {r.local_date: r.distinct_urls_estimate for r in jobs.approx_distinct_links_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, urls in exact.items():
        assert got[day] >= 0 and abs(got[day] - len(urls)) <= 0.1 * len(urls)
