"""Searches for shared links, registrable domains and the sources of digests.  All chats and digests are made up for the tests."""

import datetime as dt
import json
import os

import pytest

import rows
from daybook import jobs
from daybook.operators import domains
from daybook.plans import importing, search, upkeep
from daybook.sources import schemas
from daybook.sources.tables import Tables
from test_plans import plan_of

AT = rows.utc(2026, 7, 12, 9)


def found(df):
    return {(r.query, r.url): (r.messages, r.chats) for r in df.collect()}


def test_search_follows_imports_and_deletions(spark, scratch):
    folder = f"{scratch}/in"
    rows.messages(spark, [
        {"id": 1, "sent_at": AT, "text": "The API docs: https://a.example/x"},
        {"id": 2, "sent_at": AT, "sender_id": 5, "text": "api_docs, Docs! https://a.example/x https://b.example/", "chat": 7},
        {"id": 3, "sent_at": AT, "text": "API docs without a link"},
        {"id": 4, "sent_at": AT, "text": "café rapid https://c.example/"},
    ]).write.parquet(f"{folder}/stored_messages.parquet")
    rows.raw(spark, [{"id": 9, "date": "2026-07-13T09:00:00Z", "message": "API: https://d.example/"}]).write.parquet(f"{folder}/raw_messages.parquet")
    rows.runs(spark).write.parquet(f"{folder}/import_runs.parquet")
    t = Tables.in_folder(spark, folder, write_root=f"{scratch}/out")
    search.build_link_search(t)
    a, b, c, d = (f"https://{x}.example/" for x in "abcd")
    asked = ["api", "DOCS Api", "café", "café", "api nowhere", "?!", "api"]
    got = found(search.search_links(t, asked))
    assert {k: v for k, v in got.items() if k[0] != "?!"} == {
        ("api", a + "x"): (2, 2), ("api", b): (1, 1), ("DOCS Api", a + "x"): (2, 2), ("DOCS Api", b): (1, 1), ("café", c): (1, 1),
    }
    assert {k[1] for k in got if k[0] == "?!"} == {a + "x", b, c}
    for _ in range(2):
        importing.import_history(t)
        assert found(search.search_links(t, ["api"])) == {("api", a + "x"): (2, 2), ("api", b): (1, 1), ("api", d): (1, 1)}
    upkeep.delete_sender_messages(t, [5])
    assert found(search.search_links(t, ["api"])) == {("api", a + "x"): (1, 1), ("api", d): (1, 1)}


def test_search_opens_only_the_folders_of_its_words(spark, data_root):
    plan = plan_of(jobs.search_links(spark, os.path.join(data_root, "sf0.001")))
    words = next(part for part in plan.split("\n\n") if "link_search/words" in part)
    assert "word_part" in words.split("PartitionFilters: [")[1].splitlines()[0]
    assert "In(word" in words


def test_registrable_domains(spark):
    rules = spark.createDataFrame([(r,) for r in ("org", "example.org", "*.test", "!b.test", "*.deep.er", "рф")], schemas.PUBLIC_SUFFIXES)
    want = {
        "m.a.example.org": "a.example.org", "example.org": "example.org", "org": "org", "a.b.org": "b.org",
        "x.b.test": "b.test", "b.test": "b.test", "x.y.test": "x.y.test", "w.x.y.test": "x.y.test", "test": "test",
        "a.b.unknown": "b.unknown", "localhost": "localhost", "1.2.3.4": "1.2.3.4", "1.2.3.4.5": "4.5", "a..org": "a..org", "a.org.": "a.org.", "": "",
        "x.y.deep.er": "x.y.deep.er", "deep.er": "deep.er", "почта.пример.рф": "пример.рф",
    }
    hosts = spark.createDataFrame([(h,) for h in want] * 2, "host string")
    assert dict(domains.registrable_domains(hosts, rules).collect()) == want
    # without rules the last label is the suffix
    assert dict(domains.registrable_domains(hosts.limit(1), rules.limit(0)).collect()) == {"m.a.example.org": "example.org"}


def test_links_of_one_domain_count_together(spark):
    text = "https://a.x.org/1 https://b.x.org/ https://a.x.org/2"
    messages = rows.messages(spark, [{"id": 1, "sent_at": AT, "text": text}, {"id": 2, "sent_at": AT, "text": text[:17]}, {"id": 3, "sent_at": AT}])
    rules = spark.createDataFrame([("org",)], schemas.PUBLIC_SUFFIXES)
    assert [tuple(r) for r in domains.link_domains_by_chat(messages, rules).collect()] == [(-100123, "x.org", 4, 2)]


@pytest.mark.parametrize("query", ["API", "nothing"])
def test_search_of_an_empty_store(spark, scratch, query):
    t = Tables(spark, {}, write_root=scratch)
    search.build_link_search(t)
    assert search.search_links(t, [query]).count() == 0
