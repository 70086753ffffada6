"""Imports of JSON Lines files.  All records are made up for the tests, some of them broken on purpose."""

import json
import os
import random
from pathlib import Path

import rows
from daybook import session
from daybook.operators import ingest
from daybook.operators import runs as run_ops
from daybook.plans import importing
from daybook.sources.json_lines import read_json_lines, write_json_lines
from daybook.sources.tables import Tables
from test_plans import plan_of

GOOD = {"chat_id": -7, "id": 1, "date": "2026-07-12T09:00:00Z", "message": "line\nbreak   🙂 \"q\"", "source_seq": 1, "run_seq": 99, "unknown": [1]}
BROKEN = ['{"chat_id": -7, "id": 2, "mess', "[1, 2]", "null", '{"id": "seven"}', '{"id": 3} {"id": 4}x', "�"]


def land(folder, files):
    for run, lines in files.items():
        os.makedirs(f"{folder}/import_run={run}")
        with open(f"{folder}/import_run={run}/export.jsonl", "w", encoding="utf-8", newline="") as f:
            f.write("".join(lines))


def test_unreadable_lines_are_quarantined_as_they_arrived(spark, scratch):
    second = {"id": 5, "date": "2026-07-12T09:00:00", "message": "no zone", "source_seq": 2}
    land(f"{scratch}/landed", {
        1: [json.dumps(GOOD, ensure_ascii=False) + "\r\n", "  \n", *(line + "\n" for line in BROKEN), json.dumps(second)],
        2: [json.dumps({**GOOD, "message": "again"}) + "\n"],
        8: [json.dumps(GOOD) + "\n", BROKEN[0] + "\n"],  # a run that is not listed
    })
    rows.runs(spark, (1, 2, 3)).write.parquet(f"{scratch}/in/import_runs.parquet")
    t = Tables.in_folder(spark, f"{scratch}/in", write_root=f"{scratch}/out")
    result = importing.import_history(t, interval=2, lines=f"{scratch}/landed")
    got = {r.run_seq: tuple(r)[2:] for r in run_ops.json_lines_summary(result.summary, result.outcomes).collect()}
    assert got == {
        1: (8, 6, 1, 0, 0, 7, "partial", None),
        2: (1, 0, 0, 1, 0, 0, "success", None),
        3: (0, 0, 0, 0, 0, 0, "success", None),
    }
    assert [(r.source_message_id, r.text, r.run_seq) for r in t.messages().collect()] == [(1, GOOD["message"], 1)]
    kept = importing.read_quarantine(t).collect()
    assert sorted(r.message for r in kept if r.reject_reason == "unreadable_line") == sorted(BROKEN)
    assert [(r.id, r.message) for r in kept if r.reject_reason != "unreadable_line"] == [(5, "no zone")]
    # four checkpoints and the states before and after
    assert result.ledger.where("run_id = 'run-1'").count() == 6
    assert importing.latest_run_states(result.ledger).where("run_id = 'run-1' AND error_count = 7").count() == 1


def test_files_hold_what_the_table_holds(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables.in_folder(spark, folder, write_root=f"{scratch}/lines")
    write_json_lines(t.raw_messages(), f"{scratch}/landed")
    back = read_json_lines(spark, f"{scratch}/landed")
    assert back.where("unreadable_line IS NOT NULL").count() == 0
    assert sorted(back.drop("unreadable_line").collect(), key=str) == sorted(t.raw_messages().collect(), key=str)
    plain = importing.import_history(Tables.in_folder(spark, folder, write_root=f"{scratch}/table"))
    summary = importing.import_history(t, lines=f"{scratch}/landed").summary
    assert sorted(summary.collect()) == sorted(plain.summary.collect())


def test_an_import_writes_little_more_than_its_messages(spark, scratch):
    rng = random.Random(4)
    # made-up messages of random digits, which do not compress to less than half
    lines = [json.dumps({**GOOD, "id": i, "source_seq": i, "message": f"{rng.getrandbits(2000):x}"}) + "\n" for i in range(1, 4001)]
    land(f"{scratch}/landed", {1: lines})
    rows.runs(spark, (1,)).write.parquet(f"{scratch}/in/import_runs.parquet")
    session.prepare(spark)
    t = Tables.in_folder(spark, f"{scratch}/in", write_root=f"{scratch}/out")

    def written():
        return sum(f.stat().st_size for root in (session.shared_root(spark), t.write_root) for f in Path(root).rglob("*.parquet"))

    before = written()
    assert importing.import_history(t, lines=f"{scratch}/landed").summary.first()["new_count"] == 4000
    # the outcomes and the stored messages
    assert written() - before < 1.5 * sum(map(len, lines))


def test_lines_are_read_and_parsed_once(spark, scratch):
    land(f"{scratch}/landed", {1: [json.dumps(GOOD) + "\n", BROKEN[0] + "\n"]})
    known = Tables(spark).known_keys()
    found = ingest.classify_import(read_json_lines(spark, f"{scratch}/landed"), known)
    found = ingest.unreadable_outcomes(found, "unreadable_line")
    plan = plan_of(found)
    # each step is listed in the tree and again with its details
    assert plan.split("\n\n")[0].count("Scan text") == 1
    assert not any("from_json" in line for line in plan.splitlines() if line.startswith("Condition"))
    assert {(r.outcome, r.reject_reason, r.id, r.source_message_id, r.message) for r in found.collect()} == {
        ("new", None, 1, 1, GOOD["message"]), ("error", "unreadable_line", None, None, BROKEN[0]),
    }
