"""Repairs of conversations, all made up for the tests, against trying out every sequence of edits."""

import hashlib
import itertools
import random
import re

import pytest

from daybook.llm import conversations

FIELDS = "conv_id long, turn long, role string, text string, place string"
PRICE = {"K": 0, "R": 3, "D": 4, "I": 3}


def faults(turns):
    """The first fault of each turn, in order."""
    seen, out = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        out.append("b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def by_trying(turns, inserts=3):
    """The cheapest edits of a few turns, by trying all of them with up to ``inserts`` new turns."""
    best = None
    found = faults(turns)
    for n in range(inserts + 1):
        for audit in set(itertools.product("KRDI", repeat=len(turns) + n)):
            if audit.count("I") != n:
                continue
            for roles in itertools.product(("user", "assistant"), repeat=audit.count("R") + n):
                given, rest, cost, left = iter(roles), iter(zip(turns, found)), 0, []
                for edit in audit:
                    cost += PRICE[edit]
                    (role, text), fault = (None, ""), "-"
                    if edit != "I":
                        (role, text), fault = next(rest)
                    if edit == "D":
                        continue
                    if fault in "bd":
                        break
                    cost += 3 * (fault == "t")
                    left.append((role if edit == "K" else next(given), text))
                else:
                    if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
                        best = min(best or (cost, "".join(audit), left), (cost, "".join(audit), left))
    return best


def report(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, FIELDS)
    named = turns if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in conversations.repair_report(turns, named).collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    told = {
        i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(["Yes.", "No!", "well", " \n", "Why?", "So. \t"]))
            for _ in range(rng.randrange(1, 5))]
        for i in range(60)
    }
    rows = [(i, t, *turn, None) for i, turns in told.items() for t, turn in enumerate(turns)]
    got = report(spark, rows)
    for i, turns in told.items():
        cost, audit, left = by_trying(turns)
        found, r = faults(turns), got[i]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest()
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (0, *(found.count(f) for f in "bdt"))
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "First.", "x"), (1, 4, "assistant", "Last.", "x"), (1, 2, None, None, None), (1, 2, "user", "", None),
        (2, None, "user", None, None), (None, 1, "user", "Nobody's.", None), (4, 7, "", "No role.", None),
    ]
    got = report(spark, rows, [1, 2, 3, 4, 3])
    assert tuple(got[1])[:8] == (1, 1, 2, 0, 0, 2, 8, "KDDK")
    assert tuple(got[2])[:8] == (2, 0, 1, 0, 0, 0, 4, "D")
    assert tuple(got[3]) == (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[4].audit == "D" and len(got) == 4
    assert report(spark, []) == {}


@pytest.mark.parametrize("length", [255, 3000])
def test_long_conversation_equals_one_agenda(spark, length):
    rng = random.Random(length)
    turns = [(rng.choice(["user", "assistant"]), f"{i}" + rng.choice([".", ".", "!", ""])) for i in range(length)]
    turns[length // 2] = turns[length // 2 - 7]
    turns[length // 3] = ("system", " ")
    signs = "".join("x" if f in "bd" else r[0].upper() if f == "t" else r[0] for (r, _), f in zip(turns, faults(turns)))
    items = conversations.lightest(signs, conversations.START)
    cost, audit = min(v for (_, end), v in items.items() if end in conversations.ENDS)
    got = report(spark, [(9, i, *t, None) for i, t in enumerate(turns)] + [(i, 0, "user", "Hi.", None) for i in (8, 10)])
    assert (got[9].cost, got[9].audit) == (cost, audit)
    # the repaired turns follow from the edits alone
    left, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            left.append((role if edit == "K" else "user" if not left or left[-1][0] != "user" else "assistant", text))
    assert got[9].repaired_sha256 == hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest()
