"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
The lightest edits that make one sound are found as the lightest derivation of a weighted deduction system.
An item says that some turns of a conversation, entered in one state, leave it in another.  Its value is
(cost, audit): the price of the edits, then their initials in order.  Deductions add prices and append
initials, which never makes a value smaller, so an agenda that pops the smallest value first finalises each
item at its lightest.

Turns lie in blocks, each with its own agenda.  The items of neighbouring blocks are then joined through the
state between them, until one item spans the conversation.  No task holds the turns of a long conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrow_rows import batches_of, rows_of, runs_of
from daybook.session import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted turn costs besides, if its text is cut off.
CUT_OFF = 3

#: States of a conversation: nothing said yet, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which role may speak in a state, by its initial, and the state after it.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Edits can give only the roles with these initials, user and assistant.
GIVEN = "ua"
ENDS = (START, ASSISTANT)
NEIGHBOURS = {"su", "ua", "au"}

#: Turns in a block are 2 ** BLOCK_BITS at most.
BLOCK_BITS = 8
WHITE = " \t\n\x0b\x0c\r"

Items = dict[tuple[int, int], tuple[int, str]]


@lru_cache(maxsize=1 << 14)
def lightest(turns: str, entry: int) -> Items:
    """The lightest value of every item that spans these turns, entered in state ``entry``.

    A turn is the initial of its role (``o`` for others), as a capital if its text is cut off, or ``x`` if it must go.
    """
    found: Items = {}
    final = set()
    agenda = [(0, "", 0, entry)]
    while agenda:
        cost, audit, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        moves = [(INSERT, at, r, 0) for r in GIVEN]
        if at == len(turns):
            found[entry, state] = cost, audit
        else:
            turn = turns[at]
            heapq.heappush(agenda, (cost + PRICES[DELETE], audit + DELETE, at + 1, state))
            if turn != "x":
                more = CUT_OFF if turn.isupper() else 0
                moves += [(KEEP, at + 1, turn.lower(), more), *((REROLE, at + 1, r, more) for r in GIVEN)]
        for edit, after, role, more in moves:
            if role in FOLLOWS[state]:
                heapq.heappush(agenda, (cost + PRICES[edit] + more, audit + edit, after, FOLLOWS[state][role]))
    return found


@dataclass
class Stretch:
    """Neighbouring turns of one conversation: their faults, their places and the items that span them."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    initials: str
    places: list[tuple[int, int]]
    items: Items

    @classmethod
    def of(cls, places: list[int], initials: str, faults: str) -> Stretch:
        known = [i if i in "sua" else "o" for i in initials]
        turns = "".join("x" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(known, faults))
        items: Items = {}
        for entry in FOLLOWS:
            items |= lightest(turns, entry)
        illegal = sum(a + b not in NEIGHBOURS for a, b in zip(known, known[1:]))
        counts = (faults.count(f) for f in "bdt")
        return cls(*counts, illegal, known[0] + known[-1], [(places[0], len(places))], items)

    def then(self, later: Stretch) -> Stretch:
        """Both stretches as one; every item joins two that meet in a state."""
        items: Items = {}
        for (a, b), (cost, audit) in self.items.items():
            for (c, d), (more, rest) in later.items.items():
                if b == c:
                    value = cost + more, audit + rest
                    items[a, d] = min(value, items.get((a, d), value))
        places = [*self.places, *later.places]
        at = len(self.places)
        if sum(places[at - 1]) == places[at][0]:
            places[at - 1 : at + 1] = [(places[at - 1][0], places[at - 1][1] + places[at][1])]
        illegal = self.illegal + later.illegal + (self.initials[1] + later.initials[0] not in NEIGHBOURS)
        return Stretch(
            self.blank + later.blank, self.duplicate + later.duplicate, self.truncated + later.truncated,
            illegal, self.initials[0] + later.initials[1], places, items,
        )


def joined(stretches: Iterable[Stretch]) -> Stretch:
    """All stretches as one, joined in pairs of like size, so that audits are copied a few times only."""
    waiting: list[tuple[int, Stretch]] = []
    for stretch in stretches:
        size = 1
        while waiting and waiting[-1][0] == size:
            stretch, size = waiting.pop()[1].then(stretch), 2 * size
        waiting.append((size, stretch))
    whole = waiting.pop()[1]
    while waiting:
        whole = waiting.pop()[1].then(whole)
    return whole


_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_INT = pa.int64()
_BLOCKS = pa.schema(
    [("conv_id", _INT), ("block", _INT), *((c, _INT) for c in _COUNTS), ("initials", pa.string()),
     ("first", pa.list_(_INT)), ("size", pa.list_(_INT)),
     ("entry", pa.list_(_INT)), ("exit", pa.list_(_INT)), ("cost", pa.list_(_INT)), ("audit", pa.list_(pa.string()))]
)
_BLOCK_FIELDS = (
    "conv_id long, block long, blank long, duplicate long, truncated long, illegal long, initials string, first array<long>, "
    "size array<long>, entry array<long>, exit array<long>, cost array<long>, audit array<string>"
)
_REPAIRS = pa.schema(
    [("conv_id", _INT), *((c, _INT) for c in _COUNTS), ("cost", _INT), ("audit", pa.string()), ("first", pa.list_(_INT)), ("size", pa.list_(_INT))]
)
_REPAIR_FIELDS = (
    "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, first array<long>, size array<long>"
)
_EDITS = pa.schema([("conv_id", _INT), ("step", _INT), ("place", _INT), ("edit", pa.string()), ("given", pa.string())])
_EDIT_FIELDS = "conv_id long, step long, place long, edit string, given string"


def _derive_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks():
        for (conversation, block), turns in runs_of(batches, 2):
            _, _, places, initials, faults = zip(*turns)
            s = Stretch.of(list(places), "".join(initials), "".join(faults))
            pairs, values = zip(*s.items.items())
            yield (conversation, block, s.blank, s.duplicate, s.truncated, s.illegal, s.initials,
                   *zip(*s.places), *zip(*pairs), *zip(*values))

    return batches_of(blocks(), _BLOCKS, 256)


def _derive_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stretches(blocks):
        for _, _, *counts, initials, first, size, entry, leave, cost, audit in blocks:
            yield Stretch(*counts, initials, [*zip(first, size)], dict(zip(zip(entry, leave), zip(cost, audit))))

    def repairs():
        for (conversation,), blocks in runs_of(batches, 1):
            s = joined(stretches(blocks))
            cost, audit = min(s.items[START, end] for end in ENDS if (START, end) in s.items)
            yield conversation, s.blank, s.duplicate, s.truncated, s.illegal, cost, audit, *zip(*s.places)

    return batches_of(repairs(), _REPAIRS, 256)


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that is left.

    Users and assistants take turns, so an odd number of turns left means that the first is a system turn.
    """

    def edits():
        for conversation, audit, first, size in rows_of(batches):
            places = (p for a, n in zip(first, size) for p in range(a, a + n))
            step = -((len(audit) - audit.count(DELETE)) % 2)
            for edit in audit:
                place = None if edit == INSERT else next(places)
                if edit != DELETE:
                    yield conversation, step, place, edit, None if edit == KEEP else ("user", "assistant")[step % 2]
                    step += 1

    return batches_of(edits(), _EDITS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests():
        for (conversation,), turns in runs_of(batches, 1):
            whole, between = hashlib.sha256(), b""
            for _, _, role, text in turns:
                whole.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield conversation, whole.hexdigest()

    return batches_of(digests(), pa.schema([("conv_id", _INT), ("repaired_sha256", pa.string())]))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and one row per conversation on what was wrong.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by ``turn``, those without a
    number first, ties by role, then text.  A missing role or text reads as one space.  Rows without a
    ``conv_id`` belong to no conversation and are left out; other columns are ignored.  The first fault of a turn counts:
    ``blank`` (no visible text), ``duplicate`` (an earlier turn has the same role and text) or ``truncated``
    (the text doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns must be deleted.

    Repaired turns: ``conv_id``, ``step`` (their order), ``role``, ``text`` and ``edit``.  Conversations: the number of each
    fault, ``illegal`` (neighbours whose roles don't follow each other), ``gaps`` (turn numbers missing between
    the smallest and the largest), ``cost`` and ``audit``.
    """
    none = F.lit(" ")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", none).alias("role"), F.coalesce("text", none).alias("text")
    )
    # a long conversation spreads over many partitions, and the ids follow the order of the turns
    ranges = ["conv_id", "turn", "role", F.substring("text", 1, 32)]
    rows = rows.repartitionByRange(*ranges).sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = staged(rows.withColumn("place", F.monotonically_increasing_id()), "turns")

    said = ["conv_id", "role", "said"]
    visible = F.rtrim("text", F.lit(WHITE))
    fault = F.when(visible == "", "b").when(F.col("place") > F.col("before"), "d").when(~F.right(visible, F.lit(1)).isin(*".!?"), "t")
    named = rows.select("conv_id", "place", "role", F.sha2("text", 256).alias("said"), visible.alias("text"))
    repeated = named.groupBy(*said).agg(F.min("place").alias("before"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = named.join(repeated, said, "left").select(
        "conv_id", F.shiftright("place", BLOCK_BITS).alias("block"), "place",
        F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), F.coalesce(fault, F.lit("-")).alias("fault"),
    )
    blocks = marked.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").mapInArrow(_derive_blocks, _BLOCK_FIELDS)
    repairs = staged(
        blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_derive_conversations, _REPAIR_FIELDS), "repairs"
    )

    edits = repairs.select("conv_id", "audit", "first", "size").mapInArrow(_list_edits, _EDIT_FIELDS)
    changed = edits.where(F.col("edit") != INSERT).join(rows.select("place", "role", "text"), "place").select(
        "conv_id", "step", F.coalesce("given", "role").alias("role"), "text", "edit"
    )
    added = edits.where(F.col("edit") == INSERT).select("conv_id", "step", F.col("given").alias("role"), F.lit("").alias("text"), "edit")

    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"))
    report = gaps.join(repairs, "conv_id").select("conv_id", "gaps", *_COUNTS, "cost", "audit")
    return changed.unionByName(added), report


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of the ``conversations`` (a column ``conv_id``), and a digest of its repaired turns.

    The digest is the SHA-256 of the lines ``role:text``.  Turns pass through it one by one, so a long
    conversation needs no more memory than a short one.  A conversation without turns has zeros and empty texts.
    """
    repaired, report = repair_conversations(turns)
    ordered = repaired.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    digests = ordered.mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull()).distinct()
    return ids.join(report, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *_COUNTS, "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
