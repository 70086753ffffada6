"""Streams over messages that arrive in any order, stop and go on.  All chats are made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict

import rows
from daybook.operators.threads import related_message_groups
from daybook.sources import schemas
from daybook.streaming import groups, sessions
from test_import_and_streams import _land

MINUTE = dt.timedelta(minutes=1)


def forget_last_commit(root):
    """As after a crash between a batch's writes and its commit."""
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for stale in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, stale)):
            os.remove(os.path.join(commits, stale))


def by_walking(messages, silence):
    """Sessions of each chat by going through its messages in order."""
    chats = defaultdict(list)
    for m in messages:
        chats[m["chat"]].append((m["sent_at"], m["sender_id"]))
    out = []
    for chat, sent in chats.items():
        for at, sender in sorted(sent, key=lambda x: x[0]):
            if not out or out[-1][0] != chat or at - out[-1][2] >= silence:
                out.append([chat, at, at, 0, set()])
            out[-1][2], out[-1][3] = at, out[-1][3] + 1
            out[-1][4] |= {sender} - {None}
    return sorted((c, a.replace(tzinfo=None), b.replace(tzinfo=None), n, len(s)) for c, a, b, n, s in out)


def test_sessions_do_not_depend_on_arrival(spark, scratch):
    rng = random.Random(4)
    start = rows.utc(1969, 12, 31, 20)
    told = [{"id": i, "chat": rng.randrange(3), "sent_at": start + rng.randrange(60) * 10 * MINUTE, "sender_id": rng.choice([None, 1, 2, 3])} for i in range(90)]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    rng.shuffle(told)
    for i in range(3):
        _land(rows.messages(spark, told[i::3]), scratch, landing, f"p{i}")
        sessions.stream_sessions(spark, landing, root)
        so_far = [m for j in range(i + 1) for m in told[j::3]]
        assert sorted(map(tuple, sessions.read_sessions(spark, root).collect())) == by_walking(so_far, 30 * MINUTE)
    forget_last_commit(root)
    sessions.stream_sessions(spark, landing, root)
    assert sorted(map(tuple, sessions.read_sessions(spark, root).collect())) == by_walking(told, 30 * MINUTE)


def test_groups_equal_the_batch_after_every_batch(spark, scratch):
    rng = random.Random(8)
    told = [
        {"id": i, "chat": rng.randrange(2), "sent_at": rows.utc(2026, 7, rng.randrange(1, 4)), "reply_to": rng.choice([None, None, rng.randrange(80)]),
         "text": rng.choice(["x", "x", f"https://{rng.randrange(12)}.example/"])}
        for i in rng.sample(range(70), 60)
    ]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    for i in range(3):
        part = told[20 * i : 20 * i + 20] + told[:2]  # two messages arrive again each time
        _land(rows.messages(spark, part).dropDuplicates(schemas.MESSAGE_KEY), scratch, landing, f"p{i}")
        groups.stream_groups(spark, landing, root, "Europe/Moscow")
        if i == 1:
            forget_last_commit(root)
            groups.stream_groups(spark, landing, root, "Europe/Moscow")
        want = related_message_groups(rows.messages(spark, told[: 20 * i + 20]), "Europe/Moscow")
        assert sorted(groups.read_groups(spark, root).collect()) == sorted(want.collect())
