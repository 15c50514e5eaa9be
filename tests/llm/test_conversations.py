"""Repairs against a search over all edits.  Every chat turn here is made up."""

import heapq
import itertools
import random

from wardstats.llm import conversations
from wardstats.llm.conversations import GONE, repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns):
    """The cheapest edits, and of those the first in ASCII order, by trying them in that order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 2, audit + "I", i, role))
            if i < len(turns) and turns[i] != GONE:
                cut = turns[i] in "SUA_"
                if turns[i].lower() == role:
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, role))
    return None


def test_short_conversations_like_a_search():
    for n in range(5):
        for turns in map("".join, itertools.product("suaUA-x", repeat=n)):
            assert repair(turns) == searched(turns), turns


def test_long_conversations_like_a_search():
    rng = random.Random(1)
    for n in (15, 16, 17, 40, 200):
        for noise in (0.1, 0.5, 1):
            turns = "".join(rng.choice("suaSUA-_x") if rng.random() < noise else "ua"[i % 2] for i in range(n))
            assert repair(turns) == searched(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Hi"), (1, 5, "user", " \n"),
            (2, None, None, "Odd."), (2, 3, "User", None), (3, 1, "assistant", "A."), (None, 1, "user", "x" * 50_000 + "?"), (4, 1, "user", "")]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}
    assert [tuple(t) for t in found[1].turns] == [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Hi")]
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {i: tuple(r[c] for c in counts) for i, r in found.items()} == {
        1: (2, 1, 1, 1, 1, 7, "KKDKD"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 2, "IK"), None: (0, 0, 0, 0, 0, 2, "KI"),
        4: (0, 1, 0, 0, 0, 3, "D")}
    assert [tuple(t) for t in found[3].turns] == [("user", ""), ("assistant", "A.")]
    assert conversations.repair_conversations(turns.where("false")).count() == 0
