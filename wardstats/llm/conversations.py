"""Repairing the structure of chat conversations.

A well-formed conversation has an optional system turn, then user and assistant in turn, ending with the
assistant.  Turns that break this are kept, given another role, or deleted, and missing turns are inserted
empty, at the least total cost.

The target's roles follow from its length, so the turns are aligned with the target of each feasible length
by Wagner and Fischer's table.  The cheapest alignment so far bounds the lengths worth trying and, as Ukkonen
showed, the band of the table that can still matter.  Of equally cheap repairs the one whose audit (the edits'
initials) comes first in ASCII order wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which ties are broken
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
LEGAL = ("su", "ua", "au")
FULL = {"u": "user", "a": "assistant"}
BLOCK = 16

# A turn as the alignment sees it: the initial of its role if it is s, u or a (else "-"), in upper case if
# the turn is truncated; "x" for a turn that must go.
GONE = "x"

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
RESULT = f"conv_id {{id}}, {' long, '.join(COUNTS)} long, audit string, turns array<struct<role:string,text:string>>"
REPAIRED = [*[pa.field(name, pa.int64()) for name in COUNTS], pa.field("audit", pa.string()),
            pa.field("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


def target(before: str, length: int, after: str) -> str | None:
    """The roles of ``length`` target turns that follow the role ``before`` ("" at the start) and end with the role ``after``."""
    if length == 0:
        return "" if before == after else None
    flows = {"": ("ua" * length, "s" + "ua" * length), "u": ("au" * length,)}.get(before, ("ua" * length,))
    return next((roles[:length] for roles in flows if roles[length - 1] == after), None)


def align(turns: str, roles: str, limit: float) -> tuple[float, str]:
    """The cost and audit of the best edits that turn ``turns`` into ``roles``; infinite if above ``limit``."""
    n, m = len(turns), len(roles)
    rest = [[math.inf] * (m + 2) for _ in range(n + 2)]  # the cost from a cell to the end
    rest[n][m] = 0
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            # Leaving the diagonals between start and end takes insertions or deletions that must be made up for.
            lead, trail = j - i, (m - j) - (n - i)
            if sum(INSERT_COST * d if d > 0 else -DELETE_COST * d for d in (lead, trail)) > limit:
                continue
            if i < n or j < m:
                rest[i][j] = min(cost + rest[a][b] for _, cost, a, b in _edits(turns, roles, i, j))
    if rest[0][0] > limit:
        return math.inf, ""
    i, j, audit = 0, 0, []
    while i < n or j < m:
        edit, i, j = next((e, a, b) for e, cost, a, b in _edits(turns, roles, i, j) if cost + rest[a][b] == rest[i][j])
        audit.append(edit)
    return rest[0][0], "".join(audit)


def _edits(turns: str, roles: str, i: int, j: int) -> Iterator[tuple[str, float, int, int]]:
    """The edits possible at a cell of the table, in the order of their initials, with the cells they lead to."""
    if i < len(turns):
        yield DELETE, DELETE_COST, i + 1, j
    if j < len(roles):
        if roles[j] != "s":
            yield INSERT, INSERT_COST, i, j + 1
        if i < len(turns) and turns[i] != GONE:
            cut = TRUNCATED_COST if turns[i].isupper() or turns[i] == "_" else 0
            if turns[i].lower() == roles[j]:
                yield KEEP, cut, i + 1, j + 1
            elif roles[j] != "s":
                yield REROLE, REROLE_COST + cut, i + 1, j + 1
    yield "", math.inf, len(turns) + 1, len(roles) + 1


@lru_cache(maxsize=1 << 16)
def best_repair(turns: str, before: str, after: str) -> tuple[float, str]:
    """The cheapest repair of ``turns`` between the roles ``before`` and ``after``, over targets of every feasible length."""
    n = len(turns)
    best = (math.inf, "")
    for shift in range(2 * n + 3):  # lengths n, n + 1, n - 1, n + 2, ...
        for length in {n + shift, n - shift}:
            least = INSERT_COST * shift if length > n else DELETE_COST * shift
            if length >= 0 and least <= best[0] and (roles := target(before, length, after)) is not None:
                best = min(best, align(turns, roles, best[0]))
    return best


def repair(turns: str) -> tuple[int, str]:
    """The cheapest repair of a whole conversation.

    Long ones are aligned in blocks, for every role that can stand before and after a block.  The best
    repairs of neighbouring blocks join to the best of both, because two audits of equal cost between the
    same roles never begin one another.
    """
    paths = {"": (0, "")}
    for start in range(0, max(1, len(turns)), BLOCK):
        block, last = turns[start:start + BLOCK], start + BLOCK >= len(turns)
        ends = {}
        for after in ("", "a") if last else ("", "s", "u", "a"):
            options = [(cost + more, audit + edits) for before, (cost, audit) in paths.items()
                       for more, edits in [best_repair(block, before, after)] if more < math.inf]
            if options:
                ends[after] = min(options)
        paths = ends
    return min(paths.values())


def _repaired(conversation: list[tuple]) -> dict:
    """The result row of one conversation, from its turns ``(turn, role, text)`` in order."""
    faults, seen, codes = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in conversation:
        body = text.strip(SPACE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if not body.endswith(ENDINGS) else None)
        seen.add((role, text))
        code = role[:1] if role[:1] in ("s", "u", "a") else "-"
        codes.append(GONE if fault in ("blank", "duplicate") else code.upper().replace("-", "_") if fault else code)
        if fault:
            faults[fault] += 1
    initials = [role[:1] for _, role, _ in conversation]
    numbers = {turn for turn, _, _ in conversation if turn is not None}
    cost, audit = repair("".join(codes))
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "cost": int(cost), "audit": audit, "turns": apply_audit(conversation, audit)}


def apply_audit(conversation: list[tuple], audit: str) -> list[dict]:
    """The turns that an audit's edits leave."""
    turns, source = [], iter(conversation)
    length = len(audit) - audit.count(DELETE)
    for edit in audit:
        wanted = FULL["ua"[(len(turns) + length) % 2]]  # the last turn is the assistant's
        _, role, text = (None, wanted, "") if edit == INSERT else next(source)
        if edit != DELETE:
            turns.append({"role": role if edit == KEEP else wanted, "text": text})
    return turns


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and its repaired turns.

    Turns are taken by number, null first, then by role and text.  A null role or text counts as one space.
    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that as
    their first fault, ``illegal`` the neighbours whose roles may not follow each other.  Blank and duplicate
    turns are always deleted.  An empty table gives no rows.

    One worker holds one conversation at a time, as the training example it becomes.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, current, schema = [], None, None
        for batch in batches:
            schema, done = pa.schema([batch.schema.field("conv_id"), *REPAIRED]), []
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation and conv != current:
                    done.append({"conv_id": current} | _repaired(conversation))
                    conversation = []
                current = conv
                conversation.append(tuple(turn))
            yield pa.RecordBatch.from_pylist(done, schema)
        if conversation:
            yield pa.RecordBatch.from_pylist([{"conv_id": current} | _repaired(conversation)], schema)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, RESULT.format(id=turns.schema["conv_id"].dataType.simpleString()))
