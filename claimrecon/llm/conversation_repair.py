"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation, or no turn at all.  The edits are found by a depth-first search
under a rising cost bound, which tries edits in the order of their letters and
remembers the states that failed.  The first path that succeeds is thus the cheapest,
and the first in ASCII order among its equals.

Conversations are read turn by turn from sorted partitions.  Only a letter and a text
key of each turn are held while its edits are found, never the texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns searched at once; a longer conversation is searched stretch by stretch.
STRETCH = 48

# What the repaired turns so far end in, and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = frozenset({NOTHING, ASSISTANT})
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

PLANS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
PLAN_SCHEMA = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
)
TURNS = "conv_id long, place long, role string, text string"
TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _least_cost(turn: str) -> int:
    """What a turn costs at least, whatever surrounds it."""
    if turn == "x":
        return DELETE
    kept = 0 if turn.lower() in INITIALS else REROLE
    return min(DELETE, kept + (TRUNCATED if turn.isupper() else 0))


def _edits(turn: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost, turns used up and next state of each edit that ``state`` allows before ``turn``."""
    if turn is not None:
        yield "D", DELETE, 1, state
    expected = EXPECTED[state]
    yield "I", INSERT, 0, expected
    if turn is not None and turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        role = INITIALS.get(turn.lower())
        if role == expected or (role == SYSTEM and state == NOTHING):
            yield "K", extra, 1, role
        yield "R", REROLE + extra, 1, expected


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, start: int = NOTHING, goals: frozenset[int] = COMPLETE) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that lead from ``start`` through ``turns`` to one of ``goals``.

    A turn is one letter: its role's initial (``o`` for any other role), upper
    case if its text is cut off, or ``x`` if it must go.
    """
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + _least_cost(turn))
    ahead.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if at == len(turns) and state in goals:
            return ""
        if failed.get((at, state), -1) >= budget:
            return None
        for letter, cost, used, following in _edits(turns[at] if at < len(turns) else None, state):
            left = budget - cost
            if left >= ahead[at + used]:
                rest = search(at + used, following, left)
                if rest is not None:
                    return letter + rest
        failed[at, state] = budget
        return None

    bound = ahead[0]
    while (found := search(0, start, bound)) is None:
        bound += 1
    return bound, found


def _reachable(start: int, turns: str) -> list[int]:
    """States in which a stretch can end."""
    if start == NOTHING:
        return [NOTHING, USER, ASSISTANT] + [SYSTEM] * ("s" in turns.lower())
    return [USER, ASSISTANT] + [SYSTEM] * (start == SYSTEM)


def plan_edits(turns: str) -> tuple[int, str]:
    """``cheapest_edits`` of a conversation of any length, searched in stretches.

    After each stretch the cheapest way into every state is kept, so the outcome
    is the same as that of one search, and the work grows with the length only.
    """
    settled: list[str] = []
    ways = {NOTHING: (0, "")}
    last = max(0, len(turns) - 1) // STRETCH * STRETCH
    for low in range(0, last, STRETCH):
        stretch = turns[low : low + STRETCH]
        reached: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in ways.items():
            for end in _reachable(start, stretch):
                more, letters = cheapest_edits(stretch, start, frozenset({end}))
                way = (cost + more, edits + letters)
                reached[end] = min(way, reached.get(end, way))
        shared = os.path.commonprefix([edits for _, edits in reached.values()])
        settled.append(shared)
        ways = {state: (cost, edits[len(shared) :]) for state, (cost, edits) in reached.items()}
    outcomes = []
    for start, (cost, edits) in ways.items():
        more, letters = cheapest_edits(turns[last:], start)
        outcomes.append((cost + more, edits + letters))
    cost, edits = min(outcomes)
    return cost, "".join(settled) + edits


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order; a null role or text is one space."""
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _text("role").alias("role"), _text("text").alias("text")
    )
    return turns.withColumns({"head": F.substring("text", 1, 32), "key": F.xxhash64("role", "text")})


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, by turn (nulls first), then by role and text."""
    by = [*first, F.asc_nulls_first("turn"), "role", "head", "key"]
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *by)


class _Conversation:
    """What the turns of one conversation amount to, read in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before = None
        self.seen: set[int] = set()
        self.letters: list[str] = []

    def add(self, turn: int | None, initial: str, end: str, key: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        letter = initial if initial in INITIALS else "o"
        fault = "blank" if not end else "duplicate" if key in self.seen else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else "x"
        self.seen.add(key)
        self.letters.append(letter)

    def plan(self) -> dict:
        cost, audit = plan_edits("".join(self.letters))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit}


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or conv_id != now.conv_id:
                if now:
                    done.append(now.plan())
                now = _Conversation(conv_id)
            now.add(*turn)
        if done:
            yield pa.RecordBatch.from_pylist(done, PLAN_SCHEMA)
            done = []
    if now:
        yield pa.RecordBatch.from_pylist([now.plan()], PLAN_SCHEMA)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``conversations`` (``conv_id, turn, role, text``).

    A turn's first fault counts: ``blank`` if it has nothing but white space,
    ``duplicate`` if an earlier turn has its role and text, ``truncated`` if it
    doesn't end in a full stop, exclamation or question mark.  ``gaps`` counts turn
    numbers left out, ``illegal`` neighbours whose roles can't follow each other.
    ``audit`` has one letter per edit, in order: K keeps a turn, D deletes it, R
    gives it the role that fits, I inserts an empty one.  Null roles and texts count
    as one space, null conversation ids as one conversation, and other columns are
    ignored.
    """
    turns = _turns(conversations).withColumns(
        {"initial": F.substring("role", 1, 1), "end": F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))}
    )
    narrow = turns.select("conv_id", "turn", "role", "head", "key", "initial", "end")
    return _in_order(narrow).select("conv_id", "turn", "initial", "end", "key").mapInArrow(_plans, PLANS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out edits on turns that follow their conversation's audit."""
    conv_id, edits, at, place, state = None, "", 0, 0, NOTHING
    out: list[tuple] = []

    def put(role: str | None, text: str) -> None:
        nonlocal place, state
        state = INITIALS[role[0]] if role else EXPECTED[state]
        out.append((conv_id, place, role or ROLES[state], text))
        place += 1

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            put(None, "")
            at += 1

    for batch in batches:
        for row_conv, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                conv_id, edits, at, place, state = row_conv, audit, 0, 0, NOTHING
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    put(role if edit == "K" else None, text)
            insert()
        if out:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), TURN_SCHEMA, strict=True)]
            yield pa.record_batch(columns, schema=TURN_SCHEMA)
            out.clear()


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of ``conversations`` after the edits of their ``repair_plans``.

    The turns of a conversation come together and in order.
    """
    turns = _turns(conversations).withColumns({"audit": F.lit(None).cast("string"), "is_turn": F.lit(True)})
    heads = plans.select("conv_id", "audit", F.lit(False).alias("is_turn"))
    both = turns.unionByName(heads, allowMissingColumns=True)
    return _in_order(both, "is_turn").select("conv_id", "audit", "role", "text").mapInArrow(_apply, TURNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "repaired_sha256"]
    now, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 0:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            ids, hashes = zip(*done, strict=True)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes)], names=names)
    if digest:
        yield pa.record_batch([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of ``repaired_turns``: a digest of the lines ``role:text``."""
    return turns.select("conv_id", "place", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
