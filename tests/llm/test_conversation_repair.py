"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from claimrecon.llm import conversation_repair as repair

VALID = re.compile(r"(s?(ua)+)?")


def _all_edits(turns: str, most: int):
    """Cost and letters of every valid repair with at most ``most`` insertions, by trial of all edits."""
    slots = [("K", "D", "U", "A")] * len(turns)
    for choice in itertools.product(*slots):
        for inserts in range(most + 1):
            for at in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
                for added in itertools.product("ua", repeat=inserts):
                    letters, roles, cost, extra = [], [], 2 * inserts, list(zip(at, added, strict=True))
                    for i in range(len(turns) + 1):
                        for place, role in extra:
                            if place == i:
                                letters.append("I")
                                roles.append(role)
                        if i == len(turns):
                            break
                        turn, edit = turns[i], choice[i]
                        letters.append({"U": "R", "A": "R"}.get(edit, edit))
                        if edit == "D":
                            cost += 3
                            continue
                        roles.append(turn.lower() if edit == "K" else edit.lower())
                        cost += (0 if edit == "K" else 2) + turn.isupper() + (1000 if turn == "x" else 0)
                    if VALID.fullmatch("".join(roles)):
                        yield cost, "".join(letters)


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(4)
    cases = {"".join(rng.choice("suaoxSUAO") for _ in range(rng.randint(0, 4))) for _ in range(60)}
    for turns in cases:
        assert repair.cheapest_edits(turns) == min(_all_edits(turns, 2)), turns


def test_long_conversations_searched_in_stretches_give_the_same(monkeypatch):
    rng = random.Random(6)
    for _ in range(60):
        turns = "".join(rng.choice("uauauasoxUA") for _ in range(rng.randint(0, 40)))
        monkeypatch.setattr(repair, "STRETCH", 1000)
        whole = repair.plan_edits(turns)
        monkeypatch.setattr(repair, "STRETCH", 7)
        assert repair.plan_edits(turns) == whole


def test_conversations_are_counted_and_repaired(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "cut of"), (2, 4, "tool", "x!"),
        (3, None, None, None), (3, None, "user", " \t"),
        (None, 5, "assistant", "Alone. "),
    ]
    frame = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    plans = repair.repair_plans(frame)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 7, "KDKD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = repair.repaired_turns(frame, plans)
    lines: dict = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be kind.", "user:Hi.", "assistant:Hello."],
        2: ["user:One?", "assistant:cut of"],
        None: ["user:", "assistant:Alone. "],
    }
    digests = {r.conv_id: r.repaired_sha256 for r in repair.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    assert repair.repair_plans(frame.where("false")).collect() == []
