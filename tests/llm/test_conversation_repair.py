"""The repair of conversations against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import random
from functools import cache

import pytest

from rostercraft.llm.conversation_repair import Turn, cheapest_edits, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, left int"

#: The order of turns as a machine: state and initial -> next state; a repair ends in "start" or "assistant".
NEXT = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("user", "a"): "assistant",
    ("assistant", "u"): "user",
}


def slow_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest edits, those first in the alphabet on a tie, by trying all."""

    @cache
    def best(i: int, state: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and state in ("start", "assistant") else []
        options = []
        if inserts < 3:
            options += [(2, "I", i, x, inserts + 1) for x in "ua"]
        if i < len(turns):
            options.append((3, "D", i + 1, None, 0))
            if not turns[i].deleted:
                stays = int(turns[i].truncated)
                options.append((stays, "K", i + 1, turns[i].initial, 0))
                options += [(2 + stays, "R", i + 1, x, 0) for x in "ua"]
        for cost, edit, j, initial, used in options:
            if initial is None or (state, initial) in NEXT:
                rest = best(j, state if initial is None else NEXT[state, initial], used)
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=(10**9, ""))

    return best(0, "start", 0)


@pytest.mark.parametrize("size", [*range(9), 40, 120])
def test_edits_are_the_cheapest(size):
    chosen = random.Random(size)
    for _ in range(300 if size < 9 else 20):
        turns = [Turn(chosen.choice(("u", "a", "ua"[i % 2], "s", "x")), chosen.random() < 0.2, chosen.random() < 0.3) for i in range(size)]
        assert cheapest_edits(turns) == slow_edits(turns), turns


def test_long_conversation():
    turns = [Turn("ua"[i % 2], i % 97 == 5, i % 89 == 0) for i in range(20_000) if i % 101]
    cost, audit = cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost > 0


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "So."),
        (2, 4, "user", "One."),
        (2, 4, "user", "One."),
        (2, 7, "user", "Two"),
        (3, None, None, None),
        (4, 0, "assistant", "Hello! "),
        (None, 1, "user", "Who?"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    found = {r["conv_id"]: r for r in repaired_conversations(turns).collect()}
    plain = {k: (*r[1:8], [tuple(t) for t in r["repaired"]]) for k, r in found.items()}
    assert plain == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]),
        2: (2, 0, 1, 1, 2, 6, "KDR", [("user", "One."), ("assistant", "Two")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        4: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Hello! ")]),
        None: (0, 0, 0, 0, 0, 2, "KI", [("user", "Who?"), ("assistant", "")]),
    }
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
