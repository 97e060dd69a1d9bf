"""Repairs conversations whose turns are lost, empty, repeated or given to the wrong speaker.

A sound conversation is a user's turn and an assistant's turn, again and again, perhaps after
one system turn.  A conversation is repaired by the cheapest edits that give such an order.
Its turns are aligned with the order of every feasible length by the table of Wagner and
Fischer.  The table runs from the end, where all orders are alike, so one table serves all
lengths.  It is cut to a band as Ukkonen does: a cell that costs more than the cheapest one of
its row and the edits that lead from there to any other order can't be part of a cheapest
repair.  The lengths that cost least are traced back, and their audits compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = frozenset({"su", "ua", "au"})

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: What it costs at most to go from the cheapest cell of a row to another order: two inserted turns.
DETOUR = 2 * INSERT

#: Stands for cells outside the band.
OUTSIDE = 1 << 60

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


class Turn(NamedTuple):
    """What the alignment needs to know about a turn."""

    initial: str
    deleted: bool
    truncated: bool


class Row(NamedTuple):
    """The band of one row of the table: costs of cells from ``first`` on, less ``base``."""

    first: int
    base: int
    costs: bytes

    def cost(self, left: int) -> int:
        at = left - self.first
        return self.base + self.costs[at] if 0 <= at < len(self.costs) and self.costs[at] <= DETOUR else OUTSIDE


def speaker(left: int) -> str:
    """Whose turn comes when ``left`` turns are left."""
    return "a" if left % 2 else "u"


def band(first: int, costs: list[int]) -> Row:
    """The cells that can be part of a cheapest repair."""
    base = min(costs)
    near = [i for i, c in enumerate(costs) if c - base <= DETOUR]
    return Row(first + near[0], base, bytes(min(c - base, DETOUR + 1) for c in costs[near[0] : near[-1] + 1]))


def alignment(turns: list[Turn]) -> list[Row]:
    """For each turn and number of turns left in the target: the cost from there to the end."""
    rows = [band(0, [INSERT * left for left in range(3)])]
    for turn in reversed(turns):
        below, costs = rows[-1], []
        for left in range(below.first, below.first + len(below.costs) + 3):
            cost = below.cost(left) + DELETE
            if left and not turn.deleted:
                cost = min(cost, below.cost(left - 1) + REROLE * (turn.initial != speaker(left)) + turn.truncated * TRUNCATED)
            costs.append(min(cost, costs[-1] + INSERT) if costs else cost)
        rows.append(band(below.first, costs))
    return rows[::-1]


def trace(turns: list[Turn], rows: list[Row], start: int, left: int) -> str:
    """The edits from turn ``start`` on, those first in the alphabet where several cost the same."""
    edits, i = [], start
    while i < len(turns) or left:
        cost = rows[i].cost(left)
        if i < len(turns) and rows[i + 1].cost(left) + DELETE == cost:
            edits.append("D")
            i += 1
        elif left and rows[i].cost(left - 1) + INSERT == cost:
            edits.append("I")
            left -= 1
        else:
            edits.append("K" if turns[i].initial == speaker(left) else "R")
            i, left = i + 1, left - 1
    return "".join(edits)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: one of D, I, K and R for each edit in order."""
    rows = alignment(turns)
    found = [(rows[0].cost(n), 0, n) for n in range(rows[0].first, rows[0].first + len(rows[0].costs)) if n % 2 == 0]
    for i, turn in enumerate(turns):
        if turn.initial == "s" and not turn.deleted:  # the system turn that is kept; all before it go
            after, cost = rows[i + 1], DELETE * i + turn.truncated * TRUNCATED
            if cost + after.base > min(found, default=(OUTSIDE,))[0]:
                continue
            lengths = range(max(2, after.first), after.first + len(after.costs))
            found += [(cost + after.cost(n), i + 1, n) for n in lengths if n % 2 == 0]
    least = min(found)[0]
    return least, min("D" * (i - 1) + "K" * (i > 0) + trace(turns, rows, i, n) for cost, i, n in found if cost == least)


def repaired_turns(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """Role and text of every turn after the edits of ``audit``."""
    left, at, done = len(audit) - audit.count("D"), 0, []
    for edit in audit:
        if edit == "I":
            done.append(("assistant" if left % 2 else "user", ""))
        elif edit != "D":
            role, text = rows[at]
            done.append((role if edit == "K" else "assistant" if left % 2 else "user", text))
        at += edit != "I"
        left -= edit != "D"
    return done


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, cost, audit and repaired turns of one conversation's (turn, role, text) in order."""
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        words = text.rstrip(SPACE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None
        if not fault and not words.endswith(SENTENCE_ENDS):
            fault = "truncated"
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns)
    return gaps, *faults.values(), illegal, cost, audit, repaired_turns([r[1:] for r in rows], audit)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) after its repair.

    Turns are taken by number, null first, then by role and text; a null role or text is one
    space.  Keeping a turn costs nothing, giving it to the user or assistant 2, deleting it 3 and
    inserting an empty turn 2; blank turns and repeats of an earlier role and text must go, and a
    truncated turn (no sentence end) that stays adds 1.  Result: ``conv_id``; the numbers of missing
    turn numbers (``gaps``), of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours; ``cost`` and ``audit`` of the edits; and the ``repaired`` turns.  Rows without a
    conversation make one of their own.  An empty table gives an empty result.

    One task holds one conversation at a time; other columns don't matter.
    """
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )
    kind = ordered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(part.split()[0] for part in RESULT.split(", ")[:7]), "repaired"]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        key_type = None

        def result() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            repaired = [[{"role": r, "text": t} for r, t in own] for own in columns.pop()]
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            kinds = [key_type, *[pa.int64()] * 6, pa.string()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(repaired, pa.list_(turn))], names=names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch["conv_id"].type
                yield batch

        for key, own in groupby(rows(typed()), itemgetter(0)):
            done.append((key, *repair([r[1:] for r in own])))
            size += sum(len(t) for _, t in done[-1][-1]) + 100
            if size > 4_000_000:
                yield result()
                done, size = [], 0
        if done:
            yield result()

    return ordered.mapInArrow(run, f"conv_id {kind}, {RESULT}")
