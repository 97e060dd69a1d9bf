"""The audit of filter orders against a plain run of every order over made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from rostercraft.llm.filter_audit import FIELDS, audit_orders, corpus_failures

DOCUMENTS = "doc_id long, text string, source string, A string, n long"


def slow_failures(rows: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        smaller = (r for r in rows if doc_id is not None and r[0] is not None and r[0] < doc_id)
        found.append(fails | ({"E"} if any((r[1] or "") == text for r in smaller) else set()))
    return found


def slow_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    fails, found = slow_failures(rows), {}
    shapley = Counter()
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails, strict=True) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                shapley[part, name] += len(gone)
                found[part, order, step] = (
                    len(left),
                    len(gone),
                    sum(name in f for _, f in own) - len(gone),
                    sum(f == {name} for _, f in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d, _ in gone),
                    sum(labels.get(d, (0, 0))[1] == 1 for d, _ in gone),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def audit(spark, rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    documents = spark.createDataFrame([(*r, "x", 7) for r in rows], DOCUMENTS).repartition(3)
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_orders(corpus_failures(documents, marks), "source", "ABCDE").collect()
    result = {(r["part"], r["filter_order"], r["step"]): tuple(r[f] for f in FIELDS) for r in found}
    assert len(result) == len(found)
    return result


def test_audit_equals_running_every_order(spark):
    """Made-up texts that fail each filter alone or with others, with copies within and across sources."""
    prose = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", " \t\x0b", prose, prose + " A|", "aa " * 300, "AB " * 300, prose.upper(), "x" * 50_000, "É ÀÉ", "a b"]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts * 3)]
    rows += [(90, prose, None), (91, prose, ""), (3, prose, "s0"), (3, prose, "s1"), (None, prose, "s0"), (-5, "aa " * 300, "s2")]
    labels = {i: (i % 2, i % 3 % 2) for i in range(40)} | {90: (None, 1), 999: (1, 1), None: (1, 1)}
    expected = slow_audit(rows, {k: v for k, v in labels.items() if k is not None})
    assert audit(spark, rows, labels) == expected


def test_empty_tables(spark):
    assert audit(spark, [], {}) == {}
    found = audit(spark, [(1, "one", "s")], {})
    assert len(found) == 600 and found["s", "ABCDE", 1] == (0, 1, 0, 1, 0, 0, 120)
