"""The quality classifier on made-up prose and junk: accuracy on documents it never learned from."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rostercraft.llm.quality import good_share, quality_scores

WORDS = "time river stone cloud garden window letter music paper winter summer market bridge silver forest".split()


def prose(chosen: random.Random) -> str:
    return " ".join(
        " ".join(chosen.choice(WORDS) + chosen.choice(("", "s", "ly", "ing")) for _ in range(chosen.randrange(4, 15))).capitalize() + "."
        for _ in range(chosen.randrange(1, 25))
    )


def junk(chosen: random.Random) -> str:
    words = prose(chosen).split()
    kind = chosen.randrange(4)
    if kind == 0:
        return " ".join(f"{w.upper()}!!" for w in words)
    if kind == 1:
        return " | ".join(words)
    return " ".join(words[:3] * 30) if kind == 2 else " ".join(w + chosen.choice(("$$$", "###", "&&&")) for w in words)


@pytest.fixture(scope="module")
def corpus():
    chosen = random.Random(3)
    return [(i, junk(chosen), 0) if chosen.random() < 0.2 else (i, prose(chosen), 1) for i in range(3000)]


def scores(spark, rows, good):
    documents = spark.createDataFrame([(i, t, 9.0, "x") for i, t in rows], "doc_id long, text string, score double, words string")
    return quality_scores(documents.repartition(3), spark.createDataFrame([(i, None) for i in good], "doc_id long, text string"))


def test_junk_is_found_without_examples_of_it(spark, corpus):
    good = [i for i, _, quality in corpus if quality and i % 5]
    found = {r["doc_id"]: r["score"] for r in scores(spark, [r[:2] for r in corpus], good).collect()}
    assert len(found) == len(corpus)
    unseen = [(found[i], quality) for i, _, quality in corpus if i % 5 == 0]
    assert np.mean([(s >= 0.3) == (q == 1) for s, q in unseen]) > 0.95
    assert np.mean([s >= 0.3 for s, q in unseen if q]) > 0.98


def test_share_of_good_documents():
    chosen = np.random.default_rng(1)
    good = chosen.normal(0, 1, (4000, 2))
    web = np.where(chosen.random((4000, 1)) < 0.7, chosen.normal(0, 1, (4000, 2)), chosen.normal(4, 1, (4000, 2)))
    assert abs(good_share(good, web) - 0.7) < 0.06


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, " \n\t"), (None, "One."), (4, "x" * 200_000), (5, "É 👍 \x0b ½")]
    found = scores(spark, rows, [1, 4, 77, None]).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["doc_id"] in (1, 2)}) == 1
    assert {r["score"] for r in scores(spark, rows, []).collect()} == {0.5}
    assert scores(spark, [], []).count() == 0
