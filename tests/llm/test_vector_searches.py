"""The vector searches against brute force on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rostercraft.llm import adaptive_scan, bit_sliced_index, vectors


def brute_force(values: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = values @ values[query]
    order = [i for i in np.lexsort((np.arange(len(values)), -scores)).tolist() if i != query]
    return [(i, scores[i]) for i in order[:k]]


@pytest.mark.parametrize("block_rows", [vectors.BLOCK_ROWS, 100])
def test_bit_sliced_index_is_exact_with_ties(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    values = np.random.default_rng(1).integers(-40, 40, (300, 9))
    values[50:150] = values[50]
    values[3] = 0
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<long>")
    found = bit_sliced_index.integer_top_k(rows, rows.filter("vec_id % 10 = 0 or vec_id = 3"), 5).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    asked = [*range(0, 300, 10), 3]
    assert got == {(q, r + 1): m for q in asked for r, m in enumerate(brute_force(values, q, 5))}


def test_adaptive_scan_finds_nearly_all_neighbours(spark):
    values = np.random.default_rng(2).normal(size=(9000, 32)) * np.random.default_rng(3).uniform(0.5, 2, (9000, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>")
    found = adaptive_scan.nearest_by_product(rows, rows.filter("vec_id % 100 = 0"), 20).toPandas()
    assert len(found) == 90 * 20 and not (found.query_id == found.vec_id).any()
    hits = sum(len({i for i, _ in brute_force(values, q, 20)} & set(own.vec_id)) for q, own in found.groupby("query_id"))
    assert hits >= 0.9 * 90 * 20
    assert np.allclose(found.score, [values[q] @ values[i] for q, i in zip(found.query_id, found.vec_id)])


def test_searches_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>"
    odd = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0])]
    kept = spark.createDataFrame(odd, schema).filter(vectors.usable("embedding")).withColumnRenamed("embedding", "vector")
    assert [tuple(r) for r in adaptive_scan.nearest_by_product(kept, kept, 5).orderBy("query_id").collect()] == [(0, 1, 5, 1.0), (5, 1, 0, 1.0)]
    assert adaptive_scan.nearest_by_product(kept.limit(0), kept.limit(0), 5).count() == 0
