"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Every block of rows is divided into lists around centroids, and a query scans the lists
whose centroids are nearest.  Vectors are rotated at random, so that the first few
dimensions of a difference already tell how long it is, and stored in column blocks.
After each column block a hypothesis test compares the partial distances with the best
results so far, and candidates that are almost surely farther away are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.llm.vectors import Match, search_in_blocks, usable
from rostercraft.session import read_table

LIST_ROWS = 256

#: Share of a block's lists that a query scans.  On vectors without clusters, the hardest
#: case, this finds over nine tenths of the true neighbours.
PROBED_SHARE = 0.6

#: A query scans at least so many lists.
MIN_PROBES = 24

#: Dimensions of a column block.
COLUMN_BLOCK = 16

#: How many standard deviations a partial distance must be too long by.
SURENESS = 2.1

#: Centroids are fitted on at most so many rows of a block.
FITTED_ROWS = 8_192
FIT_ROUNDS = 6

BLOCK_QUERIES = 512
QUERY_EVERY = 20
NEIGHBOURS = 20


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less the points' own squared lengths, which don't matter for ranks."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def fit_centroids(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Centroids of a number of lists, by rounds of assignment and averaging."""
    sample = points[random.permutation(len(points))[:FITTED_ROWS]]
    centres = sample[:count].copy()
    for _ in range(FIT_ROUNDS):
        nearest = squared_distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=count)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(np.float32)
    return centres


class ListedBlock:
    """A block of vectors in lists and column blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        random = np.random.default_rng(0)
        lengths = (vectors**2).sum(axis=1)
        # one more dimension makes all vectors equally long; the largest inner product is then the smallest distance
        level = np.column_stack([vectors, np.sqrt(lengths.max() - lengths)])
        self.rotation = np.linalg.qr(random.normal(size=(level.shape[1], level.shape[1])))[0]
        rotated = (level @ self.rotation).astype(np.float32)
        count = max(1, round(len(ids) / LIST_ROWS))
        self.centres = fit_centroids(rotated, count, random)
        nearest = squared_distances(rotated, self.centres).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.borders = np.searchsorted(nearest[order], np.arange(count + 1)).tolist()
        width = level.shape[1]
        self.cuts = [(a, min(a + COLUMN_BLOCK, width)) for a in range(0, width, COLUMN_BLOCK)]
        self.columns = [np.ascontiguousarray(rotated[order, a:b]) for a, b in self.cuts]
        self.allowed = [b / width * (1 + SURENESS / b**0.5) ** 2 for _, b in self.cuts[:-1]] + [1.0]
        self.probes = max(MIN_PROBES, int(np.ceil(PROBED_SHARE * count)))

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact inner products of the ``k`` best rows found, without the query's own."""
        turned = (np.append(query, 0) @ self.rotation).astype(np.float32)
        pieces = [turned[a:b] for a, b in self.cuts]
        order = squared_distances(turned[None], self.centres)[0].argsort()[: self.probes]
        limit, found, distances = np.inf, np.empty(0, np.int64), np.empty(0, np.float32)
        for one in order.tolist():
            alive = np.arange(self.borders[one], self.borders[one + 1])
            partial = np.zeros(len(alive), np.float32)
            for column, piece, allowed in zip(self.columns, pieces, self.allowed, strict=True):
                gap = column[alive] - piece
                partial += np.einsum("ij,ij->i", gap, gap)
                if limit < np.inf:
                    near = partial <= limit * allowed
                    alive, partial = alive[near], partial[near]
            found, distances = np.append(found, alive), np.append(distances, partial)
            if len(found) > k:  # one more than asked for, as the query itself may be among them
                limit = np.partition(distances, k)[k] * (1 + 1e-5)
                near = distances <= limit
                found, distances = found[near], distances[near]
        found = found[self.ids[found] != query_id]
        scores = self.vectors[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For every query, ``k`` vectors of nearly the largest inner product, without itself.

    Both frames have ``vec_id`` and ``vector`` (array of double, all finite); shorter
    vectors count as filled up with zeros.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and the exact ``score``, ties to the smaller ``vec_id``.  Equal vectors are
    candidates each; empty frames give an empty result.
    """

    def search(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray) -> Iterator[Match]:
        block = ListedBlock(ids, values)
        for query_id, query in zip(asked, queries, strict=True):
            yield query_id, *block.nearest(query_id, query, k)

    return search_in_blocks(vectors, queries, search, k, "double", BLOCK_QUERIES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for every 20th vector of ``embeddings``.

    Vectors that are null, zero or hold a null or non-finite component take no part.
    """
    table = read_table(spark, data_dir, "embeddings").filter(usable("embedding") & F.exists("embedding", lambda x: x != 0))
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_by_product(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)
