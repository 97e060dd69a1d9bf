"""Exact top-k search by integer inner product over a bit-sliced index.

Each component of a block of vectors is stored as bit slices: one bitmap per binary digit
with a bit for each row.  A query adds up the slices of all components, weighted by its
own digits, with bitmap arithmetic alone; that gives the slices of every row's score.
Walking from the most significant slice down then separates the best rows from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.llm.vectors import Match, search_in_blocks, usable
from rostercraft.session import read_table

#: Queries that one task asks a block.
BLOCK_QUERIES = 256

QUERY_EVERY = 50
NEIGHBOURS = 5


def packed(bits: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words from one boolean a row."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, -len(data) % 8)).view(np.uint64)


class BitSlices:
    """The bit-sliced form of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.rows = packed(np.ones(len(vectors), bool))
        self.lowest = vectors.min(axis=0)
        above = vectors - self.lowest
        self.slices = [
            [packed(column >> bit & 1) for bit in range(int(column.max()).bit_length())] for column in above.T
        ]

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's score, less a number that is the same for all rows.

        A negative weight adds the complement of a component instead.
        """
        columns: list[list[np.ndarray]] = [[]]
        for weight, slices in zip(query.tolist(), self.slices, strict=True):
            digits = slices if weight > 0 else [~s for s in slices]
            for place in range(abs(weight).bit_length()):
                if abs(weight) >> place & 1:
                    while len(columns) < place + len(digits):
                        columns.append([])
                    for i, digit in enumerate(digits):
                        columns[place + i].append(digit)
        return add_columns(columns)

    def best(self, query: np.ndarray, k: int, without: np.ndarray) -> np.ndarray:
        """Positions of the ``k`` rows of highest score; of equal ones, the first.

        ``without`` marks rows that take no part.
        """
        chosen, open_rows = np.zeros_like(self.rows), self.rows & ~without
        for digit in reversed(self.score_slices(query)):
            ones = open_rows & digit
            count = int(np.bitwise_count(ones).sum())
            if count > k:
                open_rows = ones
            else:
                chosen |= ones
                open_rows &= ~digit
                k -= count
        return np.concatenate([positions(chosen), positions(open_rows)[:k]])


def positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_columns(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Binary addition of many bitmaps: three of one place become one there and a carry."""
    total, place = [], 0
    while place < len(columns):
        own = columns[place]
        if len(own) > 1 and place + 1 == len(columns):
            columns.append([])
        while len(own) > 2:
            a, b, c = own.pop(), own.pop(), own.pop()
            both = a ^ b
            own.insert(0, both ^ c)
            columns[place + 1].append(a & b | both & c)
        if len(own) == 2:
            a, b = own
            columns[place + 1].append(a & b)
            own = [a ^ b]
        total += own or [np.zeros_like(total[0])] if total or own else []
        place += 1
    return total


def integer_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for every query, without itself.

    Both frames have ``vec_id`` and ``vector`` (array of long).  Shorter vectors count as
    filled up with zeros.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores go to the smaller ``vec_id``, so equal vectors are told apart, and a query
    with fewer than ``k`` candidates gets them all.  Empty frames give an empty result.
    """

    def search(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray) -> Iterator[Match]:
        index = BitSlices(values)
        for query_id, query in zip(asked, queries, strict=True):
            best = index.best(query, k, packed(ids == query_id))
            yield query_id, ids[best], values[best] @ query

    return search_in_blocks(vectors, queries, search, k, "long", BLOCK_QUERIES)


def nearest_quantised(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector of ``embeddings`` after rounding to 1/256.

    Each component x becomes floor(256 x).  Vectors that are null or hold a null or
    non-finite component take no part.
    """
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").filter(usable("embedding"))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = table.select("vec_id", rounded.alias("vector"))
    return integer_top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)
