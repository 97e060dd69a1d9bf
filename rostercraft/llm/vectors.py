"""What the vector searches share: usable vectors, and queries against blocks of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task searches at once; more rows make more blocks.
BLOCK_ROWS = 1 << 16

#: A query's id with the ids and scores of its best rows in a block.
Match = tuple[int, np.ndarray, np.ndarray]

#: Called with query ids, query vectors, row ids in rising order and row vectors.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[Match]]


def usable(vector: str) -> Column:
    """True for a vector whose components are all present and finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & fine, F.lit(False))


def padded(rows: DataFrame, width: int) -> DataFrame:
    """Rows with every vector filled up with zeros to a common length."""
    kind = rows.schema["vector"].dataType.elementType
    missing = F.array_repeat(F.lit(0).cast(kind), (width - F.size("vector")).cast("int"))
    return rows.withColumn("vector", F.concat("vector", missing))


def matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of an Arrow table, in order of the ids."""
    table = table.combine_chunks().sort_by("vec_id")
    return table["vec_id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def search_in_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, score: str, chunk: int) -> DataFrame:
    """The ``k`` best rows of each query over all blocks: highest score, then smaller id.

    Rows are dealt into blocks and queries into chunks of about ``chunk`` by hashes of
    their ids, so a vector that many rows have weighs on no block more than on others.
    Every chunk is searched in every block; only its best ``k`` there are merged.
    """
    vectors, queries = vectors.select("vec_id", "vector"), queries.select("vec_id", "vector")
    rows, longest = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, longest_asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(longest or 0, longest_asked or 0, 1)
    blocks, chunks = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-asked // chunk))

    def search_block(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(search(*matrix(asked, width), *matrix(rows, width))) if len(asked) and len(rows) else []
        query_ids = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        ids = np.concatenate([f[1] for f in found] or [np.empty(0, np.int64)])
        scores = np.concatenate([f[2] for f in found] or [np.empty(0)])
        kind = pa.int64() if score == "long" else pa.float64()
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": pa.array(scores).cast(kind)})

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    sent = padded(queries, width).select("*", part(chunks).alias("chunk"), each(blocks).alias("block"))
    held = padded(vectors, width).select("*", part(blocks).alias("block"), each(chunks).alias("chunk"))
    found = (
        sent.groupBy("block", "chunk")
        .cogroup(held.groupBy("block", "chunk"))
        .applyInArrow(search_block, f"query_id long, vec_id long, score {score}")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
