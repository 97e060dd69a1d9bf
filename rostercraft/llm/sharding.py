"""Deal rows into shards uniformly at random, with shard sizes fixed in advance.

The rows that each input partition sends to each shard are counted first: a matrix drawn
from the multivariate hypergeometric distribution, exactly what a perfect shuffle of all
rows would give.  Each partition then permutes its own rows to fill its line of the
matrix, the rows are exchanged, and each cell of a shard is permuted again.  The result
is a uniform shuffle although no task ever sees more than its own part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostercraft.session import read_table

#: Shards that the ``documents`` table is dealt into.
DOCUMENT_SHARDS = 40

#: A shard is permuted in cells of about so many rows, one task each, not as a whole.
CELL_ROWS = 100_000


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (line) sends to each shard (column).

    Shard totals differ by at most one row; the lower shards take the extra ones.
    """
    total = sum(partition_rows)
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for line, rows in zip(matrix, partition_rows, strict=True):
        if room.sum() < 1_000_000_000:
            line += random.multivariate_hypergeometric(room, rows)
        else:  # numpy's bound for the direct draw; drawing the free places themselves is as exact
            places = random.choice(int(room.sum()), rows, replace=False, shuffle=False)
            line += np.bincount(np.searchsorted(np.cumsum(room), places, "right"), minlength=shards)
        room -= line
    return matrix


def dealt_cells(line: np.ndarray, cells: int, seed: int, partition: int) -> np.ndarray:
    """A cell for each row of one partition, in the rows' order.

    Cell ``s * cells + c`` is part ``c`` of shard ``s``.  The same arguments give the same
    answer, so a task that runs again deals its rows as before.
    """
    random = np.random.default_rng([seed, partition])
    parts = random.multinomial(line, np.full(cells, 1 / cells)).ravel()
    return random.permutation(np.repeat(np.arange(parts.size, dtype=np.int32), parts))


def shard_rows(rows: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Every row with a ``shard`` from 0 and its ``slot`` there, gapless from 0.

    Each assignment of rows to places is equally likely, and shard sizes differ by at most
    one.  Rows are dealt by position, so null values, repeated rows and empty texts are
    rows like any other, an empty table gives an empty result, and with fewer rows than
    shards the last shards stay empty.  Columns of ``rows`` named shard or slot are
    replaced.  ``rows`` must give the same partitions when computed again, as file scans
    do; a task that finds another number of rows than were counted stops the job.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    counted = rows.groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = [0] * (max((r["p"] for r in counted), default=-1) + 1)
    for r in counted:
        sizes[r["p"]] = r["count"]
    total = sum(sizes)
    cells = max(1, round(total / shards / CELL_ROWS))
    matrix = spark.sparkContext.broadcast(communication_matrix(sizes, shards, seed))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, done = TaskContext.get().partitionId(), 0
        line = matrix.value[p] if p < len(matrix.value) else np.zeros(shards, np.int64)
        dealt = dealt_cells(line, cells, seed, p)
        lots = np.random.default_rng([seed, p, 1])
        for batch in batches:
            here = dealt[done : done + batch.num_rows]
            done += batch.num_rows
            if len(here) == batch.num_rows:
                lot = lots.integers(0, 2**63, batch.num_rows)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(here), pa.array(lot)], names=names)
        if done != len(dealt):
            raise RuntimeError(f"partition {p} has {done} rows now and had {len(dealt)}; checkpoint the input first")

    def cell_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["id"].to_pylist():
                cell, n = np.unique(dealt_cells(matrix.value[p], cells, seed, p), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    cell_column, lot_column = unused_names(rows.columns, "cell", "lot")
    names = [*rows.columns, cell_column, lot_column]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt_rows = rows.mapInArrow(deal, f"{fields}, `{cell_column}` int, `{lot_column}` long")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spark.range(len(sizes))
        .mapInArrow(cell_sizes, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .select("cell", (F.col("cell") / cells).cast("int").alias("shard"), "n")
        .select("cell", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy(cell_column).orderBy(lot_column, *order_columns(rows)))
    placed = dealt_rows.select(F.struct(*[f"`{c}`" for c in rows.columns]).alias("row"), F.col(cell_column).alias("cell"), place.alias("place"))
    return placed.join(F.broadcast(starts), "cell").select(  # a line per cell: one for every CELL_ROWS rows
        *[F.col(f"row.`{c}`").alias(c) for c in rows.columns], "shard", (F.col("start") + F.col("place") - 1).alias("slot")
    )


def unused_names(columns: list[str], *names: str) -> list[str]:
    """The names, with as many ``_`` before them as none of the columns has."""
    taken = {c.lower() for c in columns}
    while taken & set(names):
        names = tuple(f"_{n}" for n in names)
    return list(names)


def order_columns(rows: DataFrame) -> list[str]:
    """The first orderable column, which settles the rare equal lots."""
    simple = [f.name for f in rows.schema if f.dataType.typeName() not in ("map", "variant", "array", "struct")]
    return [f"`{c}`" for c in simple[:1]]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its text's size and checksum.

    The size is the text's UTF-8 length plus 16; a null text counts as empty there, and
    its checksum is that of an empty text.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shard_rows(documents, DOCUMENT_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
