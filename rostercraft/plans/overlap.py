"""Finds exports that were sent again: how many lines each shares with every earlier one.

Lines are first brought together by the set of exports that hold them, so a line costs nothing
more for being like many others: all lines that the same exports hold count as one set with a
weight.  Each task then adds up the sets of a few exports, and holds one counter for each of
their earlier ones.  No line is paired with another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostercraft.plans.roster import roster_lines, data_columns
from rostercraft.session import fresh_dir, read_table

#: Exports whose shared lines are counted together.
BLOCK = 32


def numbered_exports(exports: DataFrame) -> DataFrame:
    """``export_id`` and ``number``, its place in order of landing, from 0.

    Exports are numbered within the day on which they landed, and days add what came before.
    """
    day = F.to_date("landed_at")
    within = Window.partitionBy(day).orderBy("landed_at", "export_id")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = exports.groupBy(day.alias("day")).count().select("day", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    placed = exports.select("export_id", day.alias("day"), (F.row_number().over(within) - 1).alias("place"))
    return placed.join(days, "day").select("export_id", (F.col("earlier") + F.col("place")).cast("int").alias("number"))


def closest_earlier(held: DataFrame) -> DataFrame:
    """For each set member: its lines, and the earlier member that shares most of them.

    ``held`` has ``exports`` (sorted numbers) and ``lines``, how many lines exactly these exports hold.
    Result: ``number``, ``closest``, ``distinct_lines`` and ``shared_lines`` of every export that shares any.
    """
    names = ["number", "closest", "distinct_lines", "shared_lines"]
    blocks = F.array_distinct(F.transform("exports", lambda e: F.floor(e / BLOCK).cast("int")))

    def best(block: int, counts: np.ndarray) -> pa.RecordBatch:
        rows = []
        for number, own in enumerate(counts, block * BLOCK):
            if number and own[:number].any():
                closest = int(own[:number].argmax())
                rows.append((number, closest, int(own[number]), int(own[closest])))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, None
        for batch in batches:
            exports = batch["exports"]
            flat, ends = exports.flatten().to_numpy(), np.diff(exports.offsets.to_numpy()).cumsum()
            for own, new, lines in zip(np.split(flat, ends[:-1]), batch["block"].to_pylist(), batch["lines"].to_pylist(), strict=True):
                if new != block:
                    if counts is not None:
                        yield best(block, counts)
                    block, counts = new, np.zeros((BLOCK, (new + 1) * BLOCK), np.int64)
                own = own[: np.searchsorted(own, (block + 1) * BLOCK)]
                counts[np.ix_(own[np.searchsorted(own, block * BLOCK) :] - block * BLOCK, own)] += lines
        if counts is not None:
            yield best(block, counts)

    spread = held.select("exports", "lines", F.explode(blocks).alias("block")).repartition("block").sortWithinPartitions("block")
    return spread.mapInArrow(count, ", ".join(f"{n} long" for n in names))


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export that shares lines with an earlier one, with the one that shares most.

    Lines are compared trimmed, over all data columns; null is unlike empty text.
    """
    numbers = numbered_exports(read_table(spark, data_dir, "roster_exports"))
    numbers.write.parquet(folder := os.path.join(fresh_dir(spark, "overlap"), "exports"))
    numbers = spark.read.parquet(folder)
    lines = roster_lines(read_table(spark, data_dir, "roster_rows"))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*data_columns(lines))), 256)).alias("digest")
    holders = lines.select("export_id", digest).join(numbers, "export_id").groupBy("digest").agg(F.collect_set("number").alias("exports"))
    held = holders.groupBy(F.sort_array("exports").alias("exports")).agg(F.count("*").alias("lines"))
    found = closest_earlier(held)
    closest = numbers.select(F.col("export_id").alias("closest_export_id"), F.col("number").alias("closest"))
    return (
        found.join(numbers, "number")
        .join(closest, "closest")
        .select("export_id", "closest_export_id", "distinct_lines", "shared_lines")
    )
