"""Positions of rows in the files of a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, the place of each row (from 0) in the table's files, which are taken by path.

    ``df`` is a table as read from files; columns may have been renamed or chosen since and rows
    filtered out, which then aren't counted.  The result depends on the files alone, not on how
    they are split over tasks.  One pass counts the rows of each split of a file, a second one
    adds the rows of all splits before it.  Only the counts, one for each split, go through a
    single task.  An empty table gives an empty result.
    """
    split, row, start = (f"__{name}_{part}" for part in ("split", "row", "start"))
    place = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(split)
    try:
        marked = df.select("*", place, F.monotonically_increasing_id().alias(row))
    except AnalysisException as error:
        raise ValueError("only rows of a table that is read from files have positions") from error
    sizes = marked.groupBy(split).agg(F.count("*").alias("size"), F.min(row).alias("first"))
    before = F.sum("size").over(Window.orderBy(split).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(split, (F.coalesce(before, F.lit(0)) - F.col("first")).alias(start))
    position = (F.col(row) + F.col(start)).alias(name)
    return marked.join(starts, split).select(*[F.col(f"`{c}`") for c in df.columns], position)
