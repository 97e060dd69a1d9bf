"""Backfill helper: land a table's rows in a folder slice by slice, in arrival order.

A table's rows are cut into a few consecutive time slices of the arrival column and
each slice is written as its own folder, in order, by an ordinary parallel write
(as many files as the data needs).  After each slice lands, an optional callback
runs, typically a streaming query with an ``availableNow`` trigger that catches up
on what has landed: each such run takes the new slice as one micro-batch, so
batches follow arrival order whatever the number or timestamps of the files.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_as_files(
    df: DataFrame,
    arrival: str,
    dest_dir: str,
    slices: int = 4,
    on_landed: Callable[[str], None] | None = None,
) -> list[str]:
    """Write ``df`` to ``dest_dir`` as ``slices`` Parquet folders ordered by ``arrival``.

    Cut points are approximate quantiles of the arrival time, so slices hold similar
    row counts; every row lands in exactly one slice.  ``on_landed(path)`` runs after
    each slice is complete.  Returns the slice paths in the order they were written.
    """
    micros = F.unix_micros(F.col(arrival))
    keyed = df.withColumn("_arrival_us", micros)
    probs = [k / slices for k in range(1, slices)]
    cuts = sorted(set(keyed.approxQuantile("_arrival_us", probs, 0.001))) if probs else []
    edges = [None, *cuts, None]
    paths = []
    for k in range(len(edges) - 1):
        lo, hi = edges[k], edges[k + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_arrival_us") >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.col("_arrival_us") < F.lit(int(hi)))
        path = os.path.join(dest_dir, f"slice-{k:05d}")
        keyed.where(cond).drop("_arrival_us").write.mode("error").parquet(path)
        paths.append(path)
        if on_landed is not None:
            on_landed(path)
    return paths
