"""Streaming form of the landing-area ingest: process whole files as they land.

Landed files (key, name hint, arrival time, content) arrive as Parquet files in a
landing folder in arrival order.  Each micro-batch detects, decodes and maps its
files exactly as the batch job does, finds each group of copies' first row within
the batch, and drops groups an earlier batch already introduced.  Per batch it
writes, under its batch id, ``groups`` (the groups it introduced, with digest,
first row, values and messages) and ``file_errors``.  The clean rows, the
quarantine and the dedup state (digests of earlier batches' groups) are reads of
``groups``, so a batch validates once and writes once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostercraft.contract import EMPLOYEE
from rostercraft.operators.records import flat_output, typed_columns
from rostercraft.operators.validation import COPIES, ERRORS, annotate
from rostercraft.plans.landing import bound_rows, cells_by_name, rejected_files
from rostercraft.session import fresh_dir
from rostercraft.sources.payloads import payload_table, scan
from rostercraft.streaming.batches import earlier_batches, read_all, table_stream, write_batch

SEEN_SCHEMA = T.StructType([T.StructField("digest", T.StringType())])
GROUPS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EMPLOYEE.names]
    + [T.StructField(ERRORS, T.ArrayType(T.StringType()))]
)


def process_batch(files: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = files.sparkSession
    scanned = scan(payload_table(files), contract=EMPLOYEE).cache()
    rows = bound_rows(scanned).withColumn("digest", F.sha2(F.to_json(cells_by_name()), 256))
    first = F.min(F.struct("arrived", "file_id", "record", *EMPLOYEE.names)).alias("_first")
    groups = rows.groupBy("digest").agg(first, F.count(F.lit(1)).alias(COPIES))
    seen = earlier_batches(spark, os.path.join(out_dir, "groups"), batch_id, SEEN_SCHEMA)
    new = groups.join(seen, "digest", "left_anti").select(
        "digest",
        F.col("_first.file_id").alias("file_id"),
        F.col("_first.record").alias("record"),
        *[F.col(f"_first.{c}").alias(c) for c in EMPLOYEE.names],
    )
    write_batch(annotate(new), os.path.join(out_dir, "groups"), batch_id)
    write_batch(rejected_files(scanned), os.path.join(out_dir, "file_errors"), batch_id)
    scanned.unpersist()


def start(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Start the stream over ``source``; without ``files_per_batch`` a trigger takes
    every file that has landed."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _groups(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, os.path.join(out_dir, "groups"), GROUPS_SCHEMA)


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """File id, record number and the seven export columns of every clean group."""
    ok = _groups(spark, out_dir).where(F.size(ERRORS) == 0)
    return flat_output(ok.select("file_id", "record", *typed_columns()), keep=("file_id", "record"))


def quarantine_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """File id, record number and joined messages of every failing group."""
    bad = _groups(spark, out_dir).where(F.size(ERRORS) > 0)
    return bad.select("file_id", "record", F.array_join(ERRORS, "; ").alias("validation_errors"))


def incremental_file_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest what has landed in ``landed_files``; returns all cleaned rows.

    ``work`` is a lasting folder for outputs and progress: a later call with the same folder
    processes only what has landed since.  By default the run has a fresh one.
    """
    work = work or fresh_dir(spark, "file-stream")
    source, schema = table_stream(spark, data_dir, "landed_files")
    out = os.path.join(work, "out")
    start(spark, source, schema, out, os.path.join(work, "checkpoint")).awaitTermination()
    return clean_rows(spark, out)
