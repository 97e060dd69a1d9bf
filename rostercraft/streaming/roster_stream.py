"""Streaming form of the roster cleaning job: validate lines as they land.

Raw roster lines arrive as Parquet files in a landing folder, in arrival order.  The
stream maps and trims them and keeps, in Spark's keyed state store, the first line of
every group of copies, so dedup spans the whole stream and a micro-batch looks up only
its own lines, however long the stream has run.  Per batch it writes, under its batch id,
two tables:

* ``groups``  the groups it introduced: digest, first line id, landing hour, the
  trimmed values and the validation messages;
* ``hourly``  for the landing hours it touched, all lines landed so far, and the new
  valid and invalid groups.

The clean rows (:func:`clean_rows`) and the quarantine (:func:`quarantine_rows`) are
reads of ``groups``, so a batch does its validation once and writes it once.

The stream's checkpoint records which files were consumed and the state after each
batch; outputs are replaced per batch id, so a stop and restart neither loses nor
repeats a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostercraft.contract import EMPLOYEE
from rostercraft.operators.records import flat_output, typed_columns
from rostercraft.operators.validation import ERRORS, annotate
from rostercraft.plans.roster import ARRIVAL, data_columns, roster_lines
from rostercraft.session import fresh_dir
from rostercraft.streaming.batches import batch_path, on_disk_state, read_all, row_digest, table_stream, write_batch

# The columns of ``groups`` that the clean rows are built from.
CLEAN_SOURCE_SCHEMA = T.StructType(
    [T.StructField("first_line_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EMPLOYEE.names]
    + [T.StructField(ERRORS, T.ArrayType(T.StringType()))]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("valid_records", T.LongType()),
        T.StructField("invalid_records", T.LongType()),
    ]
)


def tracked_lines(raw: DataFrame) -> DataFrame:
    """State of the stream: the first line of each digest, and the lines of each landing hour.

    Every line counts under two keys, its digest and its hour.  A key is new in the batch in
    which its earliest and latest batch times are equal.
    """
    lines = roster_lines(raw)
    data = data_columns(lines)
    hour = F.date_trunc("hour", F.col("landed_at"))
    line = F.struct(*[F.col(c) for c in (*ARRIVAL, *data)])
    by_digest = F.struct(row_digest(*data).alias("digest"), F.lit(None).cast("timestamp").alias("hour"), line.alias("line"))
    by_hour = F.struct(F.lit(None).cast("string").alias("digest"), hour.alias("hour"), F.when(F.lit(False), line).alias("line"))
    return (
        lines.select(F.explode(F.array(by_digest, by_hour)).alias("key"))
        .select("key.*", F.current_timestamp().alias("batch_time"))
        .groupBy("digest", "hour")
        .agg(F.min("line").alias("first"), F.count("*").alias("lines"), (F.min("batch_time") == F.max("batch_time")).alias("new"))
    )


def process_batch(tracked: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write what one micro-batch changed in the state (see module docstring)."""
    tracked = tracked.persist()
    new = tracked.where(F.col("digest").isNotNull() & F.col("new"))
    data = [c for c in new.schema["first"].dataType.names if c not in ARRIVAL]
    annotated = annotate(
        new.select(
            "digest",
            F.col("first.line_id").alias("first_line_id"),
            F.date_trunc("hour", F.col("first.landed_at")).alias("hour"),
            *[F.col(f"first.{c}").alias(c) for c in data],
        )
    )
    groups = os.path.join(out_dir, "groups")
    write_batch(annotated, groups, batch_id)
    written = tracked.sparkSession.read.parquet(batch_path(groups, batch_id))
    firsts = written.groupBy("hour").agg(
        F.count_if(F.size(ERRORS) == 0).alias("valid_records"),
        F.count_if(F.size(ERRORS) > 0).alias("invalid_records"),
    )
    landed = tracked.where(F.col("digest").isNull()).select("hour", F.col("lines").alias("total_records"))
    hourly = landed.join(firsts, landed.hour.eqNullSafe(firsts.hour), "left").select(
        landed.hour,
        "total_records",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("valid_records", "invalid_records")],
    )
    write_batch(hourly, os.path.join(out_dir, "hourly"), batch_id)
    tracked.unpersist()


def start(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over the landing folder ``source``; returns the query.

    Without ``files_per_batch`` a trigger takes every file that has landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = tracked_lines(reader.parquet(source)).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with on_disk_state(spark):
        return writer.start()


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """First line id and the seven export columns of every clean group of the stream."""
    g = read_all(spark, os.path.join(out_dir, "groups"), CLEAN_SOURCE_SCHEMA)
    ok = g.where(F.size(ERRORS) == 0)
    return flat_output(ok.select("first_line_id", *typed_columns()), keep=("first_line_id",))


def quarantine_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every failing group of the stream: first line id, trimmed values, joined messages."""
    g = spark.read.parquet(os.path.join(out_dir, "groups"))
    data = [c for c in g.columns if c not in ("digest", "first_line_id", "hour", ERRORS, "batch_id")]
    return g.where(F.size(ERRORS) > 0).select(
        "first_line_id", *data, F.array_join(ERRORS, "; ").alias("validation_errors")
    )


def hourly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per landing hour, the lines landed and the groups that began in it."""
    h = read_all(spark, os.path.join(out_dir, "hourly"), HOURLY_SCHEMA)
    counts = h.groupBy("hour").agg(
        F.max("total_records").alias("total_records"),
        F.sum("valid_records").alias("valid_records"),
        F.sum("invalid_records").alias("invalid_records"),
    )
    copies = F.col("total_records") - F.col("valid_records") - F.col("invalid_records")
    return counts.withColumn("duplicates_removed", copies)


def catch_up(spark: SparkSession, data_dir: str, work: str | None = None) -> str:
    """Process what has landed in ``roster_rows``; returns the output folder.

    ``work`` is a lasting folder for outputs and progress: a later call with the same folder
    processes only what has landed since.  By default the run has a fresh one.
    """
    work = work or fresh_dir(spark, "roster-stream")
    source, schema = table_stream(spark, data_dir, "roster_rows")
    out = os.path.join(work, "out")
    start(spark, source, schema, out, os.path.join(work, "checkpoint")).awaitTermination()
    return out


def incremental_roster_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return clean_rows(spark, catch_up(spark, data_dir, work))


def streaming_run_summary(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return hourly_summary(spark, catch_up(spark, data_dir, work))
