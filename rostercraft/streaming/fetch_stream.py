"""Streaming form of the fetch: fetch newly queued URLs once each, as they arrive.

Queued requests arrive as Parquet files in a queue folder in request order.  Each
micro-batch drops requests that an earlier batch already handled (the ``done``
state table), fetches the rest with the retry rules of
:func:`rostercraft.sources.fetch.fetch`, and writes under its batch id the
``results`` (with bodies), the ``errors`` and the ``done`` request ids.  Requests whose
results are recorded are never fetched again, also not when their batch is replayed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostercraft.session import fresh_dir, read_table
from rostercraft.sources import fetch as fetching
from rostercraft.streaming.batches import batch_path, batch_written, earlier_batches, read_all, table_stream, write_batch

DONE_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())])
RESULT_SCHEMA = T.StructType([f for f in fetching.FETCH_SCHEMA.fields])


def process_batch(
    requests: DataFrame, batch_id: int, out_dir: str, recording: DataFrame | None, bodies: DataFrame | None
) -> None:
    """Record the results of a batch's requests.

    A batch that is replayed after its results were written in full takes them as they are.
    Without a ``recording`` of answers the URLs are fetched over the network.
    """
    spark = requests.sparkSession
    results = os.path.join(out_dir, "results")
    if not batch_written(spark, results, batch_id):
        fetch_batch(requests, batch_id, out_dir, recording, bodies)
    written = spark.read.parquet(batch_path(results, batch_id))
    write_batch(written.where(F.col("error").isNotNull()).drop("content"), os.path.join(out_dir, "errors"), batch_id)
    write_batch(written.select("request_id"), os.path.join(out_dir, "done"), batch_id)


def fetch_batch(
    requests: DataFrame, batch_id: int, out_dir: str, recording: DataFrame | None, bodies: DataFrame | None
) -> None:
    """Fetch what no earlier batch has, and write the results."""
    spark = requests.sparkSession
    done = earlier_batches(spark, os.path.join(out_dir, "done"), batch_id, DONE_SCHEMA)
    todo = requests.join(done, "request_id", "left_anti")
    fetched = fetching.fetch(todo, recording)
    if bodies is not None:
        fetched = fetching.with_bodies(fetched, bodies)
    write_batch(fetched, os.path.join(out_dir, "results"), batch_id)


def start(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint: str,
    recording: DataFrame,
    bodies: DataFrame,
    files_per_batch: int | None = None,
):
    """Start the stream over the queue ``source``; without ``files_per_batch`` a
    trigger takes every queued file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir, recording, bodies))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def results(spark: SparkSession, out_dir: str) -> DataFrame:
    r = read_all(spark, os.path.join(out_dir, "results"), RESULT_SCHEMA)
    return r.select("request_id", "url", "attempts", "status", "file_id", "file_name", "error")


def incremental_fetch(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Fetch what is queued in ``fetch_requests``; returns every request's result.

    ``work`` is a lasting folder for outputs and progress: a later call with the same folder
    fetches only requests that were queued since.  By default the run has a fresh one.
    """
    work = work or fresh_dir(spark, "fetch-stream")
    recording = read_table(spark, data_dir, "fetch_attempts")
    bodies = read_table(spark, data_dir, "landed_files").select("file_id", "content")
    source, schema = table_stream(spark, data_dir, "fetch_requests")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    start(spark, source, schema, out, checkpoint, recording, bodies).awaitTermination()
    return results(spark, out)
