"""Exactly-once micro-batch outputs and cross-batch state for ``foreachBatch`` jobs.

Every output of micro-batch ``b`` is written to ``<table>/batch_id=<b>`` with
overwrite, so a batch that Structured Streaming replays after a failure or a stop
replaces its own earlier attempt instead of adding to it.  State that later batches
need is either in Spark's state store (:func:`on_disk_state`) or an ordinary output table
of which a batch reads only the partitions of *earlier* batches; both ways a replay sees
exactly the state it saw the first time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rostercraft.session import read_table


#: Keep keyed state on the executors' disks, and save only what a batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def on_disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep state that may outgrow memory; the session's settings come back."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> tuple[str, StructType]:
    """Where a stream finds the files of the table ``name``, and their schema.

    The path is a pattern, since a stream takes one for a single file as well as a folder.
    """
    return os.path.join(data_dir, f"{{{name}}}.parquet"), read_table(spark, data_dir, name).schema


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"batch_id={batch_id}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows of an output table, replacing a previous attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(table_dir, batch_id))


def exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def batch_written(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether an earlier attempt at a micro-batch wrote its rows of an output table in full."""
    return exists(spark, os.path.join(batch_path(table_dir, batch_id), "_SUCCESS"))


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


def read_all(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Every batch's rows of an output table, with ``batch_id`` (empty before any batch)."""
    if exists(spark, table_dir):
        return spark.read.schema(_with_batch(schema)).parquet(table_dir)
    return spark.createDataFrame([], _with_batch(schema))


def earlier_batches(spark: SparkSession, table_dir: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to ``table_dir``."""
    return read_all(spark, table_dir, schema).where(F.col("batch_id") < batch_id).drop("batch_id")


def row_digest(*cols: str) -> F.Column:
    """SHA-256 of a row's values (null and empty text stay distinct), as a state key."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
