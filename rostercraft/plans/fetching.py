"""Jobs over the table of requested URLs: screening, fetching, and fetch-to-clean.

The transport answers are the recorded ``fetch_attempts`` table (one row per
attempt); bodies are ``landed_files`` rows
referenced by ``file_id``.  A fetch run is written once to the shared work area
(results with their bodies, and a separate error table), so later actions read the
written table and never fetch again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.plans.landing import ingest
from rostercraft.session import fresh_dir, read_table
from rostercraft.sources import fetch as fetching
from rostercraft.sources.payloads import payload_table

RESULT_COLUMNS = ("request_id", "url", "attempts", "status", "file_id", "file_name", "error")


def url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetching.screen_urls(read_table(spark, data_dir, "fetch_requests"))


def disposition_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "fetch_attempts").where(F.col("content_disposition").isNotNull())
    out = a.select(
        "request_id", "attempt", fetching.disposition_filename(F.col("content_disposition")).alias("file_name")
    )
    return out.dropDuplicates(["request_id", "attempt"])


def fetch_run(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> str:
    """Fetch every request once and persist the outcome; returns the run folder.

    ``results`` holds one row per request with the body bytes of successes;
    ``errors`` the rejected and failed requests.
    """
    reqs = requests if requests is not None else read_table(spark, data_dir, "fetch_requests")
    recording = read_table(spark, data_dir, "fetch_attempts")
    fetched = fetching.with_bodies(fetching.fetch(reqs, recording), read_table(spark, data_dir, "landed_files"))
    out = fresh_dir(spark, "fetch")
    fetched.write.parquet(os.path.join(out, "results"))
    results = spark.read.parquet(os.path.join(out, "results"))
    results.where(F.col("error").isNotNull()).select(*RESULT_COLUMNS).write.parquet(
        os.path.join(out, "errors")
    )
    return out


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: URL, attempts used, last status, body reference, name hint, error."""
    out = fetch_run(spark, data_dir)
    return spark.read.parquet(os.path.join(out, "results")).select(*RESULT_COLUMNS)


def fetch_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every URL, then detect, read, map, validate and type the fetched bodies.

    Rows are ordered for dedup by request time, request id and record; one body
    fetched by several requests gives copies.  All outputs are written to a fresh
    run folder; the cleaned rows are returned.
    """
    out = fetch_run(spark, data_dir)
    results = spark.read.parquet(os.path.join(out, "results")).where(F.col("error").isNull())
    requests = read_table(spark, data_dir, "fetch_requests").select("request_id", "requested_at")
    bodies = results.join(requests, "request_id").select(
        "request_id", "file_name", "requested_at", F.coalesce("content", F.lit(b"")).alias("content")
    )
    payloads = payload_table(bodies, key="request_id", arrived=F.col("requested_at"))
    return ingest(payloads, os.path.join(out, "clean_run"), key="request_id").clean
