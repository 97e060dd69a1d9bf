"""Fetch, detection and stream jobs equal their reference SQL on real tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from rostercraft.plans import fetching, fetching_sql, landing, landing_sql, roster_sql
from rostercraft.streaming import fetch_stream, roster_stream

CASES = {
    "url_check": (fetching.url_check, fetching_sql.URL_CHECK_SQL),
    "disposition_filename": (fetching.disposition_filename, fetching_sql.DISPOSITION_FILENAME_SQL),
    "fetch_manifest": (fetching.fetch_manifest, fetching_sql.FETCH_MANIFEST_SQL),
    "incremental_fetch": (fetch_stream.incremental_fetch, fetching_sql.FETCH_MANIFEST_SQL),
    "detect_format": (landing.detect_format, landing_sql.DETECT_FORMAT_SQL),
    "incremental_roster_ingest": (roster_stream.incremental_roster_ingest, roster_sql.INCREMENTAL_ROSTER_SQL),
    "streaming_run_summary": (roster_stream.streaming_run_summary, roster_sql.STREAMING_RUN_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)
