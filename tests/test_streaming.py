"""Stream jobs survive a stop and restart, and a replayed batch, without loss or repeats."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from pyspark.sql import functions as F

from compare import spark_rows
from rostercraft.operators.records import flat_output, typed_columns
from rostercraft.plans import fetching, landing, roster
from rostercraft.session import read_table
from rostercraft.streaming import fetch_stream, file_stream, roster_stream
from replay import replay_as_files


def expected_quarantine(spark, data_dir):
    v = roster.validated_groups(read_table(spark, data_dir, "roster_rows")).where(F.size("errors") > 0)
    data = [c for c in v.columns if c not in ("first_line_id", "export_id", "line_no", "copies", "errors")]
    return v.select("first_line_id", *data, F.array_join("errors", "; ").alias("validation_errors"))


def expected_clean(spark, data_dir):
    v = roster.validated_groups(read_table(spark, data_dir, "roster_rows")).where(F.size("errors") == 0)
    return flat_output(v.select("first_line_id", *typed_columns()), keep=("first_line_id",))


def test_replay_keeps_every_row_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="replay-")
    raw = read_table(spark, small_dir, "roster_rows")
    paths = replay_as_files(raw, "landed_at", os.path.join(work, "landing"), 5)
    back = spark.read.parquet(*paths)
    assert spark_rows(back) == spark_rows(raw)
    maxima = [spark.read.parquet(p).agg(F.max("landed_at")).first()[0] for p in paths]
    minima = [spark.read.parquet(p).agg(F.min("landed_at")).first()[0] for p in paths]
    for k in range(1, len(paths)):
        if minima[k] is not None and maxima[k - 1] is not None:
            assert maxima[k - 1] < minima[k]


def test_stop_restart_and_replayed_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    raw = read_table(spark, small_dir, "roster_rows")
    landing = os.path.join(work, "landing")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    source = os.path.join(landing, "*")
    landed = []

    def after_slice(path):
        landed.append(path)
        if len(landed) == 1:
            # A continuously triggered run, stopped after its first batch.
            q = roster_stream.start(spark, source, raw.schema, out, ckpt, available_now=False)
            deadline = time.time() + 120
            while not q.recentProgress and time.time() < deadline:
                time.sleep(0.2)
            q.stop()
        # Every later slice is taken by a restart from the same checkpoint.
        roster_stream.start(spark, source, raw.schema, out, ckpt).awaitTermination()

    replay_as_files(raw, "landed_at", landing, 4, on_landed=after_slice)
    assert len(landed) == 4
    expected = spark_rows(expected_clean(spark, small_dir))
    assert spark_rows(roster_stream.clean_rows(spark, out)) == expected

    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    # Forget the last batch's commit, as after a crash right before it: the batch reruns.
    os.remove(os.path.join(ckpt, "commits", str(commits[-1])))
    crc = os.path.join(ckpt, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    roster_stream.start(spark, source, raw.schema, out, ckpt).awaitTermination()
    assert spark_rows(roster_stream.clean_rows(spark, out)) == expected
    quarantine = roster_stream.quarantine_rows(spark, out)
    assert spark_rows(quarantine) == spark_rows(expected_quarantine(spark, small_dir))
    summary = roster_stream.hourly_summary(spark, out)
    totals = summary.agg(*[F.sum(c) for c in summary.columns if c != "hour"]).first()
    batch = roster.run_summary(spark, small_dir).first()
    assert tuple(totals) == tuple(batch)


def _grow(spark, data_dir, folder, table, arrival, part):
    """Append the earlier (part 0) or later (part 1) half of a table's rows to a copy of it."""
    rows = read_table(spark, data_dir, table)
    cut = rows.select(F.unix_micros(arrival).alias("t")).approxQuantile("t", [0.5], 0.01)[0]
    early = F.unix_micros(arrival) < int(cut)
    rows.where(early if part == 0 else ~early).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.mark.parametrize(
    ("job", "batch", "table", "arrival"),
    [
        (roster_stream.incremental_roster_ingest, expected_clean, "roster_rows", "landed_at"),
        (file_stream.incremental_file_ingest, landing.ingest_landed_files, "landed_files", "landed_at"),
        (fetch_stream.incremental_fetch, fetching.fetch_manifest, "fetch_requests", "requested_at"),
    ],
)
def test_second_call_takes_only_what_is_new(spark, small_dir, tmp_path, job, batch, table, arrival):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    for other in {"landed_files", "fetch_attempts"} - {table}:
        read_table(spark, small_dir, other).write.parquet(os.path.join(folder, f"{other}.parquet"))
    _grow(spark, small_dir, folder, table, arrival, 0)
    first = spark_rows(job(spark, folder, work))
    assert first == spark_rows(batch(spark, folder))
    assert spark_rows(job(spark, folder, work)) == first
    _grow(spark, small_dir, folder, table, arrival, 1)
    assert spark_rows(job(spark, folder, work)) == spark_rows(batch(spark, small_dir))
    assert len(os.listdir(os.path.join(work, "checkpoint", "commits"))) >= 2


def test_late_copy_is_found_in_the_state(spark, small_dir, tmp_path):
    """Made-up landings: each batch looks up its own lines only, however many came before."""
    schema = read_table(spark, small_dir, "roster_rows").schema
    source, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))

    def land(*lines):
        rows = [{"line_id": i, "export_id": 1, "line_no": i, "landed_at": at, schema.names[-1]: text} for i, at, text in lines]
        cells = [[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in schema] for row in rows]
        for line in cells:
            spark.range(1).select(*line).write.mode("append").parquet(source)
        query = roster_stream.start(spark, source, schema, out, progress)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert land(*[(i, "2024-05-01 10:30:00", f"note {i}") for i in range(4)]) == 5
    assert land((9, "2024-05-01 09:15:00", " note 2 "), (10, None, "note 9")) == 4
    assert {r.first_line_id for r in roster_stream.quarantine_rows(spark, out).collect()} == {0, 1, 2, 3, 10}
    hours = {r.hour and r.hour.hour: tuple(r)[1:] for r in roster_stream.hourly_summary(spark, out).collect()}
    assert hours == {10: (4, 0, 4, 0), 9: (1, 0, 0, 1), None: (1, 0, 1, 0)}
