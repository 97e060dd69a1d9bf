"""Export-level reports on small tables built here, with the cases the real tables lack."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb

from compare import assert_same, spark_rows
from rostercraft.plans import master, roster
from rostercraft.plans import roster_sql as S
from rostercraft.session import read_table

UTC = dt.timezone.utc
ROSTER_COLUMNS = (
    "line_id long, export_id long, line_no long, landed_at timestamp, emp_id string, user_id string, "
    "first_name string, last_name string, sex string, email string, phone string, date_of_birth string, "
    "job_title string"
)
EXPORT_COLUMNS = (
    "export_id long, source_system string, export_kind string, file_name string, exported_at timestamp, "
    "landed_at timestamp"
)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def _line(line_id, export_id, line_no, landed, emp_id, email="a@b.co"):
    # Made-up employee rows for the test.
    return (line_id, export_id, line_no, landed, emp_id, None, "Ann", "Lee", None, email, None, "2020-01-05", "Clerk")


MASTER_COLUMNS = (
    "employee_id string, first_name string, last_name string, email string, job_title string, "
    "phone_number string, hire_date date, updated_at timestamp, export_id long"
)


def _tables(spark, rows, exports, master_rows=()) -> str:
    folder = tempfile.mkdtemp(prefix="reports-")
    spark.createDataFrame(rows, ROSTER_COLUMNS).write.parquet(os.path.join(folder, "roster_rows.parquet"))
    spark.createDataFrame(exports, EXPORT_COLUMNS).write.parquet(os.path.join(folder, "roster_exports.parquet"))
    spark.createDataFrame(list(master_rows), MASTER_COLUMNS).write.parquet(
        os.path.join(folder, "roster_master.parquet")
    )
    return folder


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("roster_rows", "roster_exports", "roster_master"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return con


def test_orphan_lines(spark):
    exports = [(1, "hris", "full", "a.csv", _at(1), _at(1))]
    rows = [
        _line(10, 1, 1, _at(1), "7"),
        # export 2 is unknown: a line sent twice (same line id) and another line
        _line(20, 2, 1, _at(2, 3), "8"),
        _line(20, 2, 1, _at(2, 3), "8"),
        _line(21, 2, 2, _at(4, 5), "9"),
        # export 3 is unknown and its only line is invalid
        _line(30, 3, 1, _at(6), "-1", email="bad"),
        # a null export id is unknown too
        _line(40, None, 1, _at(7), "10"),
    ]
    folder = _tables(spark, rows, exports)
    got = roster.orphan_lines(spark, folder)
    assert spark_rows(got) == spark_rows(
        spark.createDataFrame(
            [
                (2, 3, 2, _at(2, 3), _at(4, 5)),
                (3, 1, 1, _at(6), _at(6)),
                (None, 1, 1, _at(7), _at(7)),
            ],
            "export_id long, lines long, distinct_lines long, first_landed_at timestamp, last_landed_at timestamp",
        )
    )
    assert_same(got, _duck(folder), S.ORPHAN_LINES_SQL)


def test_full_export_turnover(spark):
    exports = [
        (1, " HRIS ", "full", "a.csv", _at(1), _at(1)),
        (2, "hris", "delta", "b.csv", _at(2), _at(2)),
        (3, "hris", "FULL", "c.csv", _at(3), _at(3)),
        (4, "payroll", "full", "d.csv", _at(1), _at(1)),
        (5, "payroll", "full", "e.csv", _at(5), _at(5)),
    ]
    rows = [
        _line(1, 1, 1, _at(1), "7"),
        _line(2, 1, 2, _at(1), "8"),
        _line(3, 1, 3, _at(1), "8"),
        _line(4, 2, 1, _at(2), "9"),  # a delta export is no baseline
        _line(5, 3, 1, _at(3), " 8 "),
        _line(6, 3, 2, _at(3), "11", email="bad"),  # a bad email still carries the id
        _line(7, 3, 3, _at(3), "0"),  # not a positive id: carries nobody
        _line(8, 4, 1, _at(1), "7"),
        # export 5 has no lines: everyone of export 4 is dropped
    ]
    folder = _tables(spark, rows, exports)
    got = roster.full_export_turnover(spark, folder)
    expected = spark.createDataFrame(
        [
            (1, "hris", _at(1), None, 2, None, None),
            (3, "hris", _at(3), 1, 2, 1, 1),
            (4, "payroll", _at(1), None, 1, None, None),
            (5, "payroll", _at(5), 4, 0, 1, 0),
        ],
        "export_id long, source_system string, exported_at timestamp, previous_export_id long, "
        "employees long, dropped long, added long",
    )
    assert spark_rows(got) == spark_rows(expected)
    assert_same(got, _duck(folder), S.FULL_EXPORT_TURNOVER_SQL)


def test_quality_by_source_system(spark):
    exports = [
        (1, " HRIS ", "full", "a.csv", _at(1), _at(1)),
        (2, "hris", "delta", "b.csv", _at(2), _at(2)),
        (3, "Payroll", "full", "c.csv", _at(3), _at(3)),
    ]
    rows = [
        _line(1, 1, 1, _at(1), "7"),
        _line(2, 2, 1, _at(2), "7"),  # copy of line 1 from the same system
        _line(3, 3, 1, _at(3), "7"),  # same line from another system: not a copy there
        _line(4, 3, 2, _at(3), "8", email="bad"),
        _line(5, 9, 1, _at(4), "9"),  # export 9 is unknown
    ]
    folder = _tables(spark, rows, exports)
    got = roster.quality_by_source_system(spark, folder)
    expected = spark.createDataFrame(
        [("hris", 2, 2, 1, 1, 0), ("payroll", 1, 2, 0, 1, 1), (None, 1, 1, 0, 1, 0)],
        "source_system string, exports long, lines long, duplicates long, valid long, invalid long",
    )
    assert spark_rows(got) == spark_rows(expected)
    assert_same(got, _duck(folder), S.QUALITY_BY_SOURCE_SYSTEM_SQL)


def test_master_drift(spark):
    exports = [(1, "hris", "full", "a.csv", _at(1), _at(1))]
    rows = [
        _line(1, 1, 1, _at(1), "7"),
        _line(2, 1, 2, _at(1), "8"),
        _line(3, 1, 3, _at(1), "10"),  # not in the master: not compared
    ]
    day = dt.date(2020, 1, 5)
    # Made-up master rows for the test.
    master_rows = [
        ("7", "Ann", "Lee", "a@b.co", "Clerk", None, day, _at(1), 1),
        ("8", "Bob", "Lee", "a@b.co", "Clerk", "555-0100", day, _at(1), 1),
        ("9", "Cy", "Lee", "c@b.co", "Clerk", None, day, _at(1), 1),  # no export record
    ]
    folder = _tables(spark, rows, exports, master_rows)
    got = master.master_drift(spark, folder)
    differing = {"first_name": 1, "phone_number": 1}
    fields = ("first_name", "last_name", "email", "job_title", "phone_number", "hire_date")
    expected = spark.createDataFrame(
        [(f, 2, differing.get(f, 0)) for f in fields], "field string, compared long, differing long"
    )
    assert spark_rows(got) == spark_rows(expected)
    assert_same(got, _duck(folder), S.MASTER_DRIFT_SQL)


def test_cleaning_run_counts_while_it_writes(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "roster_rows")
    run = roster.clean_roster(raw, str(tmp_path / "run"))
    assert run.summary.collect() == roster.run_summary(spark, small_dir).collect()
    written = spark.read.option("header", True).csv(str(tmp_path / "run" / "summary")).first()
    assert {k: int(v) for k, v in written.asDict().items()} == run.summary.first().asDict()
    assert run.clean.count() + run.quarantine.count() == run.annotated.count()
    assert tuple(roster.clean_roster(raw.limit(0)).summary.first()) == (0, 0, 0, 0)
