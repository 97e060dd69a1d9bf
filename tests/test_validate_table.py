"""Validation of typed tables under contracts of their own."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from conftest import duck
from rostercraft.contract import Contract, Field
from rostercraft.operators.headers import MissingColumnsError
from rostercraft.operators.validation import validate_table
from rostercraft.plans.events import VALIDATED_EVENTS_SQL, validated_events

NAN = float("nan")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_events_equal_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{path}/events.parquet')")
    assert_same(validated_events(spark, path), con, VALIDATED_EVENTS_SQL)


def test_numbers_and_dates_validate_like_text(spark):
    # made-up staff rows: valid, a copy of it, a fraction as id, and no id at all
    row = ("Ann", "Lee", "ann@example.com", "Clerk", None, dt.datetime(2020, 1, 2, 3))
    rows = [(7.0, *row), (7.0, *row), (7.5, *row), (NAN, *row)]
    kind = "id double, first string, last string, email string, title string, phone string, hired timestamp"
    got = {(r.employee_id, r.copies, *r.errors) for r in validate_table(spark.createDataFrame(rows, kind)).collect()}
    assert got == {
        (7.0, 2),
        (7.5, 1, "'employee_id' must be a positive integer, got: '7.5'."),
        (None, 1, "'employee_id' is required but missing or empty."),
    }


def test_contract_sets_fields_tokens_and_dates(spark):
    contract = Contract(
        fields=(Field("badge", ("card",), rule="positive_integer"), Field("until", required=False, rule="date_format")),
        null_tokens=("-",),
        date_formats=((1, "d/m/Y"),),
    )
    # made-up rows; the second date exists only with the month first
    rows = [(" 1 ", "3/2/2024", 5), ("-", "2/13/2024", 5), ("3", "-", 5)]
    got = validate_table(spark.createDataFrame(rows, "Card string, until string, copies int"), contract)
    assert got.columns == ["badge", "until", "input_copies", "copies", "errors"]
    assert {(r.badge, r.until, *r.errors) for r in got.collect()} == {
        ("1", "3/2/2024"),
        (None, "2/13/2024", "'badge' is required but missing or empty.", "'until' is not a valid date: '2/13/2024'."),
        ("3", None),
    }


def test_absent_column_fails_before_rows_are_read(spark):
    with pytest.raises(MissingColumnsError):
        validate_table(spark.createDataFrame([(1,)], "id int"))


def test_positions_follow_the_files_however_they_are_split(spark, tmp_path):
    path = str(tmp_path / "notes")
    # made-up notes: each one occurs at the numbers n, n + 700 and so on
    rows = spark.range(0, 5000, 1, 3).selectExpr("concat('note ', id % 700) AS text", "'x' AS first_position")
    contract = Contract(fields=(Field("text"),))
    expected = {(f"note {n}", n, len(range(n, 5000, 700))) for n in range(700)}
    for kind in ("parquet", "csv"):
        rows.write.format(kind).option("header", True).save(f"{path}-{kind}")
        for size in ("2000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            try:
                table = spark.read.option("header", True).format(kind).load(f"{path}-{kind}")
                found = validate_table(table, contract, positions=True)
                assert found.columns == ["text", "input_first_position", "copies", "first_position", "errors"]
                assert {(r.text, r.first_position, r.copies) for r in found.collect()} == expected
            finally:
                spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with pytest.raises(ValueError, match="read from files"):
        validate_table(spark.createDataFrame([("a",)], "text string"), contract, positions=True)
