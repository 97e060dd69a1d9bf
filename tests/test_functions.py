"""Column functions and rules on small rows built here, odd cases included.

All names, ids, emails and phone numbers in these tests are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE, WHITESPACE
from rostercraft.functions.dates import date_format_number, parse_date_text
from rostercraft.functions.rules import email_ok, error_messages, phone_ok, positive_id_ok
from rostercraft.functions.text import canonical_cell, canonical_text, is_missing, normalize_name, ws_trim
from rostercraft.operators.headers import MissingColumnsError, align_columns, map_names


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(expr(F.col("v"))).collect()]


def test_trim_uses_python_whitespace_set(spark):
    assert len(WHITESPACE) == 29
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
    values = ["\t a b \n", "\xa0x　", "​x​", "   ", None, "\x1cq\x1f"]
    assert evaluate(spark, values, ws_trim) == ["a b", "x", "​x​", "", None, "q"]


def test_trim_is_idempotent(spark):
    values = ["   a ", "b  ", "　"]
    once = evaluate(spark, values, ws_trim)
    assert evaluate(spark, once, ws_trim) == once


def test_missing_and_canonical_text(spark):
    values = [None, "", "  \t", "NA", "None", "​", " 007 "]
    assert evaluate(spark, values, is_missing) == [True, True, True, False, False, False, False]
    assert evaluate(spark, values, canonical_text) == [None, None, None, "NA", "None", "​", "007"]


def test_canonical_cell_of_floats(spark):
    got = evaluate(spark, [1001.0, 1.5, None, float("nan"), 18005550101.0], lambda c: canonical_cell(c, "double"), "double")
    assert got == ["1001", "1.5", None, None, "18005550101"]


@pytest.mark.parametrize(
    "text,expected,fmt",
    [
        ("2020-1-5", dt.date(2020, 1, 5), 1),
        ("03/04/2020", dt.date(2020, 3, 4), 2),
        ("13/04/2020", dt.date(2020, 4, 13), 3),
        ("2020/3/4", dt.date(2020, 3, 4), 4),
        ("03-04-2020", dt.date(2020, 4, 3), 5),
        ("04-13-2020", dt.date(2020, 4, 13), 6),
        ("2020-02-29", dt.date(2020, 2, 29), 1),
        ("0001-01-01", dt.date(1, 1, 1), 1),
        (" 2020-01-15\t", dt.date(2020, 1, 15), 1),
        ("2021-02-29", None, None),
        ("03-04-20", None, None),
        ("20200115", None, None),
        ("0000-01-01", None, None),
        ("2020-001-05", None, None),
        ("2020-01-15 00:00:00", None, None),
        ("2020-01/15", None, None),
        ("١٢/٠٣/٢٠٢٠", None, None),
        ("", None, None),
    ],
)
def test_parse_date(spark, text, expected, fmt):
    row = one_col(spark, [text]).select(parse_date_text(F.col("v")), date_format_number(F.col("v"))).first()
    assert (row[0], row[1]) == (expected, fmt)


def test_positive_id_rule(spark):
    good = ["1", "+7", "007", "1_000", "9" * 20]
    bad = ["0", "-3", "0_0", "1__0", "1e3", "1.5", "1.0", "E12", "١٢٣"]
    assert all(evaluate(spark, good, positive_id_ok))
    assert not any(evaluate(spark, bad, positive_id_ok))


def test_email_rule(spark):
    good = ["A.B+c@Example.CO", "a..b@x..com"]
    bad = ["a@b", "a@b.c", "a b@x.com", "josé@x.com", "nobody.example.com"]
    assert all(evaluate(spark, good, email_ok))
    assert not any(evaluate(spark, bad, email_ok))


def test_phone_rule(spark):
    good = ["(800) 555-0100", "800.555.0100", "-------", "+1-800-555-0101", "١٢٣٤٥٦٧", "800 555 0100"]
    bad = ["123456", "1" * 21, "555-0100x12", "CALL-ME-NOW", "800–555–0100"]
    assert all(evaluate(spark, good, phone_ok))
    assert not any(evaluate(spark, bad, phone_ok))


def test_messages_are_ordered_and_complete(spark):
    cols = ["employee_id", "first_name", "last_name", "email", "job_title", "phone_number", "hire_date"]
    rows = [
        ("0", "Ann", None, "bad", "Dev", "x12", "2021-02-30"),
        ("7", "Ann", "Lee", "a@b.co", "Dev", None, "2020-01-01"),
        ("", " ", "Lee", "", "\t", "", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    vals = {c: ws_trim(F.col(c)) for c in cols}
    got = [r[0] for r in df.select(error_messages(vals)).collect()]
    assert got[0] == [
        "'last_name' is required but missing or empty.",
        "'employee_id' must be a positive integer, got: '0'.",
        "'email' is invalid: 'bad'.",
        "'phone_number' is invalid: 'x12'.",
        "'hire_date' is not a valid date: '2021-02-30'.",
    ]
    assert got[1] == []
    assert got[2] == [
        "'employee_id' is required but missing or empty.",
        "'first_name' is required but missing or empty.",
        "'email' is required but missing or empty.",
        "'job_title' is required but missing or empty.",
        "'hire_date' is required but missing or empty.",
    ]


@pytest.mark.parametrize(
    "names,expected",
    [
        (EMPLOYEE.names, EMPLOYEE.names),
        (["ID", "First Name", "last.name", "E-Mail Note", "email", "Job-Title", "phone", "Hire  Date"],
         ["employee_id", "first_name", "last_name", "e_mail_note", "email", "job_title", "phone_number", "hire_date"]),
        (["--Employee ID", "hire_date.", " Shoe Size "], ["employee_id", "hire_date", "shoe_size"]),
        (["User Id", "Index"], ["employee_id", "index"]),
        (["id", "employee_id"], ["id", "employee_id"]),
        (["Email", "email"], ["email", "email_1"]),
        (["EmployeeID", "Unnamed: 5", "email.1"], ["employee_id", "unnamed:_5", "email_1"]),
    ],
)
def test_header_mapping(names, expected):
    assert map_names(names) == expected


def test_normalize_name_is_idempotent(spark):
    names = ["- hire.date -", "Unnamed: 5", "A　B", "__x__", "EmployeeID", "a . b"]
    once = evaluate(spark, names, normalize_name)
    assert once[:2] == ["hire_date", "unnamed:_5"]
    assert evaluate(spark, once, normalize_name) == once


def test_missing_columns_fail_before_any_job(spark):
    df = spark.createDataFrame([("1", "A", "B", "Dev", "x")], "id string, first string, last string, role string, phone string")
    with pytest.raises(MissingColumnsError) as err:
        align_columns(df)
    assert str(err.value) == (
        "DataFrame is missing required column(s): ['email', 'hire_date']. Validation cannot continue."
    )
