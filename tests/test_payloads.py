"""Payload detection and decoding on small files built here (made-up contents)."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pytest
from pyspark.sql import functions as F

from rostercraft.sources.detect import EMPTY_CONTENT, NULL_BYTES, UNDETECTED
from rostercraft.sources.payloads import (
    decode_csv,
    decode_xlsx,
    file_rows,
    fitting_records,
    header_names,
    overlong_records,
    payload_table,
    scan,
)
from rostercraft.sources.workbook import number_text, serial_to_date
from workbooks import build_xlsx

AT = dt.datetime(2026, 1, 1)


def files_frame(spark, items):
    rows = [(i, name, AT, content) for i, (name, content) in enumerate(items, start=1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content binary")


@pytest.mark.parametrize(
    "content,name,fmt,error",
    [
        (b"PK\x03\x04" + b"\x00" * 6, None, "xlsx", None),
        (bytes.fromhex("D0CF11E0A1B11AE1") + b"\x00" * 3, None, "xls", None),
        (b"a,b\n1,2\n", "data.csv", "csv", None),
        (b"a,b\n1,2\n", None, "csv", None),
        (b"", None, None, EMPTY_CONTENT),
        (b"\x7fELF\x02\x01\x00\x00", None, None, NULL_BYTES),
        (b"plain text", "report.xlsx", "xlsx", None),
        (b"plain text", "REPORT.XLS", "xls", None),
        (b"caf\xe9,x\n", None, None, UNDETECTED),
        (b"<html>login</html>", None, "csv", None),
    ],
)
def test_detect(spark, content, name, fmt, error):
    row = payload_table(files_frame(spark, [(name, content)])).first()
    assert (row["format"], row["error"]) == (fmt, error)


def test_header_names():
    assert header_names(["a", "", "a", None, "a.1", "a"]) == ["a", "Unnamed: 1", "a.2", "Unnamed: 3", "a.1", "a.3"]
    assert header_names(["a", "a.1", "a"]) == ["a", "a.1", "a.2"]


def test_a_lone_carriage_return_is_text():
    assert decode_csv(b"id,name\r\n1,x\ry\n2,z") == (["id", "name"], [["1", "x\ry"], ["2", "z"]])


def test_workbook_numbers_keep_their_digits():
    assert [number_text(t) for t in ("12345678901234567890123", "7.0", "1E3", "-0", "0.1", "2.50")] == [
        "12345678901234567890123", "7", "1000", "0", "0.1", "2.5"
    ]


def test_csv_conventions():
    text = (
        '﻿id,name,note\r\n'
        '1,"Smith, Jo","said ""hi"""\r\n'
        "\r\n"
        '2,"multi\nline",\n'
        "3,short\n"
        "4,too,many,fields\n"
        ",,\n"
    )
    header, records = decode_csv(text.encode("utf-8"))
    assert header == ["id", "name", "note"]
    assert records == [
        ["1", "Smith, Jo", 'said "hi"'],
        ["2", "multi\nline", ""],
        ["3", "short"],
        ["4", "too", "many", "fields"],
        ["", "", ""],
    ]


def test_csv_rejects_latin1_and_empty():
    from rostercraft.sources.payloads import ParseError

    with pytest.raises(ParseError):
        decode_csv("café,x\n".encode("latin-1"))
    with pytest.raises(ParseError):
        decode_csv(b"\n\n")


def test_csv_scan_views(spark):
    content = (
        "id,NA,\n"
        "1,N/A,x\n"
        "2,null\n"
        "3,a,b,c\n"
        "4, NA ,nan\n"
    ).encode()
    s = scan(payload_table(files_frame(spark, [("f.csv", content), ("bad.csv", b"\xff\xfe")])))
    recs = fitting_records(s).orderBy("record").collect()
    assert [r["record"] for r in recs] == [1, 2, 4]
    assert recs[0]["header"] == ["id", "NA", "Unnamed: 2"]
    assert [r["cells"] for r in recs] == [["1", None, "x"], ["2", None, None], ["4", " NA ", None]]
    over = overlong_records(s).collect()
    assert [(r["record"], r["fields"], r["header_fields"]) for r in over] == [(3, 4, 3)]
    files = {r["file_id"]: r for r in file_rows(s).collect()}
    assert files[1]["data_rows"] == 3 and files[1]["error"] is None
    assert files[2]["data_rows"] == 0 and files[2]["error"].startswith("Parsing error for type 'csv': ")


def test_xlsx_first_sheet_cells():
    rows = {
        1: {"A": "emp_id", "B": ("shared", "First Name"), "C": "", "D": "Hired"},
        2: {"A": 10001610, "B": ("shared", "Be"), "C": "N/A", "D": 27868},
        3: {"A": 7.0, "B": None, "D": ("error", "#VALUE!")},
        5: {"A": 1.5, "B": True, "D": -693959},
        6: {"B": None},
        7: {"A": "", "E": "late"},
    }
    content = build_xlsx(rows, date_style_cells={"D2", "D5"})
    header, body = decode_xlsx(content)
    assert header == ["emp_id", "First Name", "Unnamed: 2", "Hired", "Unnamed: 4"]
    assert len(body) == 5 and list(body) == [
        ["10001610", "Be", "N/A", "1976-04-18"],
        ["7", None, None, None],
        ["1.5", "True", None, None],
        [None, None],
        ["", None, None, None, "late"],
    ]


def test_xlsx_memory_does_not_grow_with_rows():
    def peak(rows: int) -> int:
        content = build_xlsx({1: {"A": "id", "B": "name"}, **{n: {"A": n, "B": ("shared", f"N{n % 50}")} for n in range(2, rows + 2)}})
        tracemalloc.start()
        header, body = decode_xlsx(content)
        assert len(body) == rows and sum(1 for _ in body) == rows
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(20_000) < peak(1_000) + 300_000


def test_xlsx_date_systems():
    assert serial_to_date(27868, False) == dt.date(1976, 4, 18)
    assert serial_to_date(61, False) == dt.date(1900, 3, 1)
    assert serial_to_date(1, False) == dt.date(1900, 1, 1)
    assert serial_to_date(0, True) == dt.date(1904, 1, 1)
    assert serial_to_date(-693959, False) is None


def test_xlsx_scan_and_unreadable(spark):
    good = build_xlsx({1: {"A": "id"}, 2: {"A": 5001}, 4: {"A": "N/A"}})
    s = scan(payload_table(files_frame(spark, [("r.xlsx", good), ("bad.xlsx", b"PK\x03\x04" + b"\x00" * 4)])))
    recs = fitting_records(s).orderBy("record").collect()
    assert [(r["record"], r["cells"]) for r in recs] == [(1, ["5001"]), (2, [None])]
    errs = file_rows(s).where(F.col("error").isNotNull()).collect()
    assert [r["file_id"] for r in errs] == [2]
    assert errs[0]["error"].startswith("Parsing error for type 'xlsx': ")
