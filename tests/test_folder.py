"""Folders of made-up roster files, read whole and in pieces of any size."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from compare import spark_rows
from rostercraft.contract import EMPLOYEE
from rostercraft.plans import landing
from rostercraft.sources.folder import Folder, piece_ends, piece_records, piece_starts, scan_folder
from rostercraft.sources.payloads import decode_csv
from workbooks import build_xlsx

HEAD = "id,first,last,email,title,phone,hired"

FILES = {
    "a.csv": f"{HEAD}\r\n007,Ann,Lee,a@b.co,Clerk,,2020-01-05\r\n\r\n8,Bo,Ray,b@b.co,\"Chief, \"\"x\"\"\",,2020-01-06\r\n",
    "_b.csv": "\ufeff\n\nEmail,id,first,last,title,phone,hired,note\nq@b.co,3,\"Q\nR\",Z,\"\nT\n\n\",,2020-01-05,\"a\r\nb\"\n1,2,3,4,5,6,7,8,9\n",
    ".c": f"{HEAD}\n" + "".join(f"{n},F{n},\"L\n\"\"{n}\"\",\",x{n}@b.co,T\rU,5551234567,2020-01-05\n" for n in range(1, 20)),
    "quote.csv": f"{HEAD}\n5,a\"b,c,d@e.fg,\"x\"y,,2020-01-05\n6,\"open\nfor good,",
    "deep/d.csv": f"{HEAD}\n8,Bo,Ray,b@b.co,\"Chief, \"\"x\"\"\",,2020-01-06",
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "huge-id.csv": f"{HEAD}\n7,A,B,a@b.co,C,,2020-01-05\n1e100000001,A,B,a@b.co,C,,2020-01-05\n",
    "short.csv": "id,first\n1,Ann\n",
    "latin.csv": f"{HEAD}\n1,René,B,a@b.co,C,,2020-01-05\n".encode("latin-1"),
    "latin": f"{HEAD}\n1,René,B,a@b.co,C,,2020-01-05\n".encode("latin-1"),
    "zeros": f"{HEAD}\n1,\0".encode(),
    "book": build_xlsx({1: dict(zip("ABCDEFG", HEAD.split(","))), 2: dict(zip("ABCDEFG", [9, "I", "J", "k@b.co", "L", None, "2020-01-05"]))}),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("files")
    for name, content in FILES.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


@pytest.fixture(scope="module")
def read_whole(spark, folder):
    return spark_rows(scan_folder(spark, folder, EMPLOYEE))


def test_pieces_give_the_same_rows(spark, folder, read_whole):
    assert spark_rows(scan_folder(spark, folder, EMPLOYEE, whole_bytes=0, piece_bytes=300)) == read_whole


def test_records_are_bound_without_a_copy_of_their_header(spark, folder):
    for sizes in ({}, {"whole_bytes": 0, "piece_bytes": 40}):
        scanned = scan_folder(spark, folder, EMPLOYEE, **sizes).where("record > 0")
        assert scanned.where("names IS NOT NULL OR cells IS NOT NULL").count() == 0
        found = {(r["file"], r["record"]): r for r in scanned.where("file IN ('a.csv', '_b.csv', 'short.csv')").collect()}
        assert set(found) == {("a.csv", 1), ("a.csv", 2), ("_b.csv", 1)}
        assert found["a.csv", 1]["values"].asDict() == {
            "employee_id": "007", "first_name": "Ann", "last_name": "Lee", "email": "a@b.co",
            "job_title": "Clerk", "phone_number": None, "hire_date": "2020-01-05",
        }
        assert found["a.csv", 1]["others"] == []
        assert found["_b.csv", 1]["values"]["job_title"] == "T"
        assert [tuple(cell) for cell in found["_b.csv", 1]["others"]] == [("note", "a\r\nb")]


@pytest.mark.parametrize("name", ["a.csv", "_b.csv", ".c", "quote.csv", "deep/d.csv"])
def test_every_size_of_piece_gives_the_same_records(folder, name):
    path, content = Folder(folder), FILES[name].encode()
    header, expected = decode_csv(content)
    for size in range(1, 60):
        starts = [{"file": name, "bytes": len(content), "start": at} for at in range(0, len(content), size)]
        ends = [r for b in piece_ends(path, size)([pa.RecordBatch.from_pylist(starts)]) for r in b.to_pylist()]
        file = pa.RecordBatch.from_pylist([{"file": name, "bytes": len(content), "pieces": ends}])
        found = []
        for piece in (p for b in piece_starts([file]) for p in b.to_pylist()):
            assert piece["header"] == header and piece["error"] is None
            with path.open(name) as stream:
                found += piece_records(stream, piece, size)
        assert [n for n, _ in found] == list(range(len(expected) + 1))
        assert [row for _, row in found[1:]] == expected


def test_folder_is_cleaned(spark, folder, tmp_path):
    out = str(tmp_path / "clean")
    os.makedirs(out)
    (tmp_path / "clean" / "part-old.csv").write_text("old")
    result = landing.ingest_folder(spark, folder, out)
    clean = {(r["file"], r["record"]): r for r in result.clean.collect()}
    assert len(clean) == 24
    assert clean["a.csv", 1]["employee_id"] == "7" and clean["a.csv", 2]["job_title"] == 'Chief, "x"'
    assert clean["_b.csv", 1]["first_name"] == "Q\nR"
    assert clean[".c", 9]["last_name"] == 'L\n"9",' and clean[".c", 9]["job_title"] == "T\rU"
    errors = {r["file"]: r["error"] for r in result.errors.collect()}
    assert set(errors) == {"empty.csv", "blank.csv", "huge-id.csv", "short.csv", "latin.csv", "latin", "zeros"}
    assert errors["huge-id.csv"] == "'employee_id' has too many digits: '1e100000001'"
    assert {r["file"] for r in result.quarantine.collect()} == {"quote.csv"}
    assert "part-old.csv" not in os.listdir(out)
    assert result.summary.first().asDict() == {
        "total_records": 26, "valid_records": 24, "invalid_records": 1, "duplicates_removed": 1,
    }


def test_empty_folder(spark, tmp_path):
    assert landing.ingest_folder(spark, str(tmp_path)).clean.count() == 0
