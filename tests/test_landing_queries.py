"""Every landing-area query on a few files built here, against rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import spark_rows
from rostercraft.plans import landing, master
from workbooks import build_xlsx

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
NO_FORMAT = "Unsupported file type: format could not be detected."
LACKING = "DataFrame is missing required column(s): [{}]. Validation cannot continue."
MAPPED = ["employee_id", "first_name", "last_name", "email", "job_title", "phone_number", "hire_date"]

# Made-up roster files for the tests.
FILES = [
    (1, "a.csv", b"Emp ID,First,Last,Email,Title,Phone,Hired\n007,Ann,Lee,a@b.co,Clerk,N/A,2020-01-05\n"
                 b"1e3,Bob,Ray,b@b.co,Clerk\n9,Cy,Fox,c@b.co,Clerk,,2020-01-07,extra\n007,Ann,Lee,a@b.co,Clerk,,2020-01-05\n"),
    (2, None, b"id,Name,id\nx1,NA,3\n"),
    (3, None, "id,ville\n1,Orl\xe9ans\n2,Ni\x85ce\n".encode("latin-1")),
    (4, "d.csv", b""),
    (5, "e", build_xlsx({1: {"A": "id", "B": "Email"}, 3: {"A": 12, "B": "e@b.co"}})),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("landing"))
    rows = [(i, f"/in/{i}", name, AT, bytearray(content)) for i, name, content in FILES]
    schema = "file_id long, path string, file_name string, landed_at timestamp, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/landed_files.parquet")
    return path


HEADER = ["Emp ID", "First", "Last", "Email", "Title", "Phone", "Hired"]
COLUMNS = ["emp_id", "first", "last", "email", "title", "phone", "hired"]
LACKS_2 = ["first_name", "last_name", "email", "job_title", "phone_number", "hire_date"]
LACKS_5 = ["first_name", "last_name", "job_title", "phone_number", "hire_date"]
SIZES = {i: len(content) for i, _, content in FILES}

EXPECTED = {
    landing.read_csv: [
        (1, 1, HEADER, ["007", "Ann", "Lee", "a@b.co", "Clerk", None, "2020-01-05"]),
        (1, 2, HEADER, ["1e3", "Bob", "Ray", "b@b.co", "Clerk", None, None]),
        (1, 4, HEADER, ["007", "Ann", "Lee", "a@b.co", "Clerk", None, "2020-01-05"]),
        (2, 1, ["id", "Name", "id.1"], ["x1", None, "3"]),
    ],
    landing.read_xlsx: [(5, 1, ["id", "Email"], ["12", "e@b.co"])],
    landing.malformed_csv_lines: [(1, 3, 8, 7)],
    landing.null_tokens: [(1, 1, 5, "N/A"), (2, 1, 1, "NA")],
    landing.read_any: [
        (1, "csv", 3, None),
        (2, "csv", 1, None),
        (3, None, 0, NO_FORMAT),
        (4, None, 0, "Empty file content received."),
        (5, "xlsx", 1, None),
    ],
    landing.format_mix: [
        ("csv", 2, SIZES[1] + SIZES[2], 0, 4),
        ("xlsx", 1, SIZES[5], 0, 1),
        (None, 2, SIZES[3], 2, 0),
    ],
    landing.normalize_headers: [
        *[(1, n, raw, name) for n, (raw, name) in enumerate(zip(HEADER, COLUMNS))],
        (2, 0, "id", "id"),
        (2, 1, "Name", "name"),
        (2, 2, "id.1", "id_1"),
        (5, 0, "id", "id"),
        (5, 1, "Email", "email"),
    ],
    landing.map_aliases: [
        *[(1, n, name, field) for n, (name, field) in enumerate(zip(COLUMNS, MAPPED))],
        (2, 0, "id", "employee_id"),
        (2, 1, "name", "name"),
        (2, 2, "id_1", "id_1"),
        (5, 0, "id", "employee_id"),
        (5, 1, "email", "email"),
    ],
    landing.missing_columns: [(1, []), (2, LACKS_2), (5, LACKS_5)],
    landing.header_mapping_report: [
        (HEADER, MAPPED, [], 1, 3),
        (["id", "Name", "id.1"], ["employee_id", "name", "id_1"], LACKS_2, 1, 1),
        (["id", "Email"], ["employee_id", "email"], LACKS_5, 1, 1),
    ],
    landing.infer_numeric: [(1, True), (2, False)],
    landing.quality_by_file: [(1, 3, 1, 1, 1)],
    landing.ingest_landed_files: [(1, 1, "7", "Ann", "Lee", "a@b.co", "Clerk", None, "2020-01-05")],
    landing.recover_latin1_files: [
        (3, 1, ["id", "ville"], ["1", "Orl\xe9ans"]),
        (3, 2, ["id", "ville"], ["2", "Ni\x85ce"]),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, folder, job):
    got = job(spark, folder)
    assert spark_rows(got) == spark_rows(spark.createDataFrame(EXPECTED[job], got.schema))


def test_ingest_can_stop_at_the_first_bad_file(spark, folder, tmp_path):
    payloads = landing.payload_table(landing.read_table(spark, folder, "landed_files"))
    with pytest.raises(landing.BadFileError, match="file_id 2: .*missing required column"):
        landing.ingest(payloads, str(tmp_path / "strict"), fail_fast=True)
    result = landing.ingest(payloads, str(tmp_path / "lenient"))
    assert spark_rows(result.errors) == spark_rows(
        spark.createDataFrame(
            [
                (2, "csv", LACKING.format(", ".join(f"'{f}'" for f in LACKS_2))),
                (3, None, NO_FORMAT),
                (4, None, "Empty file content received."),
                (5, "xlsx", LACKING.format(", ".join(f"'{f}'" for f in LACKS_5))),
            ],
            "file_id long, format string, error string",
        )
    )


def test_recovery_can_stop_at_the_first_bad_file(spark, folder):
    with pytest.raises(landing.BadFileError, match="file_id 3: .*missing required column"):
        landing.recover_latin1_files(spark, folder, fail_fast=True)


def test_master_versions(spark, small_dir, tmp_path):
    table = str(tmp_path / "master")
    merged = master.upsert_roster_master(spark, small_dir, table)
    rows = spark_rows(merged)
    assert master.master_version(spark, table) == 2
    # what an interrupted write leaves behind does not count as a version
    (tmp_path / "master" / "version-3").mkdir()
    (tmp_path / "master" / "version-3" / "part-0.parquet").write_bytes(b"half")
    assert spark_rows(master.read_master(spark, table)) == rows
    assert spark_rows(master.upsert_roster_master(spark, small_dir, table)) == rows
    assert master.master_version(spark, table) == 3
