"""Reads a folder of files as they lie there, whatever their names and sizes.

Files are listed with their sizes, and tasks open them by name.  So files count whose names
start with ``_`` or ``.``, and empty ones, all of which Spark's own file sources pass over.  Folders
may be in any store that Arrow can open: local, HDFS, S3, Google or Azure.

Small files are read whole, each in one task.  A large CSV file is cut into pieces, each
read by a task of its own, a record at a time: a record belongs to the piece in which its
first line starts.  Where a piece starts inside a quoted field is found beforehand, from how each
piece ends if it starts inside one and if it doesn't.  No row of a file is ever shuffled.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.contract import Contract
from rostercraft.operators.headers import map_names, missing_fields
from rostercraft.sources.detect import NULL_BYTES, OLE2_SIGNATURE, UNDETECTED, ZIP_SIGNATURE
from rostercraft.sources.payloads import (
    BATCH_ROWS,
    ID_FIELD,
    LONE_CR,
    ScanRows,
    are_numbers,
    header_names,
    parse_error_message,
    payload_table,
    present_values,
    scan,
    scan_schema,
    too_long_id,
)

KEY = "file"

#: Larger CSV files are read in pieces of this size.
PIECE_BYTES = 32 << 20

#: Stands for a carriage return that ends no line; no text can hold it, since it is half a character.
CR_MARK = "\udc0d"

#: What a task reads of one piece before its start is known, and what it then knows of its file.
ENDS = "file string, bytes long, start long, plain array<long>, quoted array<long>, zeros boolean, error string, header array<string>"
PIECE = "file string, bytes long, start long, inside boolean, record long, zeros boolean, error string, header array<string>"
IDS = f"{PIECE}, fitting long, ids long, numbers boolean, too_long string"


@dataclass(frozen=True)
class Folder:
    """A folder, given by its path or URI, that any task can open files of."""

    path: str

    def store(self) -> tuple[stores.FileSystem, str]:
        if "://" in self.path:
            return stores.FileSystem.from_uri(self.path)
        return stores.LocalFileSystem(), self.path.removeprefix("file:")

    def sizes(self) -> list[tuple[str, int]]:
        """Name in the folder and size of every file, those of subfolders included."""
        store, root = self.store()
        found = store.get_file_info(stores.FileSelector(root, recursive=True))
        return [(f.path[len(root) :].lstrip("/"), f.size) for f in found if f.is_file]

    def open(self, name: str) -> io.BufferedReader:
        store, root = self.store()
        return io.BufferedReader(store.open_input_file(f"{root}/{name}"), 1 << 20)


class Lines:
    """The lines of a file that start from ``start`` on and before ``end``, in strict ``encoding``."""

    def __init__(self, stream: io.BufferedReader, start: int, end: int | None, encoding: str = "utf-8"):
        self.stream, self.end, self.encoding = stream, end, encoding
        self.quotes = self.zeros = self.ran_out = False
        stream.seek(max(0, start - 1))
        self.position = self.first = start - 1 + len(stream.readline()) if start else 0

    def __iter__(self) -> Iterator[str]:
        while self.end is None or self.position < self.end:
            line = self.stream.readline()
            if not line:
                break
            self.quotes = self.quotes or b'"' in line
            self.zeros = self.zeros or b"\0" in line
            try:
                text = line.decode(self.encoding)
            except UnicodeDecodeError as exc:
                places = re.sub(r"\d+", lambda m: str(int(m[0]) + self.position), f"{exc.start}-{exc.end - 1}")
                places = f"position {places.split('-')[0]}" if exc.end - exc.start == 1 else f"position {places}"
                raise ValueError(re.sub(r"position [\d-]+", places, str(exc), count=1)) from exc
            if self.position == 0:
                text = text.removeprefix("\ufeff")
            self.position += len(line)
            yield text
        self.ran_out = True


def records(lines: Lines, inside: bool = False) -> Iterator[list[str]]:
    """The records of ``lines``, empty ones included.  If the first line starts ``inside`` a quoted
    field, the first record is the rest of that field's."""
    csv.field_size_limit(sys.maxsize)

    def fed() -> Iterator[str]:
        opening = '"' if inside else ""
        for line in lines:
            yield opening + LONE_CR.sub(CR_MARK, line)
            opening = ""

    for row in csv.reader(fed()):
        yield [cell.replace(CR_MARK, "\r") for cell in row] if any(CR_MARK in cell for cell in row) else row


def piece_end(lines: Lines, inside: bool) -> list[int]:
    """Records that start in a piece, and whether the next piece starts inside a quoted field."""
    started, open_end = 0, inside
    for n, row in enumerate(records(lines, inside)):
        started += bool(row) and not (inside and n == 0)
        open_end = lines.ran_out  # the record asked for more lines than the piece has
    return [started, int(open_end)]


def first_record(stream: io.BufferedReader) -> list[str] | None:
    return next((header_names(row) for row in records(Lines(stream, 0, None)) if row), None)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def one_row(row: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row], schema)


PIECE_FIELDS = [
    ("file", pa.string()),
    ("bytes", pa.int64()),
    ("start", pa.int64()),
    ("zeros", pa.bool_()),
    ("error", pa.string()),
    ("header", pa.list_(pa.string())),
]


def piece_ends(folder: Folder, piece_bytes: int):
    """How each piece ends, for both ways in which it may start."""
    schema = pa.schema([*PIECE_FIELDS[:3], ("plain", pa.list_(pa.int64())), ("quoted", pa.list_(pa.int64())), *PIECE_FIELDS[3:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = row | {"plain": None, "quoted": None, "zeros": False, "error": None, "header": None}
            with folder.open(row["file"]) as stream:
                try:
                    lines = Lines(stream, row["start"], row["start"] + piece_bytes)
                    found["plain"] = piece_end(lines, False)
                    found["zeros"] = lines.zeros
                    again = Lines(stream, row["start"], row["start"] + piece_bytes)
                    found["quoted"] = piece_end(again, True) if lines.quotes else [0, 1]
                    if row["start"] == 0:
                        found["header"] = first_record(stream)
                        found["error"] = None if found["header"] else "No columns to parse from file"
                except (ValueError, csv.Error) as exc:
                    found["error"] = str(exc)
            yield one_row(found, schema)

    return run


def piece_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each piece of a file starts: inside a quoted field or not, and after how many records."""
    schema = pa.schema([*PIECE_FIELDS[:3], ("inside", pa.bool_()), ("record", pa.int64()), *PIECE_FIELDS[3:]])
    for row in rows_of(batches):
        pieces = sorted(row["pieces"], key=lambda p: p["start"])
        error = next((p["error"] for p in pieces if p["error"]), None)
        known = {"header": pieces[0]["header"], "error": error, "zeros": any(p["zeros"] for p in pieces)}
        inside, record, done = False, 0, []
        for piece in pieces if not error else pieces[:1]:
            done.append({"file": row["file"], "bytes": row["bytes"], "start": piece["start"], "inside": inside, "record": record} | known)
            if not error:
                started, inside = piece["quoted"] if inside else piece["plain"]
                record, inside = record + started, bool(inside)
        yield pa.RecordBatch.from_pylist(done, schema)


def piece_records(stream: io.BufferedReader, piece: dict, piece_bytes: int) -> Iterator[tuple[int, list[str]]]:
    """Number (0 is the header) and cells of every record that starts in a piece."""
    lines = Lines(stream, piece["start"], None)
    end, number, rest = piece["start"] + piece_bytes, piece["record"], piece["inside"]
    rows = records(lines, rest)
    while lines.position < end or rest:
        row = next(rows, None)
        if row is None:
            break
        if row and not rest:
            yield number, row
            number += 1
        rest = False


def piece_ids(folder: Folder, piece_bytes: int, contract: Contract):
    """What the ids of each piece are like, and how many of its records fit the header."""
    extra = [("inside", pa.bool_()), ("record", pa.int64())]
    facts = [("fitting", pa.int64()), ("ids", pa.int64()), ("numbers", pa.bool_()), ("too_long", pa.string())]
    schema = pa.schema([*PIECE_FIELDS[:3], *extra, *PIECE_FIELDS[3:], *facts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in rows_of(batches):
            found = piece | {"fitting": 0, "ids": 0, "numbers": True, "too_long": None}
            if not piece["error"]:
                names = map_names(piece["header"], contract)
                at = names.index(ID_FIELD) if ID_FIELD in names else len(names)
                with folder.open(piece["file"]) as stream:
                    for number, row in piece_records(stream, piece, piece_bytes):
                        if number and len(row) <= len(names):
                            found["fitting"] += 1
                            ids = present_values(row[at : at + 1])
                            found["ids"] += len(ids)
                            found["numbers"] = found["numbers"] and are_numbers(ids)
                            if found["numbers"] and not found["too_long"]:
                                found["too_long"] = too_long_id(ids)
            yield one_row(found, schema)

    return run


def piece_scan(folder: Folder, piece_bytes: int, contract: Contract):
    """The scan rows of each piece: those of its records, and the file's own row with the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ScanRows(KEY, pa.string(), contract)
        for piece in rows_of(batches):
            file, size, error = piece["file"], piece["bytes"], piece["error"]
            if not file.lower().endswith(".csv") and (piece["zeros"] or error):
                out.add(file, 0, 0, None, None, None, None, 0, size, NULL_BYTES if piece["zeros"] else UNDETECTED, None, None, None)
                continue
            if error:
                out.add(file, 0, 0, "csv", None, None, None, 0, size, parse_error_message("csv", error), None, None, None)
                continue
            names = map_names(piece["header"], contract)
            numeric = bool(piece["ids"]) and piece["numbers"]
            facts, refused = (names, missing_fields(names, contract), numeric), piece["too_long"] if numeric else None
            if piece["start"] == 0:
                out.add(file, 0, 0, "csv", piece["header"], None, len(names), piece["fitting"], size, refused, *facts)
            if refused or facts[1]:
                continue
            with folder.open(file) as stream:
                numbered = (record for record in piece_records(stream, piece, piece_bytes) if record[0])
                for some in batched(numbered, BATCH_ROWS):
                    out.bind(file, 0, "csv", names, numeric, some)
                    if len(out) >= BATCH_ROWS:
                        yield out.flush()
        if out:
            yield out.flush()

    return run


def scan_in_pieces(files: DataFrame, folder: Folder, contract: Contract, piece_bytes: int, tasks: int) -> DataFrame:
    """Scan text files (``file``, ``bytes``) with any number of tasks for each."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(piece_bytes).cast("long")))

    def spread(pieces: DataFrame) -> DataFrame:
        return pieces.repartition(tasks, "file", "start")

    ends = spread(files.select("file", "bytes", starts.alias("start"))).mapInArrow(piece_ends(folder, piece_bytes), ENDS)
    own = F.collect_list(F.struct("start", "plain", "quoted", "zeros", "error", "header")).alias("pieces")
    pieces = ends.groupBy("file", "bytes").agg(own).mapInArrow(piece_starts, PIECE)
    ids = spread(pieces).mapInArrow(piece_ids(folder, piece_bytes, contract), IDS)
    facts = ids.groupBy("file", "bytes").agg(
        F.sum("fitting").alias("fitting"),
        F.sum("ids").alias("ids"),
        F.bool_and("numbers").alias("numbers"),
        F.min_by("too_long", F.when(F.col("too_long").isNotNull(), F.col("start"))).alias("too_long"),
        F.collect_list(F.struct("start", "inside", "record", "zeros", "error", "header")).alias("pieces"),
    )
    known = facts.select("file", "bytes", "fitting", "ids", "numbers", "too_long", F.inline("pieces"))
    return spread(known).mapInArrow(piece_scan(folder, piece_bytes, contract), scan_schema(KEY, known.schema[KEY].dataType, contract))


def scan_folder(
    spark: SparkSession, path: str, contract: Contract, whole_bytes: int = 2 * PIECE_BYTES, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """The scan of every file in a folder, keyed by ``file``, its name there.

    Text files of more than ``whole_bytes`` are read in pieces of ``piece_bytes``; workbooks are
    always read whole.
    """
    folder = Folder(path)
    sizes = folder.sizes()
    files = spark.createDataFrame(sizes, "file string, bytes long")
    tasks = max(spark.sparkContext.defaultParallelism, sum(n for _, n in sizes) // piece_bytes + 1)

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            with folder.open(row["file"]) as stream:
                yield pa.RecordBatch.from_pydict({"file": [row["file"]], "content": pa.array([stream.read()], pa.binary())})

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            with folder.open(row["file"]) as stream:
                head = stream.read(8)
            book = head.startswith((ZIP_SIGNATURE, OLE2_SIGNATURE)) or row["file"].lower().endswith((".xlsx", ".xls"))
            yield pa.RecordBatch.from_pydict({"file": [row["file"]], "bytes": [row["bytes"]], "book": [book]})

    large = files.where(F.col("bytes") > whole_bytes).repartition(tasks, "file").mapInArrow(heads, "file string, bytes long, book boolean")
    whole = files.where(F.col("bytes") <= whole_bytes).select("file").union(large.where("book").select("file"))
    payloads = payload_table(
        whole.repartition(tasks, "file").mapInArrow(content, "file string, content binary"),
        KEY,
        name=F.col("file"),
        arrived=F.timestamp_micros(F.lit(0)),
    )
    return scan(payloads, KEY, contract).union(scan_in_pieces(large.where("NOT book"), folder, contract, piece_bytes, tasks))
