"""Executor-side scan of whole-file payloads (CSV, XLSX, XLS) into header and cell rows.

A payload table has one row per file: a key, the detected ``format`` (or a detection
``error``) and the ``content`` bytes.  :func:`scan` decodes every file inside a
``mapInArrow`` task, so files are spread over the cluster and each task streams
Arrow batches back to the JVM.  For each file it emits

* one *file row* (``record = 0``): header after blank/repeat renaming, field count,
  rows read, byte size and error, and
* one *record row* per data record (``record >= 1``): the raw cell texts as found in
  the file, before null-token replacement and padding, and their field count.

Padding and null tokens are then left to Spark expressions; see the helpers at the bottom.

Under a contract the file row also says what the file's columns map to, which fields they lack
and whether its ids read as numbers.  Record rows come only from files that lack none, and only if
they fit the header.  They hold no raw cells but the contract's fields (``values``) and the present
cells of all further columns (``others``), trimmed and with null tokens as null, so they need
neither a join with facts about their file nor a copy of its header.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostercraft.contract import NULL_TOKENS, WHITESPACE, Contract
from rostercraft.functions.numbers import DECIMAL_NUMBER, adds_too_many_digits
from rostercraft.functions.text import null_token_to_null
from rostercraft.operators.headers import map_names, missing_fields
from rostercraft.sources.detect import detect
from rostercraft.sources.workbook import FirstSheet, WorkbookError

SCAN_FIELDS = [
    T.StructField("arrived", T.LongType()),
    T.StructField("record", T.LongType()),
    T.StructField("format", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("fields", T.IntegerType()),
    T.StructField("data_rows", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("numeric_ids", T.BooleanType()),
]

#: The field whose column is read as numbers if all of its values are.
ID_FIELD = "employee_id"

MISSING = frozenset(NULL_TOKENS)

LONE_CR = re.compile(r"\r(?!\n)")

# Records per Arrow batch handed back to the JVM.
BATCH_ROWS = 4096


def scan_schema(key: str, kind: T.DataType = T.LongType(), contract: Contract | None = None) -> T.StructType:
    schema = T.StructType([T.StructField(key, kind), *SCAN_FIELDS])
    if contract:
        texts = lambda names: T.StructType([T.StructField(name, T.StringType()) for name in names])
        schema.add("values", texts(contract.names)).add("others", T.ArrayType(texts(["name", "value"])))
    return schema


# ------------------------------------------------------------------ per-file decoding


def header_names(raw: list[str | None]) -> list[str]:
    """Blank name at position i -> ``Unnamed: i``; a repeated name gets ``.1``, ``.2``.

    A number that would give a name the header already has is passed over, so
    ``a,a.1,a`` becomes ``a,a.1,a.2``.
    """
    names = [name or f"Unnamed: {i}" for i, name in enumerate(raw)]
    used, seen, last = set(names), set(), Counter()
    for i, name in enumerate(names):
        if name in seen:
            while names[i] in used:
                last[name] += 1
                names[i] = f"{name}.{last[name]}"
            used.add(names[i])
        seen.add(name)
    return names


class ParseError(ValueError):
    """The file's bytes cannot be decoded in its detected format."""


def decode_csv(content: bytes, encoding: str = "utf-8") -> tuple[list[str], list[list[str]]]:
    """Header and records of a CSV file (comma, ``"`` quoting) in strict ``encoding``.

    Empty lines are skipped; a leading byte order mark is dropped.
    """
    try:
        text = content.decode(encoding)
    except UnicodeDecodeError as exc:
        raise ParseError(str(exc)) from exc
    if text.startswith("\ufeff"):
        text = text[1:]
    if lone := LONE_CR.search(text):
        # records end at LF or CRLF only; the reader would also end them at a lone CR
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = LONE_CR.sub(mark, text)
    csv.field_size_limit(sys.maxsize)
    header: list[str] | None = None
    records: list[list[str]] = []
    try:
        for row in csv.reader(io.StringIO(text, newline="")):
            if not row:
                continue
            if lone:
                row = [cell.replace(mark, "\r") for cell in row]
            if header is None:
                header = row
            else:
                records.append(row)
    except csv.Error as exc:
        raise ParseError(str(exc)) from exc
    if header is None:
        raise ParseError("No columns to parse from file")
    return header_names(header), records


def _blank_row(cells: list[str | None]) -> bool:
    return all(c is None or c == "" for c in cells)


class SheetRecords:
    """The data rows of a workbook's first sheet: every later row that holds a cell."""

    def __init__(self, sheet: FirstSheet):
        self.sheet, self.head, self.width, self.size = sheet, [], 0, 0
        for number, cells in sheet:
            self.width = max(self.width, len(cells))
            if number == 1:
                self.head = cells
            self.size += number > 1 and bool(cells)

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[list[str | None]]:
        return (cells for number, cells in self.sheet if number > 1 and cells)


def decode_xlsx(content: bytes) -> tuple[list[str], SheetRecords]:
    """Header (sheet row 1) and every later row of the first sheet that holds a cell.

    The rows are read from the bytes as they are needed, once here for their width.
    """
    try:
        records = SheetRecords(FirstSheet(content))
    except WorkbookError as exc:
        raise ParseError(str(exc)) from exc
    return header_names(records.head + [None] * (records.width - len(records.head))), records


def decode_xls(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Legacy BIFF workbooks, through the optional ``xlrd`` package when installed."""
    try:
        import xlrd
    except ImportError as exc:
        raise ParseError("reading legacy .xls workbooks needs the optional xlrd package") from exc
    try:
        book = xlrd.open_workbook(file_contents=content)
        sheet = book.sheet_by_index(0)
    except Exception as exc:
        raise ParseError(str(exc) or type(exc).__name__) from exc
    from rostercraft.sources.workbook import number_text, serial_to_date

    def text(cell) -> str | None:
        if cell.ctype in (xlrd.XL_CELL_EMPTY, xlrd.XL_CELL_BLANK, xlrd.XL_CELL_ERROR):
            return None
        if cell.ctype == xlrd.XL_CELL_DATE:
            day = serial_to_date(cell.value, book.datemode == 1)
            return day.isoformat() if day is not None else None
        if cell.ctype == xlrd.XL_CELL_NUMBER:
            return number_text(cell.value)
        if cell.ctype == xlrd.XL_CELL_BOOLEAN:
            return "True" if cell.value else "False"
        return str(cell.value)

    rows = [[text(c) for c in sheet.row(i)] for i in range(sheet.nrows)]
    head = rows[0] if rows else []
    body = [r for r in rows[1:] if not _blank_row(r)]
    return header_names(head), body


DECODERS = {"csv": decode_csv, "xlsx": decode_xlsx, "xls": decode_xls}


def parse_error_message(fmt: str, exc: Exception) -> str:
    return f"Parsing error for type '{fmt}': {exc}"


# ------------------------------------------------------------------ the scan


def present_values(cells: Iterable[str | None]) -> list[str]:
    """Trimmed texts of the cells that don't read as missing."""
    return [c.strip(WHITESPACE) for c in cells if c is not None and c not in MISSING]


def are_numbers(values: list[str]) -> bool:
    return all((v.isascii() and v.isdigit()) or re.fullmatch(DECIMAL_NUMBER, v) for v in values)


def too_long_id(values: list[str]) -> str | None:
    """The message for the first of a file's numeric ids that no cell could hold in full."""
    for value in values:
        if not value.isdigit() and adds_too_many_digits(value):
            return f"'{ID_FIELD}' has too many digits: '{value[:100]}'"
    return None


def file_facts(
    fmt: str, header: list[str], records: list[list[str | None]], contract: Contract
) -> tuple[list[str], list[str], bool, str | None]:
    """What a file's columns map to, the fields they lack, whether its ids are numbers, and
    why the file can't be taken if one of these is too long.

    Only CSV files are inferred; workbooks say themselves which cells are numbers.
    """
    names = map_names(header, contract)
    numeric, error = False, None
    if fmt == "csv" and ID_FIELD in names:
        at = names.index(ID_FIELD)
        ids = present_values(r[at] for r in records if at < len(r) <= len(header))
        numeric = bool(ids) and are_numbers(ids)
        error = too_long_id(ids) if numeric else None
    return names, missing_fields(names, contract), numeric, error


def tidy_cells(cells: list[str | None]) -> pa.Array:
    """Trimmed texts, null where a cell reads as missing."""
    texts = pa.array(cells, pa.string())
    missing = pc.is_in(texts, value_set=pa.array(NULL_TOKENS))
    return pc.utf8_trim(pc.if_else(missing, pa.scalar(None, pa.string()), texts), characters=WHITESPACE)


class ScanRows:
    """Rows of a scan on their way into an Arrow batch; under a contract, records are bound to it."""

    def __init__(self, key: str, kind: pa.DataType, contract: Contract | None = None):
        self.schema, self.contract = arrow_schema(key, kind, contract), contract
        self.clear()

    def clear(self) -> None:
        self.cols: list[list] = [[] for _ in arrow_schema("key")]
        self.values: dict[str, list] = {f: [] for f in self.contract.names} if self.contract else {}
        # the cells of further columns, row by row, and how many each row has
        self.other_names, self.other_cells, self.other_counts = [], [], []

    def add(self, *values) -> None:
        for col, v in zip(self.cols, values):
            col.append(v)
        for col in self.values.values():
            col.append(None)
        self.other_counts.append(0)

    def bind(self, key, arrived: int, fmt: str, names: list[str], numeric: bool, records: Iterable[tuple[int, list]]) -> None:
        """Add numbered records of a file whose columns map to ``names``, but none longer than these."""
        fitting = [(n, cells) for n, cells in records if len(cells) <= len(names)]
        if not fitting:
            return
        numbers, rows = zip(*fitting)
        shared = {"arrived": arrived, "format": fmt, "numeric_ids": numeric, self.schema.names[0]: key}
        for name, col in zip(self.schema.names, self.cols):
            col.extend(numbers if name == "record" else [shared.get(name)] * len(rows))
        columns = dict(zip(names, zip_longest(*rows)))
        for field, col in self.values.items():
            col.extend(columns.pop(field, None) or [None] * len(rows))
        others = sorted(columns)
        self.other_names.extend(others * len(rows))
        self.other_cells.extend(chain.from_iterable(zip(*(columns[name] for name in others))))
        self.other_counts.extend([len(others)] * len(rows))

    def __len__(self) -> int:
        return len(self.cols[0])

    def others(self) -> pa.Array:
        """The present cells of further columns with their names, a list for each row."""
        cells = tidy_cells(self.other_cells)
        present = cells.is_valid()
        before = np.append(0, np.cumsum(present.to_numpy(zero_copy_only=False)))
        starts = before[np.append(0, np.cumsum(np.array(self.other_counts, np.int64)))]
        named = [pa.array(self.other_names, pa.string()).filter(present), cells.filter(present)]
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(named, ["name", "value"]))

    def flush(self) -> pa.RecordBatch:
        arrays = [pa.array(c, type=f.type) for c, f in zip(self.cols, self.schema)]
        if self.contract:
            values = [tidy_cells(c) for c in self.values.values()]
            arrays += [pa.StructArray.from_arrays(values, list(self.values)), self.others()]
        self.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def arrow_schema(key: str, kind: pa.DataType = pa.int64(), contract: Contract | None = None) -> pa.Schema:
    lst = pa.list_(pa.string())
    bound = [
        ("values", pa.struct([(f, pa.string()) for f in contract.names])),
        ("others", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
    ] if contract else []
    return pa.schema(
        [
            (key, kind),
            ("arrived", pa.int64()),
            ("record", pa.int64()),
            ("format", pa.string()),
            ("header", lst),
            ("cells", lst),
            ("fields", pa.int32()),
            ("data_rows", pa.int64()),
            ("bytes", pa.int64()),
            ("error", pa.string()),
            ("names", lst),
            ("missing", lst),
            ("numeric_ids", pa.bool_()),
            *bound,
        ]
    )


def _scan_batches(key: str, contract: Contract | None, encoding: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            out = out or ScanRows(key, batch[key].type, contract)
            keys = batch.column(key).to_pylist()
            arrivals = batch.column("arrived").to_pylist()
            formats = batch.column("format").to_pylist()
            errors = batch.column("error").to_pylist()
            contents = batch.column("content")
            for i, k in enumerate(keys):
                content = contents[i].as_py() or b""
                fmt, err, at = formats[i], errors[i], arrivals[i]
                size = len(content)
                if fmt is None:
                    out.add(k, at, 0, None, None, None, None, 0, size, err, None, None, None)
                    continue
                try:
                    header, records = decode_csv(content, encoding) if fmt == "csv" else DECODERS[fmt](content)
                except ParseError as exc:
                    msg = parse_error_message(fmt, exc)
                    out.add(k, at, 0, fmt, None, None, None, 0, size, msg, None, None, None)
                    continue
                width = len(header)
                fitting = sum(len(r) <= width for r in records) if fmt == "csv" else len(records)
                *facts, refused = file_facts(fmt, header, records, contract) if contract else (None, None, None, None)
                out.add(k, at, 0, fmt, header, None, width, fitting, size, refused, *facts)
                if refused or (contract and facts[1]):
                    continue
                for some in batched(enumerate(records, start=1), BATCH_ROWS):
                    if contract:
                        out.bind(k, at, fmt, facts[0], facts[2], some)
                    else:
                        for n, cells in some:
                            out.add(k, at, n, fmt, header, cells, len(cells), None, None, None, *facts)
                    if len(out) >= BATCH_ROWS:
                        yield out.flush()
                if len(out) >= BATCH_ROWS:
                    yield out.flush()
        if out:
            yield out.flush()

    return run


def payload_table(
    files: DataFrame,
    key: str = "file_id",
    name: Column | None = None,
    arrived: Column | None = None,
) -> DataFrame:
    """Key, arrival time (microseconds), detected format / error and content of each file."""
    hint = name if name is not None else F.col("file_name")
    at = arrived if arrived is not None else F.col("landed_at")
    d = detect(F.col("content"), hint)
    return files.select(
        F.col(key),
        F.unix_micros(at).alias("arrived"),
        d["format"].alias("format"),
        d["error"].alias("error"),
        F.col("content"),
    )


def scan(
    payloads: DataFrame, key: str = "file_id", contract: Contract | None = None, encoding: str = "utf-8"
) -> DataFrame:
    """Decode every payload on the executors (file rows plus record rows).

    With a ``contract``, file rows carry ``names``, ``missing`` and ``numeric_ids``, and record
    rows are bound to it (``values``, ``others``).  ``encoding`` is that of CSV files.
    """
    schema = scan_schema(key, payloads.schema[key].dataType, contract)
    return payloads.select(key, "arrived", "format", "error", "content").mapInArrow(
        _scan_batches(key, contract, encoding), schema
    )


# ------------------------------------------------------------------ views of a scan


def file_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("record") == 0)


def record_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("record") > 0)


def padded_cells(header: Column, raw: Column) -> Column:
    """Cells padded with nulls to the header length, null tokens turned to null."""
    n = F.size(header)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: null_token_to_null(F.get(raw, i)))


def fitting_records(scanned: DataFrame, key: str = "file_id") -> DataFrame:
    """Data records no longer than their header: key, record, header, cells."""
    r = record_rows(scanned).where(F.col("fields") <= F.size("header"))
    cells = padded_cells(F.col("header"), F.col("cells")).alias("cells")
    return r.select(key, "arrived", "record", "format", "header", cells)


def overlong_records(scanned: DataFrame, key: str = "file_id") -> DataFrame:
    r = record_rows(scanned).where(F.col("fields") > F.size("header"))
    return r.select(key, "record", "fields", F.size("header").alias("header_fields"))
