"""Decoding of one XLSX workbook's first sheet into header and cell texts.

A small per-file helper run inside the executor scan (see ``payloads``).  It reads the
Open XML parts with ``zipfile`` and streaming ``iterparse``: the first sheet through
the workbook relationships, shared and inline strings, sparse cell references, date
styles and the 1900 / 1904 date systems.
"""

from __future__ import annotations

import datetime as _dt
import io
import math
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates (ECMA-376 ids 14-22 and 45-47 minus
# pure times are kept as dates here, as spreadsheet readers do).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class WorkbookError(ValueError):
    """The bytes are not a readable workbook."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    text = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmy]", text))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(f"{MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise WorkbookError("workbook has no sheets")
    rid = sheets[0].get(f"{REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target", "")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError("first sheet has no relationship")


def _date1904(zf: zipfile.ZipFile) -> bool:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{MAIN}workbookPr")
    return pr is not None and pr.get("date1904", "0").lower() in ("1", "true")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(f"{MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId", "0"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                out.add(i)
    return out


class SharedStrings:
    """The workbook's table of strings, as one run of bytes and where each string ends."""

    def __init__(self):
        self.data = bytearray()
        self.ends = array("Q", [0])

    def append(self, text: str) -> None:
        self.data += text.encode("utf-8", "surrogatepass")
        self.ends.append(len(self.data))

    def __getitem__(self, number: int) -> str:
        if not 0 <= number < len(self.ends) - 1:
            raise IndexError(f"no shared string {number}")
        return self.data[self.ends[number] : self.ends[number + 1]].decode("utf-8", "surrogatepass")


def elements(part: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """Every element of one kind as it is read; what was read before is dropped."""
    open_elements: list[ET.Element] = []
    for event, el in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            open_elements.append(el)
            continue
        open_elements.pop()
        if el.tag == tag:
            yield el
            if open_elements:
                open_elements[-1].clear()


def _shared_strings(zf: zipfile.ZipFile) -> SharedStrings:
    strings = SharedStrings()
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as part:
            for el in elements(part, f"{MAIN}si"):
                strings.append("".join(t.text or "" for t in el.iter(f"{MAIN}t")))
    return strings


def serial_to_date(serial: float, date1904: bool) -> _dt.date | None:
    """The date of a spreadsheet's serial day number, or None where there is none.

    Day 1 is 1 January 1900, or day 0 is 1 January 1904.  The 1900 calendar has a
    29 February 1900 that never was, so numbers from 60 on are one too high.  Fractions
    are times of day; one that rounds up to midnight belongs to the next day.
    """
    day = math.floor(serial + 0.5 / 86_400_000)
    if date1904:
        start = _dt.date(1904, 1, 1)
    else:
        start = _dt.date(1899, 12, 31) if 0 < serial < 60 else _dt.date(1899, 12, 30)
    try:
        return start + _dt.timedelta(days=day)
    except OverflowError:
        return None


def number_text(value: float | str) -> str:
    """Whole numbers as integer text with all their digits, others as the shortest decimal text."""
    exact = Decimal(value)
    if exact.is_finite() and exact == exact.to_integral_value():
        return format(abs(exact) if not exact else exact, ".0f")
    return repr(float(value))


READ_ERRORS = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, ArithmeticError, IndexError, OSError, EOFError)


class FirstSheet:
    """The rows of a workbook's first sheet, read anew each time they are gone through.

    At any time there is one row in memory, beside the workbook's bytes and its shared strings.
    """

    def __init__(self, content: bytes):
        try:
            self.book = zipfile.ZipFile(io.BytesIO(content))
            self.path = _first_sheet_path(self.book)
            self.date1904 = _date1904(self.book)
            self.date_styles = _date_styles(self.book)
            self.strings = _shared_strings(self.book)
        except READ_ERRORS as exc:
            raise WorkbookError(str(exc) or type(exc).__name__) from exc

    def __iter__(self) -> Iterator[tuple[int, list[str | None]]]:
        """Sheet row number and cell texts by column; missing and error cells are None."""
        next_row = 1
        try:
            with self.book.open(self.path) as sheet:
                for row in elements(sheet, f"{MAIN}row"):
                    number = int(row.get("r", next_row))
                    next_row = number + 1
                    yield number, self.cells(row)
        except READ_ERRORS as exc:
            raise WorkbookError(str(exc) or type(exc).__name__) from exc

    def cells(self, row: ET.Element) -> list[str | None]:
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row.iter(f"{MAIN}c"):
            m = _CELL_REF.match(c.get("r") or "")
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            cells[col] = _cell_text(c, self.strings, self.date_styles, self.date1904)
        return [cells.get(i) for i in range(max(cells) + 1)] if cells else []


def _cell_text(c, strings, date_styles, date1904) -> str | None:
    kind = c.get("t", "n")
    v = c.find(f"{MAIN}v")
    if kind == "inlineStr":
        is_ = c.find(f"{MAIN}is")
        if is_ is None:
            return None
        return "".join(t.text or "" for t in is_.iter(f"{MAIN}t"))
    if v is None or v.text is None:
        return None
    text = v.text
    if kind == "s":
        return strings[int(text)]
    if kind == "str":
        return text
    if kind == "b":
        return "True" if text.strip() in ("1", "true") else "False"
    if kind == "e":
        return None
    if kind == "d":
        return text[:10]
    style = int(c.get("s", "0"))
    if style in date_styles:
        day = serial_to_date(float(text), date1904)
        return day.isoformat() if day is not None else None
    return number_text(text.strip())
