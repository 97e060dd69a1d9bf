"""Landing-area jobs against a plain-Python brute force over the same files.

The brute force decodes each file on the driver, then maps, infers numeric ids,
trims, deduplicates and validates with ``re``, ``datetime.strptime`` and
``decimal`` -- none of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from rostercraft.operators.headers import map_names
from rostercraft.plans import landing
from rostercraft.streaming import file_stream
from rostercraft.sources.payloads import DECODERS, ParseError

FIELDS = ["employee_id", "first_name", "last_name", "email", "job_title", "phone_number", "hire_date"]
REQUIRED = ["employee_id", "first_name", "last_name", "email", "job_title", "hire_date"]
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
LAYOUTS = [("%Y-%m-%d", r"\d{4}-\d{1,2}-\d{1,2}"), ("%m/%d/%Y", r"\d{1,2}/\d{1,2}/\d{4}"),
           ("%d/%m/%Y", r"\d{1,2}/\d{1,2}/\d{4}"), ("%Y/%m/%d", r"\d{4}/\d{1,2}/\d{1,2}"),
           ("%d-%m-%Y", r"\d{1,2}-\d{1,2}-\d{4}"), ("%m-%d-%Y", r"\d{1,2}-\d{1,2}-\d{4}")]


def parse_date(t):
    if not re.fullmatch(r"(\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}[-/]\d{1,2}[-/]\d{4})", t, re.ASCII) or "0000" in t:
        return None
    for layout, shape in LAYOUTS:
        if re.fullmatch(shape, t, re.ASCII):
            try:
                return dt.datetime.strptime(t, layout).date()
            except ValueError:
                pass
    return None


def messages(rec):
    out = [f"'{f}' is required but missing or empty." for f in REQUIRED if not rec[f]]
    v = rec["employee_id"]
    if v and not (re.fullmatch(r"\+?[0-9]+(_[0-9]+)*", v) and re.search("[1-9]", v)):
        out.append(f"'employee_id' must be a positive integer, got: '{v}'.")
    v = rec["email"]
    if v and not re.fullmatch(r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}", v):
        out.append(f"'email' is invalid: '{v}'.")
    v = rec["phone_number"]
    if v and not re.fullmatch(r"\+?[\d\s\-\.\(\)]{7,20}", v):
        out.append(f"'phone_number' is invalid: '{v}'.")
    v = rec["hire_date"]
    if v and parse_date(v) is None:
        out.append(f"'hire_date' is not a valid date: '{v}'.")
    return out


def integer_text(v):
    try:
        d = Decimal(v.strip())
    except Exception:
        return None
    return str(int(d)) if d.is_finite() and d == d.to_integral_value() else None


def brute_force(data_dir):
    files = pd.read_parquet(os.path.join(data_dir, "landed_files.parquet"))
    rows, per_file = [], {}
    for f in files.itertuples(index=False):
        content = f.content or b""
        name = (f.file_name or "").lower()
        if not content:
            continue
        if content.startswith(b"PK\x03\x04"):
            fmt = "xlsx"
        elif content.startswith(bytes.fromhex("D0CF11E0A1B11AE1")):
            fmt = "xls"
        elif name.endswith((".xlsx", ".xls", ".csv")):
            fmt = name.rsplit(".", 1)[1]
        elif b"\x00" in content:
            continue
        else:
            try:
                content.decode("utf-8")
                fmt = "csv"
            except UnicodeDecodeError:
                continue
        try:
            header, records = DECODERS[fmt](content)
        except ParseError:
            continue
        mapped = map_names(header)
        if any(x not in mapped for x in FIELDS):
            continue
        width = len(header)
        recs = []
        for n, cells in enumerate(records, start=1):
            if len(cells) > width:
                continue
            cells = list(cells) + [None] * (width - len(cells))
            cells = [None if (c is None or c in TOKENS) else c for c in cells]
            recs.append((n, cells))
        pos = mapped.index("employee_id")
        ids = [c[pos] for _, c in recs if c[pos] is not None]
        numeric = fmt == "csv" and bool(ids) and all(
            re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", i.strip(), re.ASCII) for i in ids
        )
        per_file[f.file_id] = []
        for n, cells in recs:
            if numeric and cells[pos] is not None:
                cells[pos] = integer_text(cells[pos]) or cells[pos]
            trimmed = [None if c is None else c.strip() for c in cells]
            key = tuple(sorted((m, v) for m, v in zip(mapped, trimmed) if v is not None))
            rec = {m: v for m, v in zip(mapped, trimmed)}
            rows.append(((f.landed_at, f.file_id, n), key, rec))
            per_file[f.file_id].append(key)
    rows.sort(key=lambda r: r[0])
    first = {}
    for order, key, rec in rows:
        first.setdefault(key, (order, rec))
    clean = set()
    for (at, file_id, n), rec in first.values():
        if not messages(rec):
            phone = rec["phone_number"] or None
            clean.add((file_id, n, *(rec[f] for f in FIELDS[:5]), phone, parse_date(rec["hire_date"]).isoformat()))
    quality = set()
    for file_id, keys in per_file.items():
        groups = {}
        for (order, key, rec) in rows:
            if order[1] == file_id:
                groups.setdefault(key, rec)
        valid = sum(1 for r in groups.values() if not messages(r))
        quality.add((file_id, len(keys), len(keys) - len(groups), valid, len(groups) - valid))
    return clean, quality


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, brute_force(path)


def test_ingest_matches_brute_force(spark, case):
    path, (clean, _) = case
    got = {tuple(r) for r in landing.ingest_landed_files(spark, path).collect()}
    assert got == clean
    assert len(landing.ingest_landed_files(spark, path).collect()) == len(clean)


def test_file_stream_matches_brute_force(spark, case):
    path, (clean, _) = case
    rows = file_stream.incremental_file_ingest(spark, path).collect()
    assert {tuple(r) for r in rows} == clean
    assert len(rows) == len(clean)


def test_quality_by_file_matches_brute_force(spark, case):
    path, (_, quality) = case
    got = {tuple(r) for r in landing.quality_by_file(spark, path).collect()}
    assert got == quality
