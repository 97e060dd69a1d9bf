"""Jobs over whole files in the landing area (``landed_files``).

Each file is detected, decoded and its header mapped on the executors
(``sources.payloads.scan``), and its rows are bound to the contract *by name*, never by
position.
Files with differing layouts therefore share one plan, with no per-layout scans and
no header list collected to the driver.

Rows of all accepted files are unioned by mapped name: a row is represented by its
canonical fields plus a sorted ``array<struct<name, value>>`` of every other present cell,
so two rows are copies exactly when they agree on every column of the union
(absent columns count as null).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE, NULL_TOKENS, Contract
from rostercraft.functions.dates import parse_date_text
from rostercraft.functions.numbers import canonical_id
from rostercraft.operators.headers import (
    map_header,
    missing_header_fields,
    missing_header_message,
    normalize_header,
)
from rostercraft.operators.records import flat_output, typed_columns
from rostercraft.operators.validation import COPIES, ERRORS, annotate, write_counted
from rostercraft.session import fresh_dir, read_table
from rostercraft.sources.detect import UNDETECTED
from rostercraft.sources.folder import KEY, scan_folder
from rostercraft.sources.payloads import (
    ID_FIELD,
    file_rows,
    fitting_records,
    overlong_records,
    padded_cells,
    payload_table,
    record_rows,
    scan,
)
from rostercraft.sources.sinks import write_csv

READABLE = ("csv", "xlsx", "xls")

#: The parsed ``hire_date`` of a group of copies.
HIRED = "hired_on"


def _scan(spark: SparkSession, data_dir: str, contract: Contract | None = None) -> DataFrame:
    return scan(payload_table(read_table(spark, data_dir, "landed_files")), contract=contract)


# ------------------------------------------------------------------ detection and reading


def detect_format(spark: SparkSession, data_dir: str) -> DataFrame:
    p = payload_table(read_table(spark, data_dir, "landed_files"))
    return p.select("file_id", "format", "error")


def _read(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    r = fitting_records(_scan(spark, data_dir))
    return r.where(F.col("format") == fmt).select("file_id", "record", "header", "cells")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records of every CSV file: header and cells padded with nulls."""
    return _read(spark, data_dir, "csv")


def read_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "xlsx")


def read_xls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "xls")


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV records with more fields than their header, kept apart instead of failing the file."""
    o = overlong_records(_scan(spark, data_dir).where(F.col("format") == "csv"))
    return o.select("file_id", "record", "fields", "header_fields")


def read_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: detected format, rows read, and the detection or parse error.

    The report is written to a fresh run folder, with the failed files in a table of their own.
    """
    out = fresh_dir(spark, "read")
    report = file_rows(_scan(spark, data_dir)).select("file_id", "format", "data_rows", "error")
    report.write.parquet(os.path.join(out, "files"))
    written = spark.read.parquet(os.path.join(out, "files"))
    written.where(F.col("error").isNotNull()).select("file_id", "format", "error").write.parquet(
        os.path.join(out, "file_errors")
    )
    return written


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of CSV data records that read as missing because they equal a null token."""
    r = record_rows(_scan(spark, data_dir)).where(
        (F.col("format") == "csv") & (F.col("fields") <= F.size("header"))
    )
    cells = r.select("file_id", "record", F.posexplode("cells").alias("position", "token"))
    tokens = [t for t in NULL_TOKENS if t]
    return cells.where(F.col("token").isin(*tokens)).select(
        "file_id", "record", F.col("position").cast("int").alias("position"), "token"
    )


def format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, failures and rows read per detected format (null: undetected)."""
    f = file_rows(_scan(spark, data_dir))
    return f.groupBy("format").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.count_if(F.col("error").isNotNull()).cast("long").alias("failed"),
        F.sum(F.coalesce("data_rows", F.lit(0))).cast("long").alias("data_rows"),
    )


# ------------------------------------------------------------------ headers


def readable_files(scanned: DataFrame) -> DataFrame:
    """File rows of files decoded without error."""
    return file_rows(scanned).where(F.col("error").isNull() & F.col("format").isin(*READABLE))


def with_mapping(df: DataFrame, contract: Contract = EMPLOYEE) -> DataFrame:
    """Add ``normalized``, ``mapped`` and ``missing`` arrays computed from ``header``."""
    return (
        df.withColumn("normalized", normalize_header(F.col("header")))
        .withColumn("mapped", map_header(F.col("normalized"), contract))
        .withColumn("missing", missing_header_fields(F.col("mapped"), contract))
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    f = with_mapping(readable_files(_scan(spark, data_dir)))
    z = f.select("file_id", F.posexplode(F.arrays_zip("header", "normalized")).alias("position", "z"))
    return z.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        F.col("z.header").alias("raw_name"),
        F.col("z.normalized").alias("normalized"),
    )


def map_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    f = with_mapping(readable_files(_scan(spark, data_dir)))
    z = f.select("file_id", F.posexplode(F.arrays_zip("normalized", "mapped")).alias("position", "z"))
    return z.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        F.col("z.normalized").alias("normalized"),
        F.col("z.mapped").alias("mapped"),
    )


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    f = with_mapping(readable_files(_scan(spark, data_dir)))
    return f.select("file_id", "missing")


def header_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct header layout with its mapping, missing fields, files and rows."""
    f = readable_files(_scan(spark, data_dir))
    per_layout = f.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_rows").cast("long").alias("data_rows")
    )
    m = with_mapping(per_layout)
    return m.select("header", "mapped", "missing", "files", "data_rows")


# ------------------------------------------------------------------ rows of the union


def infer_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file with an employee id column: whether that column reads as numeric."""
    f = file_rows(_scan(spark, data_dir, EMPLOYEE)).where(F.col("format") == "csv")
    return f.where(F.array_contains("names", ID_FIELD)).select("file_id", F.col("numeric_ids").alias("numeric"))


def accepted_rows(scanned: DataFrame, key: str = "file_id", contract: Contract = EMPLOYEE) -> DataFrame:
    """Data rows of structurally complete files, and each such file's own row (``record`` 0, no cells).

    ``scanned`` was scanned under the contract.  Columns: key, arrived, record, the canonical
    fields (trimmed text; numeric ids canonicalized per file) and ``others``, the present cells of
    all further columns, sorted by name.  Rows are copies if they agree in the fields and ``others``.
    """
    complete = F.col("error").isNull() & (F.size("missing") == 0)
    fields = {f: F.col("values")[f] for f in contract.names}
    if ID_FIELD in fields:
        fields[ID_FIELD] = canonical_id(fields[ID_FIELD], F.col("numeric_ids"))
    rows = scanned.where((F.col("record") > 0) | complete)
    return rows.select(key, "arrived", "record", *[c.alias(f) for f, c in fields.items()], "others")


def bound_rows(scanned: DataFrame, key: str = "file_id", contract: Contract = EMPLOYEE) -> DataFrame:
    """The data rows of :func:`accepted_rows`.  A narrow step over the scan: no join and no exchange."""
    return accepted_rows(scanned, key, contract).where(F.col("record") > 0)


def cells_by_name(contract: Contract = EMPLOYEE) -> Column:
    """All present cells of a bound row, sorted by mapped name."""
    fields = F.array(*[F.struct(F.lit(f).alias("name"), F.col(f).alias("value")) for f in contract.names])
    return F.array_sort(F.concat(F.filter(fields, lambda x: x["value"].isNotNull()), F.col("others")))


def first_copies(rows: DataFrame, key: str = "file_id") -> DataFrame:
    """Groups of copies over the union of columns, first copy by (arrived, key, record).

    Rows are grouped by their whole values; the hash before these only makes sorting them cheap.
    """
    first = F.min(F.struct("arrived", key, "record")).alias("_first")
    alike = [*EMPLOYEE.names, "others"]
    date = parse_date_text(F.col("hire_date"), trimmed=True).alias(HIRED)
    g = rows.groupBy(F.xxhash64(*alike).alias("_hash"), *alike).agg(first, F.count(F.lit(1)).alias(COPIES), date)
    return g.select(
        F.col(f"_first.{key}").alias(key),
        F.col("_first.record").alias("record"),
        F.col("_first.arrived").alias("arrived"),
        COPIES,
        *EMPLOYEE.names,
        HIRED,
    )


def rejected_files(scanned: DataFrame, key: str = "file_id") -> DataFrame:
    """Undetectable, unreadable and structurally incomplete files with their message."""
    incomplete = F.when(F.size("missing") > 0, missing_header_message(F.col("missing")))
    errors = file_rows(scanned).select(key, "format", F.coalesce("error", incomplete).alias("error"))
    return errors.where(F.col("error").isNotNull())


class BadFileError(ValueError):
    """A file was rejected in a run that accepts none."""


def fail_on_rejected(errors: DataFrame, key: str = "file_id") -> None:
    """Raise for the rejected file with the smallest key, if there is any."""
    for row in errors.orderBy(key).limit(1).collect():
        raise BadFileError(f"{key} {row[key]}: {row['error']}")


class IngestResult:
    """The outputs of one ingest run, read from the tables that it wrote."""

    def __init__(self, annotated: DataFrame, summary: DataFrame, errors: DataFrame, key: str):
        self.annotated = annotated
        self.summary = summary
        self.errors = errors
        self.key = key

    @property
    def clean(self) -> DataFrame:
        ok = self.annotated.where(F.size(ERRORS) == 0)
        return flat_output(ok.select(self.key, "record", *typed_columns(F.col(HIRED))), keep=(self.key, "record"))

    @property
    def quarantine(self) -> DataFrame:
        bad = self.annotated.where(F.size(ERRORS) > 0)
        return bad.select(self.key, "record", F.array_join(ERRORS, "; ").alias("validation_errors"))


def ingest_scanned(
    scanned: DataFrame, out_dir: str, key: str = "file_id", fail_fast: bool = False, csv_dir: str | None = None
) -> IngestResult:
    """Clean, validate and type the rows of every accepted file together.

    ``scanned`` are files scanned under the employee contract.  Writes to ``out_dir``, which must
    not hold earlier results: ``groups`` (distinct rows with their messages), ``file_errors``,
    ``quarantine`` and ``summary`` as Parquet, and the cleaned rows as CSV to ``csv_dir``
    (``clean`` by default), replacing earlier ones.  With ``fail_fast`` the first rejected file
    raises :class:`BadFileError` before any row is written.
    """
    spark = scanned.sparkSession
    groups_dir, errors_dir = os.path.join(out_dir, "groups"), os.path.join(out_dir, "file_errors")
    scanned = scanned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_files(scanned, key).write.parquet(errors_dir)
        errors = spark.read.parquet(errors_dir)
        if fail_fast:
            fail_on_rejected(errors, key)
        date = F.col(HIRED)
        found = annotate(first_copies(bound_rows(scanned, key), key), dates={"hire_date": date})
        # a row without errors has all required values, so only its date can keep it from being typed
        groups, summary = write_counted(found, groups_dir, F.when(date.isNull(), F.lit("hire_date")))
    finally:
        scanned.unpersist()
    result = IngestResult(groups, summary, errors, key)
    write_csv(result.clean.drop(key, "record"), csv_dir or os.path.join(out_dir, "clean"))
    result.quarantine.write.parquet(os.path.join(out_dir, "quarantine"))
    result.summary.write.parquet(os.path.join(out_dir, "summary"))
    return result


def ingest(payloads: DataFrame, out_dir: str, key: str = "file_id", fail_fast: bool = False) -> IngestResult:
    """:func:`ingest_scanned` for a table of payloads."""
    return ingest_scanned(scan(payloads, key, EMPLOYEE), out_dir, key, fail_fast)


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole landing-area job; writes all outputs and returns the cleaned rows."""
    payloads = payload_table(read_table(spark, data_dir, "landed_files"))
    return ingest(payloads, fresh_dir(spark, "landed")).clean


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file: rows, copies within the file, valid and invalid groups.

    Copies are looked for only among rows of the same file.  Accepted files without
    data rows report zeros, as each file's own row makes a group of no copies.
    """
    rows = accepted_rows(_scan(spark, data_dir, EMPLOYEE))
    groups = rows.groupBy("file_id", *EMPLOYEE.names, "others").agg(F.count_if(F.col("record") > 0).alias(COPIES))
    checked = annotate(groups)
    held, valid = F.col(COPIES) > 0, F.size(ERRORS) == 0
    return checked.groupBy("file_id").agg(
        F.sum(COPIES).cast("long").alias("data_rows"),
        (F.sum(COPIES) - F.count_if(held)).cast("long").alias("duplicates"),
        F.count_if(held & valid).cast("long").alias("valid"),
        F.count_if(held & ~valid).cast("long").alias("invalid"),
    )


# ------------------------------------------------------------------ files in another encoding


def text_in_other_encoding(payloads: DataFrame) -> DataFrame:
    """Payloads of text files that are not UTF-8, to be read as CSV."""
    text = (F.col("format") == "csv") | (F.col("error") == UNDETECTED)
    other = payloads.where(text & ~F.is_valid_utf8(F.col("content").cast("string")))
    return other.withColumn("format", F.lit("csv")).withColumn("error", F.lit(None).cast("string"))


def recover_latin1_files(
    spark: SparkSession, data_dir: str, encoding: str = "latin-1", fail_fast: bool = False
) -> DataFrame:
    """Data records of the text files that strict UTF-8 reading rejects, read in ``encoding``.

    Files that lack required columns are listed in a ``file_errors`` table beside the
    records; with ``fail_fast`` the first of them raises :class:`BadFileError` instead.
    """
    out = fresh_dir(spark, "recovered")
    payloads = text_in_other_encoding(payload_table(read_table(spark, data_dir, "landed_files")))
    scan(payloads, encoding=encoding).write.parquet(os.path.join(out, "scan"))
    scanned = spark.read.parquet(os.path.join(out, "scan"))
    errors = rejected_files(with_mapping(file_rows(scanned)))
    if fail_fast:
        fail_on_rejected(errors)
    errors.write.parquet(os.path.join(out, "file_errors"))
    return fitting_records(scanned).select("file_id", "record", "header", "cells")


# ------------------------------------------------------------------ folders of files


def ingest_folder(spark: SparkSession, folder: str, csv_dir: str | None = None, fail_fast: bool = False, **sizes: int) -> IngestResult:
    """Clean all files of a folder into one employee dataset, as :func:`ingest` cleans payloads.

    ``folder`` is any folder of CSV and Excel files, large ones included; a file's name there is
    its key and its name hint.  Of equal rows the first by file name and record is kept.  The
    cleaned rows are written as CSV to ``csv_dir``, replacing earlier output; the other tables, and
    without ``csv_dir`` the cleaned rows too, go to a fresh run folder.  ``sizes`` are those of
    :func:`rostercraft.sources.folder.scan_folder`.
    """
    scanned = scan_folder(spark, folder, EMPLOYEE, **sizes)
    return ingest_scanned(scanned, fresh_dir(spark, "folder"), KEY, fail_fast, csv_dir)
