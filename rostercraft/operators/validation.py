"""Row cleaning operators: trim, deduplicate, validate, split.

The validation of a table is the chain ``align -> trim -> dedup -> annotate -> split``
(:func:`validate_table`).  Order matters: copies are found after trimming and before
any rule runs, and rules see the trimmed text.

Deduplication is one hash-partitioned aggregation keyed on the data columns.  Spark
combines copies map-side before the exchange, so a group holding a large share of
all rows (a blank line repeated, a re-sent export) sends one partial row per map
task rather than a hot partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE, Contract
from rostercraft.functions.dates import parse_date_cell
from rostercraft.functions.rules import error_messages
from rostercraft.functions.text import canonical_cell, ws_trim
from rostercraft.operators.headers import align_columns
from rostercraft.operators.positions import with_positions

ERRORS = "errors"
COPIES = "copies"
FIRST_POSITION = "first_position"


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim every listed string column (white space set of the contract); one projection."""
    cols = set(columns)
    return df.select(
        *[ws_trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def dedup_first(
    df: DataFrame,
    data_cols: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Collapse rows equal in ``data_cols`` (null equal to null, null unlike "").

    Returns one row per group: the ``within`` and ``data_cols`` key, ``carry_cols``
    taken from the group's first row in ``order_cols`` order, and ``copies``.
    """
    order = [c for c in order_cols]
    carry = [c for c in carry_cols if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    grouped = df.groupBy(*within, *data_cols).agg(first, F.count(F.lit(1)).alias(COPIES))
    return grouped.select(
        *[F.col(f"_first.{c}").alias(c) for c in carry_cols],
        *within,
        COPIES,
        *data_cols,
    )


def annotate(
    df: DataFrame,
    contract: Contract = EMPLOYEE,
    values: Mapping[str, Column] | None = None,
    dates: Mapping[str, Column] = MappingProxyType({}),
) -> DataFrame:
    """Add ``errors``: the ordered messages of every failed rule (empty = valid).

    On groups of copies (a ``copies`` column is present) the messages are tied to
    the group: a filter on ``errors`` then stays above the dedup aggregation, so the
    rules run once per distinct line instead of being pushed down and re-run on
    every copy.
    """
    vals = values or {f: F.col(f) for f in contract.names}
    messages = error_messages(vals, dates, contract)
    if COPIES in df.columns:
        messages = F.when(F.col(COPIES) > 0, messages).otherwise(F.array().cast("array<string>"))
    return df.withColumn(ERRORS, messages)


def validate_table(df: DataFrame, contract: Contract = EMPLOYEE, positions: bool = False) -> DataFrame:
    """The distinct rows of any table with ``copies`` and ``errors`` under a contract.

    Columns are renamed onto the contract; others are kept, and one named ``copies`` or
    ``errors`` becomes ``input_copies`` or ``input_errors``.  Columns keep their types.
    Text is trimmed, and text that is one of the contract's null tokens becomes null, as
    does NaN.  Rules see a whole floating-point number as an integer; dates and timestamps
    are valid dates, numbers never are.  Rows are copies if they are equal in every column,
    so all columns must be of types that Spark can group by.  Fails before reading rows if
    a field of the contract has no column.  An empty table gives an empty result.

    With ``positions`` the table must be read from files, and ``first_position`` tells where
    in them (from 0) the first of each row's copies is; see :func:`with_positions`.
    """
    aligned = align_columns(df, contract)
    added = (COPIES, ERRORS, FIRST_POSITION) if positions else (COPIES, ERRORS)
    aligned = aligned.withColumnsRenamed({c: f"input_{c}" for c in added})
    types = dict(aligned.dtypes)

    def tidy(name: str) -> Column:
        col = F.col(f"`{name}`")
        if types[name] == "string":
            text = ws_trim(col)
            return F.when(~text.isin(*contract.null_tokens), text) if contract.null_tokens else text
        return F.when(~F.isnan(col), col) if types[name] in ("double", "float") else col

    rows = aligned.select(*[tidy(c).alias(c) for c in aligned.columns])
    found = [F.count("*").alias(COPIES)]
    if positions:
        rows = with_positions(rows, FIRST_POSITION)
        found.append(F.min(FIRST_POSITION).alias(FIRST_POSITION))
    groups = rows.groupBy(*[F.col(f"`{c}`") for c in aligned.columns]).agg(*found)
    values = {f: canonical_cell(F.col(f), types[f]) for f in contract.names}
    dates = {f.name: parse_date_cell(F.col(f.name), types[f.name], contract.date_formats) for f in contract.fields if f.rule == "date_format"}
    return annotate(groups, contract, values, dates)


def clean_rows(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size(ERRORS) == 0).drop(ERRORS)


def quarantine_rows(annotated: DataFrame, joined_as: str | None = None) -> DataFrame:
    bad = annotated.where(F.size(ERRORS) > 0)
    if joined_as:
        return bad.withColumn(joined_as, F.array_join(ERRORS, "; ")).drop(ERRORS)
    return bad


def summary_counts(mapping_error: Column | None = None) -> list[Column]:
    """The four counts of a run, as aggregates over groups carrying ``copies`` and ``errors``.

    total = input rows = valid + invalid + duplicates removed.  A clean group that
    cannot be typed (``mapping_error`` not null) counts as invalid.
    """
    maps = F.lit(True) if mapping_error is None else mapping_error.isNull()
    valid = (F.size(ERRORS) == 0) & maps
    return [
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("total_records"),
        F.count_if(valid).cast("long").alias("valid_records"),
        F.count_if(~valid).cast("long").alias("invalid_records"),
        F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("long").alias("duplicates_removed"),
    ]


def summary_frame(annotated: DataFrame, mapping_error: Column | None = None) -> DataFrame:
    """One-row run summary (:func:`summary_counts`) of annotated groups."""
    return annotated.agg(*summary_counts(mapping_error))


def write_counted(annotated: DataFrame, folder: str, mapping_error: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Write annotated groups as Parquet; returns them as written, and their run summary.

    The job that writes the groups also counts them, so nothing is read again for the summary.
    """
    spark, seen = annotated.sparkSession, Observation()
    annotated.observe(seen, *summary_counts(mapping_error)).write.parquet(folder)
    counts = seen.get
    summary = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts))
    return spark.read.parquet(folder), summary
