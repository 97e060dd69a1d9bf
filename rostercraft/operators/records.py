"""Typed employee records: projection to the typed schema, mapping failures, export form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE, EMPLOYEE_TEXT_FIELDS, FLAT_COLUMNS, Contract
from rostercraft.functions.dates import parse_date_text
from rostercraft.functions.text import is_empty


def typed_columns(hire_date: Column | None = None) -> list[Column]:
    """The seven typed record columns from already trimmed canonical text columns."""
    date = hire_date if hire_date is not None else parse_date_text(F.col("hire_date"), trimmed=True)
    return [
        *[F.col(f) for f in EMPLOYEE_TEXT_FIELDS],
        F.nullif(F.col("phone_number"), F.lit("")).alias("phone_number"),
        date.alias("hire_date"),
    ]


def typed_records(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project clean rows to the typed record; extras are dropped."""
    return clean.select(*keep, *typed_columns())


def mapping_error(contract: Contract = EMPLOYEE) -> Column:
    """First reason a row cannot become a typed record, or null.

    Checks the required values in contract order, then whether the date parses.
    Identifier, email and phone shapes are not checked here.  Values are already
    trimmed.
    """
    expr = None
    for name in contract.required_values:
        cond = is_empty(F.col(name))
        msg = F.lit(f"'{name}' is missing or empty in row.")
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    t = F.col("hire_date")
    bad_date = parse_date_text(t, trimmed=True).isNull()
    msg = F.concat(F.lit("Cannot parse date from value: '"), t, F.lit("'"))
    return expr.when(bad_date, msg)


def flat_output(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Seven export columns in contract order, the date as ``yyyy-MM-dd`` text."""
    cols = [F.col(c) for c in FLAT_COLUMNS[:-1]]
    return typed.select(
        *keep, *cols, F.date_format("hire_date", "yyyy-MM-dd").alias("hire_date")
    )
