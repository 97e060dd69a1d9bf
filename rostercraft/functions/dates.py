"""Multi-format date parsing as Spark column expressions.

Text parses only when it has one of the accepted numeric shapes and does not hold
``0000``; then the first of six formats that yields a real Gregorian date wins.
After the one shape test, a format is told apart by the length of the first number
and the separator, and the date is built from the three numbers cut at the
separators; a day or month that does not exist gives null.  No date-pattern parser
runs and no failed attempt raises, so odd text costs no more than a clean date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostercraft.contract import DATE_FORMATS, DATE_SHAPE
from rostercraft.functions.text import ws_trim


def _candidate(t: Column) -> Column:
    return t.rlike(DATE_SHAPE) & ~t.contains("0000")


def _calendar_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or null when the month or the day does not exist."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def _layout_order(layout: str) -> tuple[str, dict[str, int]]:
    """Separator and field positions of a layout such as ``m/d/Y``."""
    sep = layout[1]
    return sep, {field: i for i, field in enumerate(layout.split(sep))}


def _format_attempts(t: Column, formats: Sequence[tuple[int, str]] = DATE_FORMATS) -> list[tuple[int, Column]]:
    """Per format, the date read from date-shaped text, or null.

    A format applies when the text holds only its separator and the year stands
    where the format puts it (the year is the only four-digit number).
    """
    out = []
    for number, layout in formats:
        sep, pos = _layout_order(layout)
        other = "/" if sep == "-" else "-"
        first = F.substring_index(t, sep, 1)
        middle = F.substring_index(F.substring_index(t, sep, 2), sep, -1)
        parts = [first, middle, F.substring_index(t, sep, -1)]
        nums = [p.try_cast("int") for p in parts]
        year_first = F.length(first) == 4
        shaped = ~t.contains(other) & (year_first if pos["Y"] == 0 else ~year_first)
        out.append((number, F.when(shaped, _calendar_date(nums[pos["Y"]], nums[pos["m"]], nums[pos["d"]]))))
    return out


def date_attempts(text: Column, trimmed: bool = False) -> list[tuple[int, Column]]:
    """(format number, parsed date or null) for each accepted format."""
    t = text if trimmed else ws_trim(text)
    ok = _candidate(t)
    return [(n, F.when(ok, parsed)) for n, parsed in _format_attempts(t)]


def parse_date_text(
    text: Column, trimmed: bool = False, formats: Sequence[tuple[int, str]] = DATE_FORMATS
) -> Column:
    """Date of a text cell under the accepted formats, or null."""
    t = text if trimmed else ws_trim(text)
    return F.when(_candidate(t), F.coalesce(*[p for _, p in _format_attempts(t, formats)]))


def date_format_number(text: Column, trimmed: bool = False) -> Column:
    """Number (1-6) of the first format that parses the text, or null."""
    t = text if trimmed else ws_trim(text)
    expr = F.lit(None).cast("int")
    for number, parsed in reversed(_format_attempts(t)):
        expr = F.when(parsed.isNotNull(), F.lit(number)).otherwise(expr)
    return F.when(_candidate(t), expr)


def parse_date_cell(c: Column, dtype: str, formats: Sequence[tuple[int, str]] = DATE_FORMATS) -> Column:
    """Date of a cell of any type: dates pass, timestamps truncate, text parses,
    numbers never parse."""
    if dtype == "date":
        return c
    if dtype.startswith("timestamp"):
        return F.to_date(c)
    if dtype == "string":
        return parse_date_text(c, formats=formats)
    return F.lit(None).cast("date")
