"""Numeric inference for identifier cells read from files.

A file's id column reads as numeric when it has a present cell and every present
cell, ignoring surrounding white space, is a plain decimal number (optional sign,
ASCII digits with an optional fraction, optional exponent).  In such a file a whole
value becomes its canonical integer text: ``007`` -> ``7``, ``+7`` -> ``7``,
``1001.0`` -> ``1001``, ``1e3`` -> ``1000``.  The digits themselves are moved, never
turned into a double, so long identifiers keep every digit.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostercraft.functions.text import ws_trim

DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Sign, digits before and after the point, exponent.
NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"

#: An exponent may add this many digits to an integer text.  Nobody writes longer ids that way,
#: and a few characters could ask for a text of any size.
MAX_ADDED_DIGITS = 10_000

#: Stands for an exponent of more digits than can be read.
FAR = 1 << 40


def is_decimal_number(c: Column) -> Column:
    return ws_trim(c).rlike(DECIMAL_NUMBER)


def adds_too_many_digits(text: str) -> bool:
    """Whether a decimal number's exponent asks for more than MAX_ADDED_DIGITS further digits."""
    sign, whole, fraction, exponent = re.match(NUMBER_PARTS, text).groups()
    if not exponent or not (whole + fraction).strip("0"):
        return False
    digits = exponent.lstrip("+0")  # with at most that many characters, the number is small enough to read
    added = MAX_ADDED_DIGITS + len(fraction) + 1 if len(digits) > 18 else int(digits or 0)
    return not exponent.startswith("-") and added - len(fraction) > MAX_ADDED_DIGITS


def integer_text(c: Column) -> Column:
    """Canonical integer text of a whole decimal number, else null.

    Works on the digits alone: those of the number without its point, of which the
    exponent says how many stand before it.  A number whose exponent adds more than
    MAX_ADDED_DIGITS digits gives null.
    """
    text = ws_trim(c)

    def part(group: int) -> Column:
        return F.regexp_extract(text, NUMBER_PARTS, group)

    digits = F.concat(part(2), part(3))
    exponent = F.coalesce(F.nullif(part(4), F.lit("")), F.lit("0")).try_cast("decimal(38,0)")
    negative = part(4).startswith("-")
    before = F.length(part(2)) + F.coalesce(exponent, F.when(negative, -FAR).otherwise(FAR))
    significant = F.length(F.rtrim(digits, F.lit("0")))
    places = F.greatest(before, F.lit(0)).cast("int")
    whole = F.ltrim(F.left(F.rpad(digits, places, "0"), places), F.lit("0"))
    signed = F.concat(F.when(part(1) == "-", "-").otherwise(""), whole)
    return (
        F.when(~is_decimal_number(c), F.lit(None))
        .when(significant == 0, F.lit("0"))
        .when((significant > before) | (before - F.length(digits) > MAX_ADDED_DIGITS), F.lit(None))
        .otherwise(signed)
    )


def canonical_id(c: Column, numeric: Column) -> Column:
    """The id as read from a numeric column: integer text when whole, else as is.

    Most ids are such text already and are not taken apart.
    """
    whole = F.when(numeric & ~c.rlike("^[1-9][0-9]*$"), integer_text(c))
    return F.coalesce(whole, c)
