"""Column functions for text cells: trimming, missing values, canonical text, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostercraft.contract import NULL_TOKENS, WHITESPACE, WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c: Column | str) -> Column:
    """Strip leading and trailing white space (the 29-code-point set).

    Null stays null; text of only white space becomes the empty string.  ``F.trim``
    alone would strip only U+0020.  Most cells need no trimming, so the set-based
    ``btrim`` runs only when the first or last character is white space.
    """
    col = _col(c)
    ws = list(WHITESPACE)
    edge = F.substring(col, 1, 1).isin(*ws) | F.substring(col, -1, 1).isin(*ws)
    return F.when(edge, F.btrim(col, F.lit(WHITESPACE))).otherwise(col)


def is_blank(c: Column | str) -> Column:
    """True when the value is present but empty after trimming."""
    return _col(c).isNotNull() & (ws_trim(c) == F.lit(""))


def is_missing(c: Column | str) -> Column:
    """True when the value is null, NaN (floating columns) or blank after trimming.

    Text such as ``NA`` or ``None`` is not missing here: token handling belongs to
    the file readers.
    """
    col = _col(c)
    text = col.cast("string")
    not_a_number = F.typeof(col).isin("float", "double") & (text == "NaN")
    return F.coalesce(col.isNull() | not_a_number | (ws_trim(text) == F.lit("")), F.lit(True))


def is_empty(c: Column | str) -> Column:
    """Missing test for text that is already trimmed: null or empty."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def canonical_text(c: Column | str) -> Column:
    """Trimmed text, or null when the value is null or blank."""
    return F.nullif(ws_trim(_col(c).cast("string")), F.lit(""))


def canonical_cell(c: Column | str, dtype: str) -> Column:
    """Canonical text of a typed cell: a whole float loses ``.0``, others stringify.

    ``dtype`` is the Spark simple type name of the column (``df.schema``), so the
    dispatch happens once per column on the driver instead of once per cell.
    """
    col = _col(c)
    if dtype in ("double", "float"):
        whole = col.isNotNull() & ~F.isnan(col) & (col == F.floor(col))
        plain = F.when(whole, col.try_cast("decimal(38,0)").cast("string"))
        as_text = F.coalesce(plain, col.cast("string"))
        return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string")).otherwise(
            canonical_text(as_text)
        )
    return canonical_text(col.cast("string"))


def null_token_to_null(c: Column | str) -> Column:
    """File-reader rule: a cell exactly equal to a null token (or empty) is missing."""
    col = _col(c)
    return F.when(~col.isin(*NULL_TOKENS), col)


def normalize_name(c: Column | str) -> Column:
    """Normalize a column name: trim, lower-case, white space / ``-`` / ``.`` to ``_``,
    collapse ``_`` runs and strip outer ``_``.  Other punctuation stays."""
    t = F.lower(ws_trim(_col(c)))
    t = F.regexp_replace(t, "[" + WHITESPACE_CLASS + r"\-\.]", "_")
    t = F.regexp_replace(t, "_+", "_")
    return F.regexp_replace(t, "^_+|_+$", "")


def normalize_name_py(name: object) -> str:
    """Driver-side twin of :func:`normalize_name` for a schema's column names."""
    text = str(name).strip(WHITESPACE).lower()
    out = []
    for ch in text:
        out.append("_" if (ch in WHITESPACE or ch in "-.") else ch)
    text = "".join(out)
    while "__" in text:
        text = text.replace("__", "_")
    return text.strip("_")
