"""File format detection from a payload's bytes and name hint, as a Spark expression.

The first test that holds wins:

1. empty content -> error
2. ZIP signature ``50 4B 03 04`` -> ``xlsx``
3. OLE2 signature ``D0 CF 11 E0 A1 B1 1A E1`` -> ``xls``
4. lower-cased name hint ends in ``.xlsx``, ``.xls`` or ``.csv`` -> that format
5. a zero byte anywhere -> error
6. the whole content is valid UTF-8 -> ``csv``
7. otherwise -> error
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_SIGNATURE = bytes.fromhex("504B0304")
OLE2_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

EMPTY_CONTENT = "Empty file content received."
NULL_BYTES = "Unsupported binary format detected (null bytes present)."
UNDETECTED = "Unsupported file type: format could not be detected."


def detect(content: Column, name: Column) -> Column:
    """``struct<format string, error string>``; exactly one of the two is null."""
    lname = F.lower(name)

    def fmt(v: str) -> Column:
        return F.struct(F.lit(v).alias("format"), F.lit(None).cast("string").alias("error"))

    def err(v: str) -> Column:
        return F.struct(F.lit(None).cast("string").alias("format"), F.lit(v).alias("error"))

    def has_suffix(s: str) -> Column:
        return F.coalesce(lname.endswith(s), F.lit(False))

    return (
        F.when(F.length(content) == 0, err(EMPTY_CONTENT))
        .when(content.startswith(F.lit(bytearray(ZIP_SIGNATURE))), fmt("xlsx"))
        .when(content.startswith(F.lit(bytearray(OLE2_SIGNATURE))), fmt("xls"))
        .when(has_suffix(".xlsx"), fmt("xlsx"))
        .when(has_suffix(".xls"), fmt("xls"))
        .when(has_suffix(".csv"), fmt("csv"))
        .when(content.contains(F.lit(bytearray(b"\x00"))), err(NULL_BYTES))
        .when(F.is_valid_utf8(content.cast("string")), fmt("csv"))
        .otherwise(err(UNDETECTED))
    )
