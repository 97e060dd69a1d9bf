"""Sinks: CSV export of cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV part files, replacing earlier output.

    Every part file starts with the header line; fields holding a comma, quote or
    line break are double-quoted with quotes doubled; null is an empty field (and an
    empty string a quoted empty field, so the two stay apart on reading).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )


def read_csv_folder(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """Read a folder written by :func:`write_csv` back as all-text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(out_dir)
    )
