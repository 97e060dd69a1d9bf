"""Proposes what the columns of a file are from their values, whatever their names.

Most fields show in their values: addresses, dates, telephone numbers, ids and titles have shapes
of their own.  First and last names look alike, but people's email addresses are made of them, in
that order.  The proposals can be turned into aliases of a contract, so files with names that
nobody has listed can be ingested.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostercraft.contract import DATE_SHAPE, EMPLOYEE, Contract
from rostercraft.functions.text import normalize_name, ws_trim
from rostercraft.plans.landing import readable_files
from rostercraft.session import read_table
from rostercraft.sources.payloads import fitting_records, payload_table, scan

#: Shares of a column's values that must have a field's shape.
MOST, SOME = 0.5, 0.3


def shapes(value: Column, email: Column) -> dict[str, Column]:
    """Whether a trimmed value may be of each field, in a row with that ``email``; the surest come first."""
    beginning = F.lower(F.left(F.regexp_replace(value, r"[^\p{L}]", ""), F.lit(3)))
    person = F.lower(F.regexp_replace(F.substring_index(email, "@", 1), r"[^\p{L}.]", ""))
    word = value.rlike(r"^[\p{L}'’ -]+$")
    return {
        "email": value.contains("@"),
        "hire_date": value.rlike(DATE_SHAPE),
        "phone_number": F.length(F.regexp_replace(value, r"[^\p{Nd}]", "")).between(9, 16) & value.rlike(r"^[^\p{L}]+$"),
        "employee_id": value.rlike(r"^([+-]?[A-Z]?[0-9][0-9_.]*|[0-9a-f]{15})$"),
        "first_name": word & person.startswith(beginning),
        "last_name": word & F.substring_index(person, ".", -1).startswith(beginning) & person.contains("."),
        "job_title": value.rlike(r"^\p{L}+ \p{L}[\p{L} ,()]*$"),
        "name": word,
    }


def column_fields(records: DataFrame, key: str = "file_id") -> DataFrame:
    """The proposed field of each column that holds values: ``key``, ``position``, ``proposed``.

    ``records`` has the ``cells`` of each record.  Of several columns alike the leftmost gets the
    field.  Where no addresses tell names apart, the first name comes first.
    """
    email = F.get(F.filter("cells", lambda c: c.contains("@")), F.lit(0))
    cells = records.select(key, email.alias("email"), F.posexplode("cells").alias("position", "value"))
    values = cells.select(key, "position", "email", ws_trim(F.col("value")).alias("value")).where("value <> ''")
    kinds = shapes(F.col("value"), F.coalesce("email", F.lit("")))
    shares = values.groupBy(key, "position").agg(*[F.avg(F.coalesce(s, F.lit(False)).cast("int")).alias(k) for k, s in kinds.items()])
    kind = F.coalesce(*[F.when(F.col(k) >= (SOME if k.endswith("t_name") else MOST), k) for k in kinds])
    rank = F.row_number().over(Window.partitionBy(key, "kind").orderBy("position"))
    ranked = shares.select(key, "position", kind.alias("kind")).where("kind IS NOT NULL").withColumn("rank", rank)
    named = F.max(F.col("kind").isin("first_name", "last_name")).over(Window.partitionBy(key))
    by_order = F.when(~named & (F.col("rank") == 1), "first_name").when(~named & (F.col("rank") == 2), "last_name")
    field = F.when(F.col("kind") == "name", by_order).when(F.col("rank") == 1, F.col("kind"))
    return ranked.select(key, "position", field.alias("proposed")).where("proposed IS NOT NULL")


def recognized_columns(scanned: DataFrame) -> DataFrame:
    """Every column of each readable file: ``file_id``, ``position``, ``name``, ``proposed`` (or null)."""
    columns = readable_files(scanned).select("file_id", F.posexplode("header").alias("position", "name"))
    return columns.join(column_fields(fitting_records(scanned)), ["file_id", "position"], "left")


def with_proposed_aliases(recognized: DataFrame, contract: Contract = EMPLOYEE) -> Contract:
    """The contract with every unknown column name as an alias of the field proposed for it most often.

    There is one name for each kind of column, not for each file, so they are few.
    """
    known = [*contract.names, *contract.alias_map()]
    names = recognized.select(normalize_name("name").alias("name"), "proposed").where(~F.col("name").isin(known) & (F.col("name") != ""))
    counts = names.groupBy("name", "proposed").count()
    best = counts.groupBy("name").agg(F.max_by("proposed", F.struct("count", "proposed")).alias("field")).where("field IS NOT NULL")
    new = {r["name"]: r["field"] for r in best.orderBy("name").collect()}
    fields = [replace(f, aliases=(*f.aliases, *(n for n, field in new.items() if field == f.name))) for f in contract.fields]
    return replace(contract, fields=tuple(fields))


def recognize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proposed field of every column of the landed files, from its values alone."""
    found = recognized_columns(scan(payload_table(read_table(spark, data_dir, "landed_files"))))
    return found.select("file_id", F.col("position").cast("int").alias("position"), "proposed")
