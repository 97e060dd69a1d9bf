"""Settles dates whose day and month could be swapped, by the other dates of the same account."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.functions.dates import date_attempts
from rostercraft.functions.text import is_empty
from rostercraft.operators.records import typed_columns
from rostercraft.operators.validation import ERRORS
from rostercraft.plans.roster import validated_groups
from rostercraft.session import fresh_dir, read_table


def other_reading(text: Column) -> Column:
    """The date that trimmed text gives with day and month swapped, or null if there is no other."""
    read = dict(date_attempts(text, trimmed=True))
    swapped = F.when(read[2].isNotNull(), read[3]).when(read[5].isNotNull(), read[6])
    return F.when(swapped != F.coalesce(read[2], read[5]), swapped)


def settled_dates(groups: DataFrame) -> DataFrame:
    """Clean groups with ``parsed``, ``alternative``, ``date_status`` and the settled ``hire_date``.

    ``groups`` has the canonical fields as text and ``user_id``, and should be a written table, since
    it is read twice.  A date with one reading is *sure*.  Of the others, one is *confirmed* or
    *corrected* if among the account's sure dates only that reading is found, else it is *open*.
    """
    read = groups.withColumn("text", F.col("hire_date")).select(
        "first_line_id", "user_id", "text", *typed_columns(), other_reading(F.col("hire_date")).alias("alternative")
    )
    read = read.withColumnRenamed("hire_date", "parsed")
    owned = ~is_empty(F.col("user_id"))
    sure = read.where(F.col("alternative").isNull() & owned).select("user_id", F.col("parsed").alias("date")).distinct()
    doubtful = read.where(F.col("alternative").isNotNull() & owned)
    for reading in ("parsed", "alternative"):
        found = sure.select("user_id", F.col("date").alias(reading), F.lit(True).alias(f"{reading}_found"))
        doubtful = doubtful.join(found, ["user_id", reading], "left")
    unfound = [F.lit(None).cast("boolean").alias(f"{r}_found") for r in ("parsed", "alternative")]
    rest = read.where(F.col("alternative").isNull() | ~owned).select("*", *unfound)
    rows = rest.unionByName(doubtful)
    as_read, swapped = (F.coalesce(f"{r}_found", F.lit(False)) for r in ("parsed", "alternative"))
    status = (
        F.when(F.col("alternative").isNull(), "sure")
        .when(as_read & ~swapped, "confirmed")
        .when(swapped & ~as_read, "corrected")
        .otherwise("open")
    )
    rows = rows.withColumn("date_status", status)
    return rows.withColumn("hire_date", F.when(F.col("date_status") == "corrected", F.col("alternative")).otherwise(F.col("parsed")))


def settle_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed records of clean roster lines with settled dates.

    Corrected ones are listed with their text and both readings in a ``corrected`` table of the
    run's folder.
    """
    out = fresh_dir(spark, "dates")
    groups = validated_groups(read_table(spark, data_dir, "roster_rows")).where(F.size(ERRORS) == 0)
    groups.drop(ERRORS).write.parquet(os.path.join(out, "groups"))
    settled_dates(spark.read.parquet(os.path.join(out, "groups"))).write.parquet(os.path.join(out, "settled"))
    settled = spark.read.parquet(os.path.join(out, "settled"))
    audit = settled.where("date_status = 'corrected'").select("first_line_id", "user_id", "text", "parsed", "alternative")
    audit.write.parquet(os.path.join(out, "corrected"))
    fields = [c for c in settled.select("first_line_id", *typed_columns(F.col("hire_date"))).columns]
    return settled.select(*fields, "date_status")
