"""Jobs that follow an account or an employee across exports.

All of them look at the clean lines of the raw roster table, ordered by recency: lines of
exports that are not listed come first, then export time, export id, line number and line id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE
from rostercraft.functions.rules import rules_pass
from rostercraft.functions.text import is_empty
from rostercraft.operators.records import typed_columns
from rostercraft.operators.validation import ERRORS
from rostercraft.plans.roster import roster_lines, validated_groups
from rostercraft.session import fresh_dir, read_table

TYPED = tuple(EMPLOYEE.names)
RECORD = TYPED[1:]

#: Lines of an export are compared in blocks of so many line numbers first.
BLOCK_LINES = 100_000


def ranked_lines(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Trimmed lines with ``clean`` (no rule fails) and ``recency``, by which they compare."""
    joined = lines.join(exports.select("export_id", "exported_at"), "export_id", "left")
    recency = F.struct(
        F.col("exported_at").isNotNull().alias("known"), "exported_at", "export_id", "line_no", "line_id"
    )
    clean = rules_pass({f: F.col(f) for f in EMPLOYEE.names})
    return joined.select("*", clean.alias("clean"), recency.alias("recency"))


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = roster_lines(read_table(spark, data_dir, "roster_rows"))
    return ranked_lines(lines, read_table(spark, data_dir, "roster_exports"))


# ------------------------------------------------------------------ ids of an account


def employee_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee id that an account's clean lines carry, with the one it has now.

    Joining older tables on ``employee_id`` through this one survives a change of id format.
    """
    lines = _ranked(spark, data_dir).where(~is_empty(F.col("user_id")))
    pairs = lines.groupBy("user_id", "employee_id").agg(
        F.count_if("clean").alias("lines"), F.max(F.when(F.col("clean"), F.col("recency"))).alias("recency")
    )
    pairs = pairs.where(F.col("lines") > 0)
    latest = pairs.groupBy("user_id").agg(F.max(F.struct("recency", "employee_id")).alias("latest"))
    current = latest.select("user_id", F.col("latest.employee_id").alias("current_employee_id"))
    return pairs.join(current, "user_id").select("user_id", "employee_id", "lines", "current_employee_id")


# ------------------------------------------------------------------ repair


def latest_by_account(ranked: DataFrame) -> DataFrame:
    """``user_id`` and ``donor``, the typed record of the account's latest clean line."""
    line = F.struct("recency", F.struct(*typed_columns()).alias("record"))
    owned = ranked.where(~is_empty(F.col("user_id")))
    best = owned.groupBy("user_id").agg(F.max(F.when(F.col("clean"), line)).alias("best"))
    return best.where(F.col("best").isNotNull()).select("user_id", F.col("best.record").alias("donor"))


def repaired_rows(matched: DataFrame) -> DataFrame:
    """Failing rows with their failing fields taken from ``donor``, and which these were."""
    own = {name: column for name, column in zip(TYPED, typed_columns(), strict=True)}

    def fails(field: str) -> Column:
        return F.exists(ERRORS, lambda message: message.startswith(f"'{field}' "))

    fields = [F.when(fails(f), F.col(f"donor.{f}")).otherwise(own[f]).alias(f) for f in TYPED]
    replaced = F.array_compact(F.array(*[F.when(fails(f), F.lit(f)) for f in TYPED]))
    return matched.select("first_line_id", "user_id", *fields, replaced.alias("repaired_fields"))


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined groups whose failing fields the same account's latest clean line supplies.

    Groups without such a line are written to a ``quarantine`` table of the run's folder, with
    their messages.
    """
    out = fresh_dir(spark, "repair")
    groups = validated_groups(read_table(spark, data_dir, "roster_rows")).where(F.size(ERRORS) > 0)
    owned = ~is_empty(F.col("user_id"))
    donors = latest_by_account(_ranked(spark, data_dir))
    # groups without an account stay out of the join, so they don't meet in one task
    unowned = groups.where(~owned).withColumn("donor", F.lit(None).cast(donors.schema["donor"].dataType))
    matched = groups.where(owned).join(donors, "user_id", "left").unionByName(unowned)
    matched.write.parquet(os.path.join(out, "matched"))
    written = spark.read.parquet(os.path.join(out, "matched"))
    written.where(F.col("donor").isNull()).drop("donor").write.parquet(os.path.join(out, "quarantine"))
    return repaired_rows(written.where(F.col("donor").isNotNull()))


# ------------------------------------------------------------------ history


def _starts(rows: DataFrame, window) -> DataFrame:
    """Rows whose record differs from the one before them in the window, or that are first."""
    before = rows.withColumn("previous", F.lag("record").over(window))
    return before.where(F.col("previous").isNull() | (F.col("previous") != F.col("record")))


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that clean lines gave an employee's record, in order of recency.

    Runs of equal records are first cut down to their first line within blocks of each
    export, so an id on very many lines brings only its changes to the step that puts the
    exports of an id in order.
    """
    fields = F.struct(*typed_columns()[1:])
    lines = _ranked(spark, data_dir).where("clean")
    rows = lines.select("employee_id", "recency", fields.alias("record"), F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    in_block = Window.partitionBy("employee_id", F.col("recency.export_id"), "block").orderBy("recency")
    in_order = Window.partitionBy("employee_id").orderBy("recency")
    versions = _starts(_starts(rows, in_block).drop("previous"), in_order)
    same = Window.partitionBy("employee_id", "record").orderBy("recency")
    changed = [F.when(~F.col(f"record.{f}").eqNullSafe(F.col(f"previous.{f}")), F.lit(f)) for f in RECORD]
    first = F.col("previous").isNull()
    return versions.select(
        "employee_id",
        F.row_number().over(in_order).cast("long").alias("version"),
        "record.*",
        "recency.export_id",
        "recency.exported_at",
        F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_fields"),
        (F.row_number().over(same) > 1).alias("returned"),
    )
