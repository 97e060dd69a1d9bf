"""The master roster: latest clean record per employee, merge (upsert), audit.

The master is a folder of numbered Parquet versions.  A merge writes a complete new version
beside the old ones, which counts from the moment Spark marks it as complete, so readers see
either the old or the new table, never a half-written one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE
from rostercraft.functions.rules import error_messages, rules_pass
from rostercraft.functions.text import ws_trim
from rostercraft.operators.records import typed_columns
from rostercraft.plans.roster import roster_lines
from rostercraft.session import fresh_dir, read_table

TYPED = ("employee_id", "first_name", "last_name", "email", "job_title", "phone_number", "hire_date")
COMPARED = TYPED[1:]
MASTER_COLUMNS = (*TYPED, "updated_at", "export_id")


def latest_records(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Per employee id, the typed record of its latest clean line.

    Latest means greatest export time, then export id, line number and line id; lines of
    unknown exports rank below all known ones.  The pick is one aggregation of a
    max over a struct led by the line's validity, so an id with very many lines is
    combined map-side, and an id is kept only when its best line is clean.  The
    verdict is a projected boolean rather than a filter, so the trimmed values are
    computed once per line instead of being inlined into a pushed-down condition.
    """
    exp = exports.select("export_id", "exported_at")
    joined = lines.join(exp, "export_id", "left")
    rank = [
        rules_pass({f: F.col(f) for f in EMPLOYEE.names}).alias("ok"),
        F.col("exported_at").isNotNull().alias("known"),
        F.col("exported_at").alias("at"),
        F.col("export_id").alias("eid"),
        F.col("line_no").alias("ln"),
        F.col("line_id").alias("lid"),
    ]
    typed = typed_columns()
    packed = F.struct(*rank, *[c for c in typed[1:]], F.col("export_id"), F.col("exported_at"))
    best = joined.select(F.col("employee_id"), packed.alias("r"))
    return (
        best.groupBy("employee_id")
        .agg(F.max("r").alias("r"))
        .where(F.col("r.ok"))
        .select(
            "employee_id",
            *[F.col(f"r.{c}").alias(c) for c in COMPARED],
            F.col("r.export_id").alias("export_id"),
            F.col("r.exported_at").alias("exported_at"),
        )
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def merge_plan(master: DataFrame, latest: DataFrame) -> DataFrame:
    """Full outer join of master and latest records with the merge decision.

    ``change`` is ``insert``, ``update`` or null (kept), ``changed_fields`` the
    differing fields of an update.
    """
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in MASTER_COLUMNS])
    n = latest.select(*[F.col(c).alias(f"n_{c}") for c in (*TYPED, "export_id", "exported_at")])
    j = m.join(n, m["m_employee_id"] == n["n_employee_id"], "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(_differs(F.col(f"m_{c}"), F.col(f"n_{c}")), F.lit(c)) for c in COMPARED])
    )
    is_insert = F.col("m_employee_id").isNull()
    is_update = (
        F.col("m_employee_id").isNotNull()
        & F.col("n_employee_id").isNotNull()
        & F.col("n_exported_at").isNotNull()
        & (F.col("n_exported_at") > F.col("m_updated_at"))
        & (F.size(changed) > 0)
    )
    change = F.when(is_insert, F.lit("insert")).when(is_update, F.lit("update"))
    return j.select(
        "*",
        change.alias("change"),
        F.when(is_insert, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"),
    )


def merged_master(plan: DataFrame) -> DataFrame:
    """The master after the merge: one row per employee id, nothing deleted."""
    take_new = F.col("change").isNotNull()
    cols = []
    for c in TYPED:
        cols.append(F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"m_{c}")).alias(c))
    cols.append(F.when(take_new, F.col("n_exported_at")).otherwise(F.col("m_updated_at")).alias("updated_at"))
    cols.append(F.when(take_new, F.col("n_export_id")).otherwise(F.col("m_export_id")).alias("export_id"))
    return plan.select(*cols)


def master_changes_of(plan: DataFrame) -> DataFrame:
    return plan.where(F.col("change").isNotNull()).select(
        F.coalesce("m_employee_id", "n_employee_id").alias("employee_id"), "change", "changed_fields"
    )


def master_version(spark: SparkSession, table_dir: str) -> int:
    """The number of the newest complete version under ``table_dir``; 0 if there is none.

    Spark writes the ``_SUCCESS`` file of a version last, on any file system.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "version-*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName().split("-")[1]) for f in found or []), default=0)


def _version_dir(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, f"version-{version}")


def commit_master(merged: DataFrame, table_dir: str) -> None:
    """Write ``merged`` as the next version of the master under ``table_dir``.

    A failed write leaves the previous version current, and its remains are replaced by the
    next commit.  One merge may run at a time.
    """
    version = master_version(merged.sparkSession, table_dir) + 1
    merged.write.mode("overwrite").parquet(_version_dir(table_dir, version))


def read_master(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of the master under ``table_dir``."""
    return spark.read.parquet(_version_dir(table_dir, master_version(spark, table_dir)))


def upsert(table_dir: str, latest: DataFrame, changes_dir: str) -> DataFrame:
    """Merge ``latest`` into the master under ``table_dir`` and return the new version.

    The merge decision is computed once and written to ``changes_dir`` with the list of
    changed ids; the new version reads it there, so a lost executor costs no second merge.
    """
    spark = latest.sparkSession
    plan_dir = os.path.join(changes_dir, "merge_plan")
    merge_plan(read_master(spark, table_dir), latest).write.parquet(plan_dir)
    plan = spark.read.parquet(plan_dir)
    master_changes_of(plan).write.parquet(os.path.join(changes_dir, "changes"))
    commit_master(merged_master(plan), table_dir)
    return read_master(spark, table_dir)


# ------------------------------------------------------------------ jobs


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = roster_lines(read_table(spark, data_dir, "roster_rows"))
    return latest_records(lines, read_table(spark, data_dir, "roster_exports"))


def latest_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    master = read_table(spark, data_dir, "roster_master")
    return merge_plan(master, _latest(spark, data_dir))


def upsert_roster_master(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the latest clean records into the master under ``table_dir`` and return it.

    A master without a version starts as a copy of the ``roster_master`` table.  By default
    the master is in a fresh folder of the shared work area.
    """
    out = fresh_dir(spark, "master")
    table_dir = table_dir or os.path.join(out, "roster_master")
    if master_version(spark, table_dir) == 0:
        commit_master(read_table(spark, data_dir, "roster_master").select(*MASTER_COLUMNS), table_dir)
    return upsert(table_dir, _latest(spark, data_dir), out)


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_changes_of(_plan(spark, data_dir))


def master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared field: master rows that have a latest clean record, and how many
    of them hold a different value (null-safe), whether or not a merge would take it.

    One inner join on the employee id, then a single global aggregation whose
    partial counts are combined map-side.
    """
    master = read_table(spark, data_dir, "roster_master")
    m = master.select("employee_id", *[F.col(c).alias(f"m_{c}") for c in COMPARED])
    n = _latest(spark, data_dir).select("employee_id", *[F.col(c).alias(f"n_{c}") for c in COMPARED])
    j = m.join(n, "employee_id")
    counts = j.agg(
        F.count(F.lit(1)).cast("long").alias("compared"),
        *[F.count_if(_differs(F.col(f"m_{c}"), F.col(f"n_{c}"))).cast("long").alias(c) for c in COMPARED],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("differing")) for c in COMPARED])
    return counts.select("compared", F.explode(rows).alias("r")).select("r.field", "compared", "r.differing")


def validate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows that no longer pass the roster rules, with their messages."""
    master = read_table(spark, data_dir, "roster_master")
    values = {f: ws_trim(F.col(f)) for f in EMPLOYEE.names if f != "hire_date"}
    values["hire_date"] = F.date_format("hire_date", "yyyy-MM-dd")
    errs = error_messages(values, dates={"hire_date": F.col("hire_date")})
    return master.select("employee_id", errs.alias("errors")).where(F.size("errors") > 0)
