"""One record for each person of the master roster, whatever number of employee ids they have."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.functions.text import canonical_text
from rostercraft.operators.links import linked_groups, shared_key_links
from rostercraft.plans.master import MASTER_COLUMNS, commit_master, upsert_roster_master
from rostercraft.session import fresh_dir


def person_keys() -> Column:
    """Keys that two rows share exactly if they agree in three of email, full name, phone and hire date."""
    email = F.translate(canonical_text("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    first, last = canonical_text("first_name"), canonical_text("last_name")
    signs = {
        "email": email,
        "name": F.when(first.isNotNull() & last.isNotNull(), F.to_json(F.array(first, last))),
        "phone": canonical_text("phone_number"),
        "date": F.col("hire_date").cast("string"),
    }
    keys = []
    for left_out in signs:
        three = [s for name, s in signs.items() if name != left_out]
        present = three[0].isNotNull() & three[1].isNotNull() & three[2].isNotNull()
        keys.append(F.when(present, F.to_json(F.array(F.lit(left_out), *three))))
    return F.array_compact(F.array(*keys))


def one_row_per_person(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest row of every person with all their ``employee_ids``, and the rows absorbed by it.

    Rows that agree in three of email (whatever its case), full name, phone and hire date are one
    person's, and so are those linked by a chain of such rows; missing values agree with nothing.
    Rows whose ``updated_at`` is equal go by the smaller id.  Absorbed rows have ``merged_into``.
    """
    keyed = master.select(F.col("employee_id").alias("id"), F.explode(person_keys()).alias("key"))
    groups = linked_groups(shared_key_links(keyed)).withColumnRenamed("id", "employee_id")
    rows = master.join(groups, "employee_id", "left").withColumn("person", F.coalesce("first", "employee_id"))
    age = F.coalesce(-F.unix_micros(F.col("updated_at").cast("timestamp")), F.lit(2**63 - 1))
    others = [c for c in MASTER_COLUMNS if c != "employee_id"]
    persons = rows.groupBy("person").agg(
        F.min(F.struct(age.alias("age"), "employee_id", *others)).alias("latest"),
        F.sort_array(F.collect_list("employee_id")).alias("employee_ids"),
    )
    merged = persons.select(*[f"latest.{c}" for c in MASTER_COLUMNS], "employee_ids")
    into = persons.where(F.size("employee_ids") > 1).select("person", F.col("latest.employee_id").alias("merged_into"))
    absorbed = rows.join(into, "person").where("employee_id <> merged_into").select(*MASTER_COLUMNS, "merged_into")
    return merged, absorbed


def merge_people(master: DataFrame, table_dir: str, run_dir: str) -> DataFrame:
    """Write the merged master as the next version of the one under ``table_dir`` and return it with
    ``employee_ids``; the absorbed rows go to ``run_dir``."""
    spark = master.sparkSession
    merged, absorbed = one_row_per_person(master)
    merged.write.parquet(os.path.join(run_dir, "people"))
    absorbed.write.parquet(os.path.join(run_dir, "absorbed"))
    people = spark.read.parquet(os.path.join(run_dir, "people"))
    commit_master(people.select(*MASTER_COLUMNS), table_dir)
    return people


def merge_duplicate_people(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the master up to date from the roster, then merge the rows of each person."""
    run_dir = fresh_dir(spark, "people")
    table_dir = table_dir or os.path.join(run_dir, "roster_master")
    return merge_people(upsert_roster_master(spark, data_dir, table_dir), table_dir, run_dir)
