"""Columns recognized by their values, on made-up files whose headers say nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from rostercraft.operators.headers import map_names
from rostercraft.plans import landing, recognition
from rostercraft.sources.payloads import payload_table, scan

ROWS = [("Lee", "Ann", "ann.lee@b.co", "Sales Clerk", "2020-01-05", "+1 555 123 4567", "17", "Female"),
        ("Ray", "Bo", "bo.ray@b.co", "Data Analyst", "13/04/2020", "(555) 123-4568", "18", "Male")]
FIELDS = ["last_name", "first_name", "email", "job_title", "hire_date", "phone_number", "employee_id", None]


def test_names_say_nothing(spark):
    content = "\n".join(",".join(r) for r in [[f"col{n}" for n in range(8)], *ROWS]).encode()
    rows = [(1, "a.csv", content), (2, "b.csv", b"x,y\n"), (3, "c.csv", b"a,b\nAnn,Lee\nBo,Ray\n")]
    files = spark.createDataFrame(rows, "file_id long, file_name string, content binary").withColumn("landed_at", F.current_timestamp())
    found = recognition.recognized_columns(scan(payload_table(files))).cache()
    proposed = {(r["file_id"], r["position"]): r["proposed"] for r in found.collect()}
    assert [proposed[1, n] for n in range(8)] == FIELDS
    assert [proposed[k] for k in ((2, 0), (2, 1), (3, 0), (3, 1))] == [None, None, "first_name", "last_name"]
    contract = recognition.with_proposed_aliases(found.where("file_id = 1"))
    assert map_names([f"col{n}" for n in range(8)], contract) == [*FIELDS[:-1], "col7"]


def test_proposals_agree_with_the_names(spark, small_dir):
    fields = ["employee_id", *FIELDS[:-2]]
    named = landing.map_aliases(spark, small_dir).withColumn("field", F.when(F.col("mapped").isin(fields), F.col("mapped")))
    both = recognition.recognize_columns(spark, small_dir).join(named, ["file_id", "position"])
    assert both.select(F.avg(F.col("proposed").eqNullSafe(F.col("field")).cast("int"))).first()[0] >= 0.9
