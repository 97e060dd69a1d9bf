"""Integer texts, missing values, CSV round trips and profiles of empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from rostercraft.functions.numbers import integer_text
from rostercraft.functions.text import is_missing
from rostercraft.plans import roster
from rostercraft.sources.sinks import read_csv_folder, write_csv


def test_integer_text(spark):
    long_id = "9" * 5000
    expected = {
        "007": "7", "+7": "7", "-7.0": "-7", "1001.0": "1001", "1e3": "1000", "1.25e2": "125", "1200e-2": "12",
        "0.000": "0", "-0": "0", "0e99999999999": "0", ".5e1": "5", " 12 ": "12", "1.5": None, "15e-1": None, "1e-99999999999": None,
        "1_5": None, "E1": None, "": None, "1e4001": "1" + "0" * 4001, long_id: long_id,
    }
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", integer_text(F.col("t")).alias("i"))
    assert {r["t"]: r["i"] for r in rows.collect()} == expected


def test_not_a_number_is_missing_in_numbers_only(spark):
    rows = spark.createDataFrame([(float("nan"), "NaN"), (1.0, " "), (None, None)], "d double, t string")
    assert [tuple(r) for r in rows.select(is_missing("d"), is_missing("t")).collect()] == [(True, False), (False, True), (True, True)]


def test_csv_keeps_every_character(spark, tmp_path):
    rows = [("\x01x\x02", " a "), ('say "hi", you', "back\\slash\\"), ("two\nlines", "\ttab"), ("é", "1")]
    write_csv(spark.createDataFrame([("old", "old")], "a string, b string"), str(tmp_path / "out"))
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv_folder(spark, str(tmp_path / "out"), ["a", "b"]).collect())) == sorted(rows)


def test_profiles_of_an_empty_table(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/roster_rows.parquet").limit(0).write.parquet(str(tmp_path / "roster_rows.parquet"))
    profile = roster.column_profile(spark, str(tmp_path)).collect()
    assert len(profile) == 9 and all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in profile)
    assert [r["distinct_estimate"] for r in roster.approx_distinct_values(spark, str(tmp_path)).collect()] == [0.0] * 9
