"""Groups rows that are linked by a chain of shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostercraft.session import fresh_dir


def shared_key_links(keyed: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the ``id`` of rows with the same ``key``: each to the smallest one.

    That keeps everyone with a key together without pairing them all.
    """
    firsts = keyed.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(firsts, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``first``, the smallest id that it is linked to, for every linked id.

    In each pass every id hands the smallest of its neighbours to all others, until each one
    has a single link, to the smallest id of its group.  A pass is written before the next.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, "links")
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(folder)
        return spark.read.parquet(folder)

    edges = stored(links)
    while True:
        both = edges.union(edges.select("b", "a")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("low"))
        handed = both.join(lowest, "id").select("low", "other").union(lowest.select("low", "id"))
        after = stored(handed.toDF("a", "b"))
        settled = after.groupBy("b").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
        if settled and after.join(after.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return after.select(F.col("b").alias("id"), F.col("a").alias("first"))
        edges = after
