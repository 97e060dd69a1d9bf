"""Turns a table of raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and decides on whole texts:
toxic documents and those without an identifiable language go, one document of each group
of near copies stays, passages that an earlier document has are cut out, and what is left
is packed into sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.llm.language import document_languages
from rostercraft.llm.near_duplicates import near_duplicate_groups
from rostercraft.llm.packing import packed_pieces
from rostercraft.llm.passages import deduplicated_passages
from rostercraft.llm.toxicity import learnable_labels, toxicity_scores
from rostercraft.session import fresh_dir, read_table

#: The columns that stages hand on.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; empty ones are clean."""
    scored = toxicity_scores(docs, learnable_labels(spark, sf_dir), COLUMNS)
    return scored.filter("score < 0.5").select(*COLUMNS)


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified, with that language in ``lang``.

    Texts without letters have no language and go.
    """
    found = document_languages(docs).filter("accepted").dropDuplicates(["doc_id"]).select("doc_id", "language")
    return docs.join(found, "doc_id").withColumn("lang", F.col("language")).select(*COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_duplicate_groups(docs, "doc_id", "text")
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    cut = deduplicated_passages(docs, "doc_id", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of fixed length, with their token ids."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near copies", without_near_copies),
    ("shared passages", without_shared_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
