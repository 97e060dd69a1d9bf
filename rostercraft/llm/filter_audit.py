"""What each filter of a chain adds to the others, for every order of the chain.

Which filter gets the credit for a removed document depends on the order of the chain.
The counts of documents by the filters that they fail hold all that is needed to tell every
order apart: with n filters they are a tensor with n axes of two (pass, fail) for each part of
the corpus.  A step of an order picks *pass* on the axes of the filters before it, *fail* on its
own and *all* on the rest, so one contraction gives the counts of every step of every order.
Spark reads each text once and counts; no order is ever run over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostercraft.session import read_table

SPACES = r"[\x20\x09-\x0D]+"

#: Parts contracted at once.
PARTS_AT_ONCE = 64

FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def contract(counts: np.ndarray, selections: Sequence[Sequence[tuple[int, int]]]) -> np.ndarray:
    """Counts that each selection picks: (parts, tallies, 2, ..., 2) -> (parts, tallies, selections).

    A selection has one of PASS, FAIL and ALL for each filter.
    """
    picks = np.array(selections, np.int64)
    axes = ascii_lowercase[: picks.shape[1]]
    terms = ",".join([f"YZ{axes}", *(f"X{a}" for a in axes)])
    return np.einsum(f"{terms}->YZX", counts, *(picks[:, i] for i in range(len(axes))), optimize=True)


def audit_steps(counts: np.ndarray, filters: Sequence[str]) -> tuple[list[str], list[int], np.ndarray]:
    """Order and number of every step, and its FIELDS in each part: (parts, steps, fields).

    ``counts`` has the tallies *all*, *good* and *toxic* of each part and combination of failures.
    """
    n = len(filters)
    orders = list(permutations(range(n)))
    steps = [(order, k) for order in orders for k in range(n)]

    def selection(order: tuple[int, ...], k: int, own: tuple[int, int]) -> list[tuple[int, int]]:
        before = set(order[:k])
        return [PASS if i in before else own if i == order[k] else ALL for i in range(n)]

    removed = contract(counts, [selection(o, k, FAIL) for o, k in steps])
    kept = contract(counts[:, :1], [selection(o, k, PASS) for o, k in steps])[:, 0]
    failing = contract(counts[:, :1], [[FAIL if i == f else ALL for i in range(n)] for f in range(n)])[:, 0]
    alone = contract(counts[:, :1], [[FAIL if i == f else PASS for i in range(n)] for f in range(n)])[:, 0]
    own = np.array([order[k] for order, k in steps])
    credit = np.stack([removed[:, 0, own == f].sum(axis=1) for f in range(n)], axis=1)
    fields = [kept, removed[:, 0], failing[:, own] - removed[:, 0], alone[:, own], removed[:, 1], removed[:, 2], credit[:, own]]
    names = ["".join(filters[i] for i in order) for order, _ in steps]
    return names, [k + 1 for _, k in steps], np.stack(fields, axis=2)


def audit_orders(failures: DataFrame, part: str, filters: Sequence[str]) -> DataFrame:
    """Every step of every order of the ``filters``, for each value of ``part``.

    ``failures`` has, beside ``part``, one boolean column for each filter (true: fails) and the
    numbers ``documents``, ``good`` and ``toxic`` of the documents that a row stands for; nulls
    count as passing and as none.  Columns of the result: ``part``, ``filter_order``, ``step`` and
    FIELDS.  At a step, *kept* is what is left after it, *removed* what it takes away and
    *redundant* what fails its filter but was taken away before; *unique_fails* fail no other
    filter, and *shapley* is what the filter removes, summed over all orders.  An empty table
    gives an empty result.
    """
    tallies = ("documents", "good", "toxic")
    code = sum((F.coalesce(F.col(f).cast("int"), F.lit(0)) * 2**i for i, f in enumerate(reversed(filters))), F.lit(0))
    counts = failures.groupBy(F.col(part).alias("part"), code.alias("code")).agg(
        *[F.coalesce(F.sum(t), F.lit(0)).cast("long").alias(t) for t in tallies]
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("code", *tallies)).alias("cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(start, PARTS_AT_ONCE)
                flat = np.zeros((some.num_rows, len(tallies), 2 ** len(filters)), np.int64)
                for i, cells in enumerate(some["cells"].to_pylist()):
                    for cell in cells:
                        flat[i, :, cell["code"]] = [cell[t] for t in tallies]
                shape = (*flat.shape[:2], *[2] * len(filters))
                orders, steps, values = audit_steps(flat.reshape(shape), filters)
                rows = np.repeat(np.arange(some.num_rows), len(orders))
                columns = [
                    some["part"].take(pa.array(rows)),
                    pa.array(orders * some.num_rows, pa.string()),
                    pa.array(steps * some.num_rows, pa.int32()),
                    *(pa.array(values[:, :, f].ravel(), pa.int64()) for f in range(len(FIELDS))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *FIELDS])

    kind = parts.schema["part"].dataType.simpleString()
    numbers = ", ".join(f"{f} long" for f in FIELDS)
    return parts.mapInArrow(run, f"part {kind}, filter_order string, step int, {numbers}")


def text_failures(text: Column) -> dict[str, Column]:
    """The failures that a text shows by itself; a null text is an empty one.

    A: under 200 words; B: fewer than half of the words are distinct; C: more than 2 % of the
    characters are capitals from A to Z; D: holds one of ``#$%&*|``.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.length(whole).cast("long"),
        "D": whole.rlike(r"[#$%&*|]"),
    }


def corpus_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and failed filters, with E: a smaller id has the same text.

    ``documents`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; other columns don't matter.  A null source is the empty one.  A document is good or
    toxic if any row of ``labels`` with its id says so.  Documents without an id never fail E.
    Equal texts are told by their SHA-256 digest, and are counted per source before they meet.
    """
    marked = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    seen = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        *[failure.alias(name) for name, failure in text_failures(F.col("text")).items()],
    )
    key = ["source", "digest", "A", "B", "C", "D", "good", "toxic"]
    rows = seen.join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    copies = rows.groupBy("doc_id", *key).agg(F.count("*").alias("n"))
    named = F.col("doc_id").isNotNull()
    groups = copies.groupBy(*key, named.alias("named")).agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")
    )
    # Rows of one digest here: at most one for each source and kind of label.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    groups = groups.withColumn("smallest", smallest)
    passing = F.when(~F.col("named"), F.col("n")).when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.lit(False).alias("E"), passing.alias("documents")),
        F.struct(F.lit(True).alias("E"), (F.col("n") - passing).alias("documents")),
    )
    return groups.select("source", "A", "B", "C", "D", "good", "toxic", F.inline(split)).select(
        "source",
        *"ABCDE",
        "documents",
        F.when(F.col("good"), F.col("documents")).otherwise(0).alias("good"),
        F.when(F.col("toxic"), F.col("documents")).otherwise(0).alias("toxic"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all orders of the filters A to E, for each source of ``documents``."""
    failures = corpus_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_orders(failures, "source", "ABCDE")
