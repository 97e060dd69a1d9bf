"""Identify languages by fusing the evidence of text, markup, address and host.

Bayes' rule adds up four kinds of evidence: how likely the text is in each language
(character trigrams), how often pages of each language declare what this page declares,
how often they have its address suffix, and how the host's other pages are distributed.
The last three are grouped counts over the whole table.  A host with few pages leans on
its domain, and a domain with few pages on the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.session import fresh_dir, read_table

#: Character trigrams are counted in so many hash buckets.
BUCKETS = 1 << 16

#: A group of pages counts as much as so many pages of the wider group around it.
PRIOR_PAGES = 20.0

#: Trigrams of one text are not independent, so their evidence counts at this share.
TEXT_WEIGHT = 0.3

#: A language is modelled if the texts that declare it have so many trigrams, about 300 words.
MIN_TRIGRAMS = 2_000

#: Trigrams of so many languages are counted at once; this bounds the memory of a task.
COUNTED_AT_ONCE = 64

#: A row whose best language is less probable than this is rejected.
MIN_PROBABILITY = 0.5

DECLARED = r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)"

#: Elements without visible text, and what ends them.
HIDDEN = re.compile(r"(?i)<(script|style)\b")
HIDDEN_ENDS = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style")}


def letters(text: str) -> np.ndarray:
    """The text's UTF-8 bytes in lower case, with every run of other ASCII signs as one space."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    plain = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint8)
    return plain[np.append(True, (plain[1:] != 32) | (plain[:-1] != 32))]


def trigram_buckets(text: str) -> np.ndarray:
    """The hash bucket of each trigram of a text; none for a text without letters."""
    data = letters(text).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64)


def trigram_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages with enough text, and the log probability of each trigram bucket (line) in each (column).

    Counted over all rows that declare a language.
    """

    def lines(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for declared, counts in totals.items():
            (bucket,) = counts.nonzero()
            yield pa.RecordBatch.from_arrays([pa.array([declared] * len(bucket), pa.string()), pa.array(bucket), pa.array(counts[bucket])], names=["declared", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"].to_pylist(), strict=True):
                if declared not in totals:
                    if len(totals) == COUNTED_AT_ONCE:
                        yield from lines(totals)
                        totals = {}
                    totals[declared] = np.zeros(BUCKETS, np.int64)
                totals[declared] += np.bincount(trigram_buckets(text.as_py()), minlength=BUCKETS)
        yield from lines(totals)

    spark = rows.sparkSession
    told = rows.filter("declared is not null and text is not null").select("text", "declared")
    folder = fresh_dir(spark, "language-trigrams")
    told.mapInArrow(count, "declared string, bucket long, n long").groupBy("declared", "bucket").agg(F.sum("n").alias("n")).write.parquet(folder)
    summed = spark.read.parquet(folder)
    languages = sorted(r["declared"] for r in summed.groupBy("declared").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_TRIGRAMS).collect())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    if languages:
        place = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("declared")) - 1
        frame = summed.select(place.alias("language"), "bucket", "n").filter("language >= 0").toPandas()  # at most BUCKETS lines a language
        counts[frame["bucket"], frame["language"]] += frame["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def text_evidence(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Rows with ``evidence``, the text's log likelihood in each language, in place of the text.

    Null where the text has no letters.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                buckets = trigram_buckets(text.as_py() or "")
                found.append((TEXT_WEIGHT * shared.value[buckets].sum(axis=0, dtype=np.float64)).tolist() if len(buckets) else None)
            kept = [batch[c] for c in names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.list_(pa.float64()))], names=names)

    names = ["id", "declared", "suffix", "domain", "host", "evidence"]
    return rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, declared string, suffix string, domain string, host string, evidence array<double>")


def probabilities(scores: Column) -> Column:
    """Log scores as probabilities that add up to one."""
    odds = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(odds, lambda o: o / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def sums(column: str, size: int) -> Column:
    """The element-wise sum of an array column over a group."""
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)])


def smoothed(counts: Column, wider: Column) -> Column:
    """Shares of a group that leans on those of the wider group around it."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, w: (n + PRIOR_PAGES * w) / (total + PRIOR_PAGES))


def fused(weighed: DataFrame, languages: list[str]) -> DataFrame:
    """``id``, ``language``, ``probability``, ``text_language`` and ``accepted`` of every row of evidence."""
    size = len(languages)
    even = F.array(*[F.lit(1.0 / size)] * size)
    # texts in a language without a model are none of the others, so they have no vote
    modelled = F.col("declared").isNull() | F.col("declared").isin(languages)
    seen = weighed.withColumn("p", F.when(F.col("evidence").isNotNull() & modelled, probabilities(F.col("evidence"))))
    known = seen.filter("p is not null")
    whole = known.agg(sums("p", size).alias("table_counts"))
    table = F.lit(whole.first()[0]) if known.limit(1).count() else even
    overall = smoothed(table, even)
    domains = known.groupBy("domain").agg(sums("p", size).alias("counts"))
    domains = domains.select("domain", smoothed(F.col("counts"), overall).alias("domain_prior"))
    hosts = known.groupBy("domain", "host").agg(sums("p", size).alias("host_counts"))

    def reliability(column: str) -> DataFrame:
        """Log of how often rows of each language have the value that a row has."""
        groups = known.filter(F.col(column).isNotNull()).groupBy(column).agg(sums("p", size).alias("n"))
        share = F.zip_with("n", table, lambda n, t: F.log((n + 0.5) / (t + 1.0)))
        return groups.select(column, share.alias(f"{column}_evidence"))

    rows = seen
    for facts, keys in (
        (reliability("declared"), ["declared"]),
        (reliability("suffix"), ["suffix"]),
        (domains, ["domain"]),
        (hosts, ["domain", "host"]),
    ):
        rows = rows.join(facts, keys, "left")
    # a row's own share is taken out of its host's counts, so that it does not vote twice
    others = F.zip_with("host_counts", F.coalesce("p", F.array(*[F.lit(0.0)] * size)), lambda n, own: F.greatest(n - own, F.lit(0.0)))
    wider = F.coalesce("domain_prior", overall)
    prior = F.coalesce(smoothed(others, wider), wider)
    nothing = F.array(*[F.lit(0.0)] * size)
    total = F.transform(prior, lambda p: F.log(p))
    for part in ("evidence", "declared_evidence", "suffix_evidence"):
        total = F.zip_with(total, F.coalesce(part, nothing), lambda a, b: a + b)
    names = F.array(*[F.lit(x) for x in languages])
    scored = rows.select("id", "p", F.when(~modelled, F.col("declared")).alias("own"), F.col("evidence").isNotNull().alias("has_letters"), probabilities(total).alias("q"))
    best = F.array_max("q")
    return scored.select(
        "id",
        F.coalesce("own", F.get(names, (F.array_position("q", best) - 1).cast("int"))).alias("language"),
        F.when(F.col("own").isNull(), best).alias("probability"),
        F.get(names, (F.array_position("p", F.array_max("p")) - 1).cast("int")).alias("text_language"),
        (F.col("has_letters") & (F.col("own").isNotNull() | (best >= MIN_PROBABILITY))).alias("accepted"),
    )


def identify_languages(rows: DataFrame) -> DataFrame:
    """The language of every row, judged from all of its evidence.

    ``rows`` has ``id``, ``text``, ``declared``, ``suffix``, ``domain`` and ``host``; any may
    be null, which counts as no evidence.  The languages are those that the table itself
    declares with enough text for a model.  Returns ``id``, ``language``, its ``probability``,
    ``text_language`` (by the text alone) and ``accepted``: false where the text has no
    letters or the best language is less probable than a half.  A row that declares a language
    without a model keeps it, with null for ``probability`` and ``text_language``.  Repeated
    rows are judged each.  Where no language has a model, rows that declare none get null and
    aren't accepted.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("declared", F.lower("declared"))
    languages, model = trigram_model(rows)
    if not languages:
        has_letters = F.coalesce(F.col("text").rlike(r"[a-zA-Z\x{80}-\x{10FFFF}]"), F.lit(False))
        accepted = F.col("declared").isNotNull() & has_letters
        return rows.select("id", F.col("declared").alias("language"), F.expr("double(null) probability"), F.expr("string(null) text_language"), accepted.alias("accepted"))
    folder = fresh_dir(spark, "language-evidence")
    text_evidence(rows, model).write.parquet(folder)
    return fused(spark.read.parquet(folder), languages)


def without_markup(page: str) -> str:
    """A page's text without tags, scripts, styles and comments.

    What is never closed counts as a tag, or as text if nothing ends that either.  Each end is
    searched for once at most where there is none, so the time is in proportion to the page.
    """
    kept, at, unclosed = [], 0, set()

    def end_of(kind: str, start: int) -> int:
        if kind in unclosed:
            return -1
        if kind in HIDDEN_ENDS:
            found = HIDDEN_ENDS[kind].search(page, start)
            end = found.end() if found else -1
        else:
            end = page.find(kind, start)
            end += len(kind) if end >= 0 else 0
        if end < 0:
            unclosed.add(kind)
        return end

    while (start := page.find("<", at)) >= 0:
        end = -1
        if page.startswith("<!--", start):
            end = end_of("-->", start + 4)
        elif hidden := HIDDEN.match(page, start):
            end = end_of(hidden[1].lower(), hidden.end())
        if end < 0:
            end = end_of(">", start + 1)
        if end < 0:
            break
        kept += [page[at:start], " "]
        at = end
    return "".join([*kept, page[at:]])


def visible_text(html: pd.Series) -> pd.Series:
    return html.map(lambda page: None if page is None else without_markup(page))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every row of ``pages``, from text, ``<html lang>``, address and host."""
    pages = read_table(spark, data_dir, "pages")
    host = F.nullif(F.lower(F.regexp_extract(F.col("url"), r"://([^/?#:]+)", 1)), F.lit(""))
    evidence = pages.select(
        F.col("page_id").alias("id"),
        F.pandas_udf(visible_text, "string")("html").alias("text"),
        F.nullif(F.regexp_extract("html", DECLARED, 1), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.substring_index(host, ".", -2).alias("domain"),
        host.alias("host"),
    )
    return identify_languages(evidence).withColumnRenamed("id", "page_id")


def document_languages(documents: DataFrame) -> DataFrame:
    """The language of every row of a documents table; its source stands for the host."""
    evidence = documents.select(
        F.col("doc_id").alias("id"),
        "text",
        F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"),
        F.col("source").alias("domain"),
        F.col("source").alias("host"),
    )
    return identify_languages(evidence).withColumnRenamed("id", "doc_id")
