"""Tells good documents from junk, learning from good examples and unlabelled text alone.

Trusted good documents are known, but junk comes in kinds that nobody has listed, so no
document is ever taken as an example of it.  The risk of a classifier over all text is written
with the good examples and unlabelled text instead: what the unlabelled text adds as junk,
less the share of good text in it.  That difference can't be negative; where it gets so by fitting
too closely, the step is taken back (non-negative risk).  The share of good text is estimated
first, from how much rarer than good text the unlabelled text is among what looks best.

A text is described by how it is written, not by its words: sizes, repeats, capitals and
signs.  The model is a sum of one step function for each of these, so a score costs a few
look-ups and Spark's own functions read the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.llm.toxicity import held_out
from rostercraft.session import read_table

SPACES = r"[\x20\x09-\x0D]+"

#: Documents that the model is fitted on: at most so many good ones, and as many unlabelled.
TRAINING_DOCUMENTS = 8_000

#: Where each feature's function may step: shares of the training documents below.  Junk is rare,
#: so the ends are finer.
QUANTILES = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995)

#: Share of the good examples that the estimate of the good share looks at, at least.
TOP_SHARE = 0.2


def features(text: Column) -> dict[str, Column]:
    """Numbers that tell how a text is written; all are 0 for a null or empty one."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    n, distinct, size = F.size(words), F.size(F.array_distinct(words)), F.length(whole)

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(whole, pattern, ""))

    letters, lines = left(r"[^\p{L}]+"), left(r"[^\n]+") + 1
    some, spelled = F.greatest(n, F.lit(1)), F.greatest(letters, F.lit(1))
    return {
        "words": F.log1p(n),
        "distinct": distinct / some,
        "variety": distinct / F.sqrt(some),
        "word_length": letters / some,
        "capitals": left(r"[^\p{Lu}]+") / spelled,
        "digits": left(r"[^\p{N}]+") / F.greatest(size, F.lit(1)),
        "signs": left(r"[\p{L}\p{N}\s.,]+") / some,
        "stops": left(r"[^.,]+") / some,
        "line_words": F.log1p(n / lines),
    }


@dataclass
class Model:
    """For each feature, where its function steps and what each step adds to the log-odds."""

    cuts: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def steps(self, values: np.ndarray) -> np.ndarray:
        """Index into ``weights`` for each document and feature."""
        found = [np.searchsorted(c, v, side="right") for c, v in zip(self.cuts, values.T, strict=True)]
        return np.stack(found, axis=1) + np.arange(len(self.cuts)) * (len(QUANTILES) + 1)

    def odds(self, values: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[self.steps(values)].sum(axis=1)


def fit_risk(good: np.ndarray, web: np.ndarray, prior: float, rounds: int = 1000) -> Model:
    """The model with the least non-negative risk, by gradient descent with momentum.

    ``good`` and ``web`` have the features of good and of unlabelled documents, ``prior`` is the
    share of good ones among the latter.
    """
    columns = np.concatenate([good, web]).T
    model = Model([np.unique(np.quantile(c, QUANTILES)) for c in columns], np.zeros(len(columns) * (len(QUANTILES) + 1)), 0.0)
    sets = model.steps(good), model.steps(web)

    def gradient(steps: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        own = np.bincount(steps.ravel(), np.repeat(slopes, steps.shape[1]), len(model.weights))
        return np.append(own, slopes.sum()) / len(steps)

    shrink = np.append(np.full(len(model.weights), 1e-4), 0.0)
    point, speed = np.zeros(len(shrink)), np.zeros(len(shrink))
    for _ in range(rounds):
        in_good, in_web = (np.clip(point[-1] + point[s].sum(axis=1), -30, 30) for s in sets)
        junk_risk = np.log1p(np.exp(in_web)).mean() - prior * np.log1p(np.exp(in_good)).mean()
        chance_good, chance_web = 1 / (1 + np.exp(-in_good)), 1 / (1 + np.exp(-in_web))
        slope = gradient(sets[1], chance_web) - prior * gradient(sets[0], chance_good)
        slope = slope + prior * gradient(sets[0], chance_good - 1) if junk_risk >= 0 else -slope
        speed = 0.9 * speed - 2.0 * (slope + shrink * point)
        point += speed
    return Model(model.cuts, point[:-1], float(point[-1]))


def good_share(good: np.ndarray, web: np.ndarray) -> float:
    """Estimated share of good documents among unlabelled ones.

    Among the documents that look best there is hardly any junk.  So the share of unlabelled
    documents found there, over that of good ones, is the share of good documents in all.  Half of
    the documents fit the order, the other half are counted; the place to count is where the
    ratio's upper bound is least.
    """
    ranking = fit_risk(good[::2], web[::2], 0.5)
    of_good, of_web = np.sort(ranking.odds(good[1::2])), np.sort(ranking.odds(web[1::2]))
    if not len(of_good) or not len(of_web):
        return 0.5
    cuts = np.unique(of_good)
    above_good, above_web = (1 - np.searchsorted(x, cuts) / len(x) for x in (of_good, of_web))
    enough = above_good >= TOP_SHARE
    above_good, above_web = above_good[enough], above_web[enough]
    slack = np.sqrt(np.log(40) / 2 / len(of_web)) + np.sqrt(np.log(40) / 2 / len(of_good))
    best = np.argmin((above_web + slack) / above_good)
    return float(np.clip(above_web[best] / above_good[best], 0.01, 0.99))


def sample(rows: DataFrame) -> DataFrame:
    """At most TRAINING_DOCUMENTS ids, picked by their hash."""
    return rows.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)


def fit(documents: DataFrame, good: DataFrame) -> Model:
    """The model learned from the ids of trusted ``good`` documents and from all ``documents``."""
    described = [f.alias(name) for name, f in features(F.col("text")).items()]

    def values(ids: DataFrame) -> np.ndarray:
        rows = documents.select("doc_id", "text").join(F.broadcast(sample(ids)), "doc_id", "left_semi")
        return rows.select(*described).toPandas().to_numpy(np.float64)

    known, web = values(good), values(documents)
    if not len(known) or not len(web):
        return Model([np.empty(0)] * len(described), np.zeros(len(described) * (len(QUANTILES) + 1)), 0.0)
    return fit_risk(known, web, good_share(known, web))


def quality_scores(documents: DataFrame, good: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its whole text.

    ``good`` has the ``doc_id`` of documents trusted to be good; of these and of all documents, at
    most TRAINING_DOCUMENTS each are learned from.  Without any, every score is 0.5.  Null and
    empty texts are scored alike.  Rows are scored each, so repeated rows repeat; other columns
    don't matter; an empty table gives an empty result.
    """
    model = fit(documents, good)
    described = [f.cast("double").alias(name) for name, f in features(F.col("text")).items()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)
            chances = 1 / (1 + np.exp(-np.clip(model.odds(values), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chances, pa.float64())], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", *described).mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every row of ``documents``; a fifth of the labels is held out."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").where(~held_out())
    scores = quality_scores(read_table(spark, data_dir, "documents"), good)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
