"""Toxicity of texts, also where words are disguised by digits, spaces or repeats.

A disguised word is read as a noisy channel: every character may stand for several
letters or for nothing.  Viterbi search picks the reading that a character model of the
whole corpus finds likeliest.  The restored text is then scored by a logistic regression
over its words and word beginnings, fitted on labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.session import fresh_dir, read_table

#: At most so many labelled documents are used to fit the classifier.
TRAINING_DOCUMENTS = 8_000

#: Words and word beginnings with a weight of their own.
FEATURES = 2_048

#: A feature must occur in so many training documents.
MIN_DOCUMENTS = 3

PREFIXES = range(3, 9)

#: Letters that digits and signs stand for in disguised words.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}

#: Costs of the channel, in nats.
READ_AS_LETTER, DROP_LETTER_SIGN, DROP_SIGN = 0.5, 12.0, 1.0
DROP_REPEAT, DROP_GAP, KEEP_GAP = 0.1, 0.1, 2.0

#: Dropping one of just two equal letters costs more, since many words are written with two.
DROP_DOUBLE = 3.0

LETTER = r"[^\W\d_]"

#: Letters one by one, with any blanks and signs between them.
SPACED = re.compile(rf"(?<!\w){LETTER}(?:[\s.*_-]+(?:{LETTER}|[0-9@$!|]))*[\s.*_-]+{LETTER}(?!\w)")
MASKED_BETWEEN = re.compile(r"(?<=\s)\*(?=\s)")

#: A word may be disguised if it has a letter twice in a row, or letters and a digit or sign.
DOUBLED = re.compile(rf"({LETTER})\1", re.I)
SIGN = re.compile(r"[0-9@$!|+(€£*_.-]")
WORD = re.compile(rf"{LETTER}+")

#: Marks around a word that are no part of it.
EDGES = ".,;:?\"'“”‘’«»)[]{}<>…"

#: Symbols of the character model: 0 for a gap, 1 to 26 for a to z (accents dropped), 27
#: for any other letter.
SYMBOLS = 28
REMEMBERED = 300_000

#: While words with ``*`` are read, the ways back are kept for so many characters at a time.
MASKED_PIECE = 1_000

#: Stands for a ``*`` that takes the place of a letter for certain.
MASKED_LETTER = "\N{REPLACEMENT CHARACTER}"


def symbol_table() -> np.ndarray:
    table = np.full(0x110000, 27, np.uint8)
    for code in range(0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        table[code] = ord(base) - 96 if "a" <= base <= "z" else 27 if base.isalpha() else 0
    return table


def character_counts(documents: DataFrame, text_column: str) -> np.ndarray:
    """How often each symbol follows each pair of symbols, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = symbol_table(), np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"].drop_null():
                codes = np.frombuffer(text.as_py().encode("utf-32-le"), "<u4")
                s = np.concatenate([[0, 0], table[codes], [0]]).astype(np.int32)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=total.size)
        (seen,) = total.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["symbols", "n"])

    rows = documents.select(F.col(text_column).alias("text")).mapInArrow(count, "symbols long, n long")
    counts = np.zeros(SYMBOLS**3, np.int64)
    for row in rows.groupBy("symbols").agg(F.sum("n").alias("n")).collect():  # SYMBOLS ** 3 rows at most
        counts[row["symbols"]] = row["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Puts disguised words back into plain letters."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 1.0
        short = pairs / pairs.sum(axis=1, keepdims=True)
        smoothed = (counts + 5 * short[None]) / (counts.sum(axis=2, keepdims=True) + 5)
        self.costs = -np.log(smoothed)
        self.by_last = np.ascontiguousarray(self.costs.transpose(2, 0, 1))
        self.cost = self.costs.tolist()
        self.symbols = symbol_table()
        self.known: dict[str, str] = {}
        self.plain: dict[str, tuple[str, ...]] = {}

    def readings(self, char: str, run: int, first: bool) -> list[tuple[str, float]]:
        """What one character of a run of equal ones may stand for, with costs; the empty text drops it."""
        if char.isalpha():
            return [(char, 0.0)] if first else [(char, 0.0), ("", DROP_DOUBLE if run == 2 else DROP_REPEAT)]
        if char == MASKED_LETTER:
            return [(c, READ_AS_LETTER) for c in ascii_lowercase]
        if char == "*":
            return [("", DROP_GAP), (" ", KEEP_GAP), *((c, READ_AS_LETTER) for c in ascii_lowercase)]
        if char.isspace() or char in "._-":
            return [("", DROP_GAP), (" ", KEEP_GAP)]
        letters = LEET.get(char, "")
        drop = DROP_LETTER_SIGN if letters else DROP_SIGN
        return [(c, READ_AS_LETTER) for c in letters] + [("", drop), (" ", drop)]

    def steps(self, token: str) -> list[list[tuple[str, float]]]:
        """The readings of each character of a word."""
        runs = [(char, len(list(run))) for char, run in groupby(token.lower())]
        return [self.readings(char, size, i == 0) for char, size in runs for i in range(size)]

    def undecided(self, token: str) -> tuple[str, list[list[tuple[str, float]]], str]:
        """The steps from the first to the last with a choice, and the letters before and after.

        Two more steps are kept at the end, since a choice changes the costs of the next two.
        """
        steps = [*self.steps(token), [(" ", 0.0)]]
        choices = [i for i, options in enumerate(steps) if len(options) > 1] or [len(steps)]
        start, stop = choices[0], choices[-1] + 3
        before, after = ("".join(options[0][0] for options in part) for part in (steps[:start], steps[stop:]))
        return before, steps[start:stop], after

    def state(self, text: str) -> tuple[int, int]:
        """The symbols of the last two characters."""
        a, b = ([0, 0] + [int(self.symbols[ord(c)]) for c in text[-2:]])[-2:]
        return a, b

    def read(self, token: str) -> str:
        """The likeliest reading of a disguised word, in lower case."""
        if token in self.known:
            return self.known[token]
        if "*" in token or MASKED_LETTER in token:
            return self.remember(token, self.read_masked(token))
        before, steps, rest = self.undecided(token)
        paths: dict[tuple[int, int], tuple[float, tuple]] = {self.state(before): (0.0, ())}
        for options in steps:
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, text) in paths.items():
                for letter, extra in options:
                    if letter:
                        c = int(self.symbols[ord(letter)])
                        state, total, way = (b, c), cost + extra + self.cost[a][b][c], (text, letter)
                    else:
                        state, total, way = (a, b), cost + extra, text
                    if state not in after or total < after[state][0]:
                        after[state] = total, way
            paths = after
        way, letters = min(paths.values(), key=lambda p: p[0])[1], []
        while way:
            way, letter = way
            letters.append(letter)
        plain = "".join([before, *reversed(letters), rest]).strip()
        return self.remember(token, plain)

    def extended(self, costs: np.ndarray, options: list[tuple[str, float]]) -> tuple[np.ndarray, tuple]:
        """The costs of all pairs of symbols after one more character, and the ways back."""
        letters, extra, drop = {}, {}, np.inf
        for letter, cost in options:
            if letter:
                symbol = int(self.symbols[ord(letter)])
                letters[symbol], extra[symbol] = letter, cost
            else:
                drop = cost
        before, added = np.zeros((SYMBOLS, SYMBOLS), np.int8), np.full((SYMBOLS, SYMBOLS), np.inf)
        if len(letters) == 1:  # most characters are letters that stand for themselves
            (last,) = letters
            longer = costs + self.by_last[last]
            before[:, last], added[:, last] = longer.argmin(axis=0), longer.min(axis=0) + extra[last]
        elif letters:
            last = list(letters)
            longer = costs + self.by_last[last]
            before[:, last] = longer.argmin(axis=1).T
            added[:, last] = longer.min(axis=1).T + list(extra.values())
        dropped = costs + drop
        return np.minimum(added, dropped), (before, dropped < added, letters)

    def read_masked(self, token: str) -> str:
        """The same search over all pairs of symbols at once, since ``*`` may be any letter.

        The costs are kept for every MASKED_PIECE characters, from where the ways back are found
        again when they are needed, so a token of any length is read as a whole in little memory.
        """
        first, steps, rest = self.undecided(token)
        costs = np.full((SYMBOLS, SYMBOLS), np.inf)
        costs[self.state(first)] = 0
        pieces = []
        for start in range(0, len(steps), MASKED_PIECE):
            pieces.append((start, costs))
            ways = []
            for options in steps[start : start + MASKED_PIECE]:
                costs, way = self.extended(costs, options)
                ways.append(way)
        a, b = divmod(int(costs.argmin()), SYMBOLS)
        found = []
        for start, costs in reversed(pieces):
            if start != pieces[-1][0]:
                ways = []
                for options in steps[start : start + MASKED_PIECE]:
                    costs, way = self.extended(costs, options)
                    ways.append(way)
            for before, dropped, letters in reversed(ways):
                if not dropped[a, b]:
                    found.append(letters[b])
                    a, b = int(before[a, b]), a
        return "".join([first, *reversed(found), rest]).strip()

    def remember(self, token: str, plain: str) -> str:
        if len(token) < 40:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[token] = plain
        return plain

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, as written and by their likeliest reading."""
        found: set[str] = set()
        for token in set(SPACED.sub(lambda m: f" {self.read(MASKED_BETWEEN.sub(MASKED_LETTER, m[0]).replace('*', ' '))} ", text).split()):
            plain = self.plain.get(token)
            if plain is None:
                plain = self.token_words(token)
                if len(self.plain) > REMEMBERED:
                    self.plain.clear()
                self.plain[token] = plain
            found.update(plain)
        return found

    def token_words(self, token: str) -> tuple[str, ...]:
        written = WORD.findall(token.lower())
        bare = token.strip(EDGES).rstrip(EDGES + "!?")
        if bare[:1] == bare[-1:] == "*":  # emphasis around a word
            bare = bare.strip("*")
        if written and (DOUBLED.search(bare) or SIGN.search(bare)):
            written += WORD.findall(self.read(bare).lower())
        return tuple(written)


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [f"={word}", *(f"^{word[:n]}" for n in PREFIXES if n <= len(word))]


def fit_weights(hits: list[list[int]], toxic: list[int], features: int, rounds: int = 400) -> np.ndarray:
    """Logistic regression by gradient descent with momentum; the last weight is the bias."""
    x = np.zeros((len(hits), features + 1), np.float32)
    x[:, -1] = 1
    for row, own in zip(x, hits, strict=True):
        row[own] = 1
    y = np.array(toxic, np.float32)
    weights, speed = np.zeros(features + 1, np.float32), np.zeros(features + 1, np.float32)
    weights[-1] = math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    shrink = np.full(features + 1, 2e-4, np.float32)
    shrink[-1] = 0
    step = 4.0 / max(1.0, float(np.mean(x.sum(axis=1))))
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y
        speed = 0.9 * speed - step * (x.T @ error / len(y) + shrink * weights)
        weights += speed
    return weights


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of at most TRAINING_DOCUMENTS documents, picked by a hash of the id."""
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))


def fit(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, int], np.ndarray]:
    """The character counts, the chosen features and their weights.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are left out.
    """
    spark = documents.sparkSession
    counts = character_counts(documents, "text")
    shared = spark.sparkContext.broadcast(counts)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            found = [list(restorer.words(t.as_py())) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch["toxic"]], names=["words", "toxic"])

    folder = fresh_dir(spark, "toxicity-training")
    training_sample(documents, labels).mapInArrow(words, "words array<string>, toxic int").write.parquet(folder)
    sample = spark.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for own, toxic in zip(batch["words"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen.update((f, toxic) for f in {f for w in own for f in word_features(w)})
            keys = list(seen)
            columns = [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(seen.values(), pa.int64())], names=["feature", "toxic", "n"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return counts, {}, np.array([-30.0 if sizes.get(1, 0) == 0 else 30.0])
    share = {k: F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) / sizes[k] for k in (0, 1)}
    overall = F.sum("n") / sum(sizes.values())
    best = (
        sample.mapInArrow(count, "feature string, toxic int, n long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), (F.abs(share[1] - share[0]) / F.sqrt(overall)).alias("gain"))
        .filter(F.col("n") >= MIN_DOCUMENTS)
        .orderBy(F.desc("gain"), "feature")
        .limit(FEATURES)
        .collect()
    )
    features = {r["feature"]: i for i, r in enumerate(best)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [sorted({features[f] for w in own for f in word_features(w) if f in features}) for own in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.int32())), batch["toxic"]], names=["hits", "toxic"])

    rows = sample.mapInArrow(find, "hits array<int>, toxic int").toPandas()
    return counts, features, fit_weights(rows["hits"].tolist(), rows["toxic"].tolist(), len(features))


def toxicity_scores(documents: DataFrame, labels: DataFrame, kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``kept`` columns and ``score`` (0 to 1) of every document, from its whole text alone.

    Null and empty texts get the score of a text without any known word.  Without labels
    of both kinds every score is that of the only kind, or 0.  Rows are scored each, so
    repeated rows repeat; an empty table gives an empty result.  A column named ``score``
    can't be kept.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, features, weights = model.value
        restorer, known = Restorer(counts), {}
        for batch in batches:
            scores = []
            for text in batch["text"]:
                hits: set[int] = set()
                for word in restorer.words(text.as_py() or ""):
                    if word not in known:
                        if len(known) > REMEMBERED:
                            known.clear()
                        known[word] = tuple(features[f] for f in word_features(word) if f in features)
                    hits.update(known[word])
                total = float(weights[-1]) + sum(float(weights[h]) for h in sorted(hits))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
            columns = [*(batch[c] for c in kept), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score"])

    rows = documents.select(*dict.fromkeys([*kept, "text"]))
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
    return rows.mapInArrow(score, ", ".join([*fields, "score double"]))


def held_out():
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learnable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every row of ``documents``; a fifth of the labels is held out."""
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), learnable_labels(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
