"""Remove passages that documents share, found by content-defined chunks.

A gear rolling hash over the bytes decides where a chunk ends and the next one starts, so the
borders depend on the text nearby and not on its position: an insertion changes the chunks
around it and leaves the others as they were.  Chunks are known by their digests.  A few words
are no passage, so neighbouring chunks are taken together until they make a run of some length.
Runs of equal digests in different documents stand word for word in one earlier document;
common phrases from several documents do not add up to a passage.  Text written without
blanks is measured by its characters instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.session import read_table

#: Words in a chunk, on average and at most.
CHUNK_WORDS, MOST_WORDS = 4, 64

#: Neighbouring chunks with so many words at least must be those of an earlier document to be cut.
RUN_WORDS = 20

#: What a word, a character that is a syllable or more, and a letter of unspaced text weigh.
WORD, SYLLABLE, LETTER = 6, 3, 1

#: Characters written without blanks between words, by weight.
UNSPACED = {
    LETTER: [(0x0E00, 0x0FFF), (0x1000, 0x107F), (0x1780, 0x17FF)],  # Thai, Lao, Tibetan; Burmese; Khmer
    SYLLABLE: [(0x3000, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFBF), (0x20000, 0x3FFFF)],  # Chinese and Japanese
}

#: What follows so many bytes of a word, as in encoded data, counts by letters.
LONG_WORD = 64

#: The gear table: a fixed random number for each byte value.
GEAR = np.random.default_rng(2016).integers(0, 2**64, 256, np.uint64)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after every byte: the sum of ``GEAR[byte] << age`` over the last 32 bytes.

    Built by doubling: the sum over 2n bytes is that over n bytes, plus that over the n
    before, shifted by n.
    """
    total = GEAR[data]
    for age in (1, 2, 4, 8, 16):
        total[age:] += total[:-age] << np.uint64(age)
    return total


def unspaced_weights() -> np.ndarray:
    """The weight of unspaced characters by their first two UTF-8 bytes, 0 for all others."""
    table = np.zeros(1 << 16, np.uint8)
    for weight, ranges in UNSPACED.items():
        for first, last in ranges:
            for code in range(first, last + 1, 64):
                lead, second = chr(code).encode()[:2]
                table[lead << 8 | second] = weight
    return table


UNSPACED_WEIGHTS = unspaced_weights()


def units(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and weight of what a text is measured in: words, or characters where blanks are rare."""
    blank = np.concatenate([[True], (codes == 32) | (codes - np.uint8(9) < 5), [True]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    if (ends - starts).max(initial=0) <= LONG_WORD and codes.max(initial=0) < 0xE0:
        return starts, ends, np.full(len(starts), WORD)
    places = np.flatnonzero((codes & 0xC0 != 0x80) & ~blank[1:-1])
    weights = UNSPACED_WEIGHTS[codes[places].astype(np.int64) << 8 | np.append(codes, 0)[places + 1]].astype(np.int64)
    after_unspaced = np.append(False, weights[:-1] > 0)
    words = (weights == 0) & (blank[places] | after_unspaced)
    word_starts = np.maximum.accumulate(np.where(words | (weights > 0), places, 0))
    weights[(weights == 0) & (places - word_starts > LONG_WORD)] = LETTER
    weights[words] = WORD
    places, weights = places[weights > 0], weights[weights > 0]
    border = blank[1:].copy()
    border[places] = True
    return places, np.flatnonzero(~blank[:-1] & border), weights


def chunk_borders(codes: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The numbers of the units with which chunks start, and the number of units as the last border."""
    rolled = gear_hash(codes)[starts - 1] >> np.uint64(32)
    chosen = rolled % (CHUNK_WORDS * WORD // weights).astype(np.uint64) == 0
    chosen[0] = True
    borders = np.append(np.flatnonzero(chosen), len(starts))
    # where the hash finds no border for long, as in repeated signs, chunks are cut by size
    wide = np.flatnonzero(np.diff(borders) > MOST_WORDS)
    between = [np.arange(borders[i] + MOST_WORDS, borders[i + 1], MOST_WORDS) for i in wide]
    return np.sort(np.concatenate([borders, *between])) if len(wide) else borders


def chunk_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each chunk, as byte positions, and the first chunk of each run and the one after it.

    A run starts with every chunk from which there are enough words to the end of the text.
    """
    codes = np.frombuffer(data, np.uint8)
    starts, ends, weights = units(codes)
    if not len(starts):
        return starts, ends, starts, starts
    borders = chunk_borders(codes, starts, weights)
    before = np.append(0, np.cumsum(weights))[borders]
    after = np.searchsorted(before, before + WORD * RUN_WORDS)
    first = np.flatnonzero(after < len(borders))
    return starts[borders[:-1]], ends[borders[1:] - 1], first, after[first]


def run_digests(text: str | None) -> list[int]:
    """The signed 64-bit digest of each run, made from those of its chunks, in order."""
    data = (text or "").encode()
    starts, ends, first, after = chunk_runs(data)
    if not len(first):
        return []
    chunks = b"".join([xxhash.xxh64_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
    return [xxhash.xxh64_intdigest(chunks[8 * a : 8 * b]) - 2**63 for a, b in zip(first.tolist(), after.tolist())]


def repeated_spans(text: str, repeated: list[int]) -> list[tuple[int, int]]:
    """Byte spans covered by repeated runs, with the blanks at either end of the text.

    ``repeated`` numbers the runs that an earlier document has.
    """
    data = text.encode()
    numbers = np.unique(repeated).astype(np.int64)
    if not len(numbers):
        return []
    starts, ends, first, after = chunk_runs(data)
    starts, ends = starts[first[numbers]], ends[after[numbers] - 1]
    apart = np.flatnonzero([data[a:b].strip() != b"" for a, b in zip(ends[:-1].tolist(), starts[1:].tolist())])
    spans = list(zip(starts[np.append(0, apart + 1)].tolist(), ends[np.append(apart, -1)].tolist()))
    if not data[: spans[0][0]].strip():
        spans[0] = 0, spans[0][1]
    if not data[spans[-1][1] :].strip():
        spans[-1] = spans[-1][0], len(data)
    return spans


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without some byte spans."""
    data, kept, at = text.encode(), [], 0
    for a, b in spans:
        kept.append(data[at:a])
        at = b
    return b"".join([*kept, data[at:]]).decode(errors="ignore")


def deduplicated_passages(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """All rows and columns of ``documents``, with shared passages cut from the text column.

    A passage stays in the document with the smallest id and is cut from all others;
    repeats within one document stay.  ``removed_spans`` lists what was cut as byte spans
    (``start``, ``end``) of the original UTF-8 text.  Null and empty texts stay as they
    are, a text that was a copy throughout becomes empty, and rows that share an id are
    treated as one document.  An input column named ``removed_spans`` is replaced.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_digests(t.as_py()) for t in batch["text"]]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            numbers = np.concatenate([np.arange(len(f), dtype=np.int32) for f in found] or [np.empty(0, np.int32)])
            values = np.array([d for f in found for d in f], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values), batch["id"].take(pa.array(owner)), pa.array(numbers)], names=["digest", "id", "number"])

    @F.pandas_udf("text string, spans array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, numbers in zip(texts, repeated, strict=True):
            spans = repeated_spans(text, numbers) if text and numbers is not None else []
            out.append((without_spans(text, spans) if spans else text, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "spans"])

    documents = documents.drop("removed_spans")
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    occurrences = rows.mapInArrow(digests, f"digest long, id {rows.schema['id'].dataType.simpleString()}, number int")
    seen = occurrences.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    repeated = occurrences.join(seen.hint("shuffle_hash"), "digest").filter("id > first").groupBy("id").agg(F.collect_list("number").alias("repeated"))
    whole = documents.select(F.col(f"`{id_column}`").alias("id"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    done = whole.join(repeated, "id", "left").select("row", cut(F.col(f"row.`{text_column}`"), "repeated").alias("cut"))
    columns = [(F.col("cut.text") if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in documents.columns]
    return done.select(*columns, F.col("cut.spans").alias("removed_spans"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` without the passages that an earlier document has."""
    return deduplicated_passages(read_table(spark, data_dir, "documents"), "doc_id", "text")
