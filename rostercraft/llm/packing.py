"""Pack tokenized documents into sequences of fixed length by concatenating and cutting.

All documents form one long stream of tokens.  The first pass tokenizes them and counts
the tokens of each partition; prefix sums over these totals give every document its
place in the stream.  The second pass cuts the stream every ``sequence_length`` tokens.
A document that crosses a cut gets a record in each sequence it touches, so only the
very last sequence has room left.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostercraft.llm.words import split_words
from rostercraft.session import fresh_dir, read_table

SEQUENCE_LENGTH = 2048

#: Ends every document of the packed ``documents`` table.
END_ID = 1

#: A very long document is stored as several rows of at most so many tokens.
ROW_TOKENS = 1 << 16

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

#: Texts are encoded together until they have so many characters.
GROUP_CHARACTERS = 1 << 22

_coders: dict[str, WordCoder] = {}


class WordCoder:
    """Encodes texts word by word and remembers the ids of words it has met."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers; every distinct word is looked up once."""
        words, ends = [], [0]
        for text in texts:
            words += split_words(text)
            ends.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, array("I", c.ids).tobytes()) for w, c in zip(new, found, strict=True))
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        borders = np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist() if len(ids) else [0] * len(ends)
        return [ids.buffers()[2][a:b].to_pybytes() if b > a else b"" for a, b in zip(borders, borders[1:])]


def word_coder(tokenizer_file: str) -> WordCoder:
    """This worker's coder for the file, kept from task to task."""
    if tokenizer_file not in _coders:
        _coders[tokenizer_file] = WordCoder(tokenizer_file)
    return _coders[tokenizer_file]


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a bounded run of documents at a time; null texts are empty."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            docs.append(doc)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= GROUP_CHARACTERS:
                yield docs, texts
                docs, texts, size = [], [], 0
    if docs:
        yield docs, texts


def tokenized(documents: DataFrame, id_column: str, text_column: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of every document with its place in its partition's part of the stream."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, coder = TaskContext.get().partitionId(), 0, word_coder(tokenizer_file)
        for docs, texts in text_groups(batches):
            rows = []
            for doc, ids in zip(docs, coder.encode(texts), strict=True):
                ids += array("I", [end_id]).tobytes()
                size = len(ids) // 4
                for start in range(0, size, ROW_TOKENS):
                    piece = ids[4 * start : 4 * (start + ROW_TOKENS)]
                    rows.append((part, at + start, doc, start, size, len(piece) // 4, piece))
                at += size
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    types = [pa.int32(), pa.int64(), None, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["part", "at", "id", "start", "doc_tokens", "length", "ids"]
    return rows.mapInArrow(encode, f"part int, at long, id {kind}, start long, doc_tokens long, length long, ids binary")


def pack(documents: DataFrame, id_column: str, text_column: str, tokenizer_file: str, end_id: int, sequence_length: int) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its ids.

    Every document is followed by ``end_id``.  A null or empty text is that id alone,
    repeated rows are packed each, and an empty table gives no pieces.  Only the id and
    text columns are read.  The tokens are written once to the shared folder, so cuts and
    contents agree even if tasks run again.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "tokens")
    tokenized(documents, id_column, text_column, tokenizer_file, end_id).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("length").alias("n"))
    bases = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    size = F.lit(sequence_length).cast("long")
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("at") + F.col("base"))  # a row per written file

    def piece(sequence):
        left = F.greatest(F.col("at"), sequence * size)
        right = F.least(F.col("at") + F.col("length"), (sequence + 1) * size)
        ids = F.substr("ids", (4 * (left - F.col("at")) + 1).cast("int"), (4 * (right - left)).cast("int"))
        return F.struct(
            (F.col("start") + left - F.col("at")).alias("start"),
            (right - left).alias("length"),
            ids.alias("ids"),
            sequence.alias("sequence_id"),
            (left - sequence * size).alias("offset"),
        )

    sequences = F.sequence(F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("length") - 1) / size))
    pieces = placed.select(F.col("id").alias(id_column), "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
    return pieces.select(id_column, "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the ``documents`` table packed into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """The pieces of a documents table with their ``ids`` (little-endian 32-bit numbers) and these' checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(documents, "doc_id", "text", tokenizer, END_ID, SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")
