"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are split into words.  Blocks of documents keep the position of every word and send
their distinct words, each once, to the task that its hash names; there all blocks' copies
of a word meet and it is encoded once.  The ids travel back to the blocks that asked and
are put together by position.  What travels between tasks is packed with compression.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.llm.words import PATTERN, split_words
from rostercraft.session import read_table

#: A block ends when its texts have so many characters.
BLOCK_CHARACTERS = 1 << 24

#: Words are held as Python strings until there are so many, then as numbers.
PIECE_WORDS = 1 << 17


def packed(columns: dict[str, pa.Array]) -> bytes:
    """Arrow columns as compressed bytes."""
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The token-byte table: one token, in base 64, and its id per line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_block(block: int, ids: list, texts: list[str], buckets: int) -> tuple[int, bytes, list[bytes]]:
    """One block: its documents as numbers of words, and its distinct words by bucket.

    Words are numbered in the order of the buckets.
    """
    pieces, words, sizes = [], [], []
    for text in texts:
        own = split_words(text)
        words += own
        sizes.append(len(own))
        if len(words) >= PIECE_WORDS:
            pieces.append(pa.array(words, pa.string()).dictionary_encode())
            words = []
    pieces.append(pa.array(words, pa.string()).dictionary_encode())
    coded = pa.chunked_array(pieces).unify_dictionaries().chunks
    dictionary, indices = coded[0].dictionary, np.concatenate([c.indices.to_numpy() for c in coded])
    distinct = dictionary.to_pylist()
    bucket = np.array([xxhash.xxh32_intdigest(w) % buckets for w in distinct], np.int64)
    order = np.argsort(bucket, kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    numbers = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(number[indices]))
    borders = np.searchsorted(bucket[order], np.arange(buckets + 1))
    by_bucket = dictionary.take(pa.array(order))
    asked = [packed({"word": by_bucket[a:b]}) for a, b in zip(borders, borders[1:])]
    return block, packed({"id": pa.array(ids), "words": numbers}), asked


def encode_texts(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    rank_file: str,
    finish: Callable[[pa.Table], pa.Table] | None = None,
    columns: str = "ids array<int>",
) -> DataFrame:
    """The id and the BPE token ids (``ids``, array of int) of every document.

    Null and empty texts have no ids.  Repeated rows are encoded each, an empty table
    gives an empty result, and only the id and text columns are read.  Every worker
    machine needs the rank file at the given path.  ``documents`` must give the same
    partitions when computed again, as file scans do.

    ``finish`` may turn each table of ``id`` and ``ids`` into one of ``id`` and other
    ``columns`` where it is put together, so that long lists of ids need not leave the task.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            one = pack_block(part << 32 | number, ids, texts, buckets)
            types = [pa.int64(), pa.binary(), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(one, types, strict=True)], names=["block", "documents", "words"])

        part, number, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARACTERS:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch["block"].to_pylist(), batch["words"], strict=True):
                columns = [pa.array([block] * buckets), pa.array(range(buckets), pa.int32()), words.values]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            answers = []
            for asked in batch["words"]:
                words = unpacked(asked.as_py())["word"].to_pylist()
                known.update((w, array("i", coder.encode_ordinary(w)).tobytes()) for w in words if w not in known)
                coded = [known[w] for w in words]
                borders = np.cumsum([0, *map(len, coded)]) // 4
                ids = np.frombuffer(b"".join(coded), np.int32)
                answers.append(packed({"ids": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))}))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["bucket"], pa.array(answers, pa.binary())], names=["block", "bucket", "ids"])

    def assemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [unpacked(a)["ids"] for a in answers.sort_by("bucket")["ids"].to_pylist()]
        coded = pa.concat_arrays(parts)
        tables = []
        for data in block["documents"].to_pylist():
            held = unpacked(data)
            texts = [coded.take(words.values).flatten() for words in held["words"]]
            borders = pa.array(np.cumsum([0, *map(len, texts)]), pa.int32())
            table = pa.table([held["id"], pa.ListArray.from_arrays(borders, pa.concat_arrays(texts))], names=["id", "ids"])
            tables.append(finish(table) if finish else table)
        return pa.concat_tables(tables)

    blocks = rows.mapInArrow(split, "block long, documents binary, words array<binary>").repartition(buckets, "block")
    asked = blocks.mapInArrow(ask, "block long, bucket int, words binary").repartition(buckets, "bucket")
    answers = asked.mapInArrow(encode, "block long, bucket int, ids binary")
    kind = rows.schema["id"].dataType.simpleString()
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, f"id {kind}, {columns}")
    return found.withColumnRenamed("id", id_column)


def decode_ids(ids: pa.Array, tokens: pa.Array) -> bytes:
    """The bytes that token ids stand for, joined with the token-byte table by id."""
    return joined(tokens.take(ids))


def joined(pieces: pa.Array) -> bytes:
    """All pieces of a binary array in a row, which is how Arrow stores them."""
    if not len(pieces):
        return b""
    borders = np.frombuffer(pieces.buffers()[1], np.int64)
    return pieces.buffers()[2][int(borders[pieces.offset]) : int(borders[pieces.offset + len(pieces)])].to_pybytes()


@cache
def token_table(rank_file: str) -> pa.Array:
    """The bytes of every token, at the position of its id."""
    ranks = read_ranks(rank_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


@cache
def decimals(size: int) -> pa.Array:
    """Every id below ``size`` as decimal digits and a comma."""
    return pa.array([f"{i},".encode() for i in range(size)], pa.large_binary())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def digests(encoded: pa.Table) -> pa.Table:
        tokens = token_table(rank_file)
        rows = {"id": encoded["id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for listed in encoded["ids"]:
            ids = listed.values
            rows["n_tokens"].append(len(ids))
            rows["ids_sha256"].append(hashlib.sha256(joined(decimals(len(tokens)).take(ids))[:-1]).hexdigest())
            rows["decoded_sha256"].append(hashlib.sha256(decode_ids(ids, tokens)).hexdigest())
        return pa.table(rows)

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", rank_file, digests, columns)
