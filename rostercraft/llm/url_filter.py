"""Allow or block URLs by host and path rules, looked up in a sorted digest array.

A rule such as ``example.com/en/`` fits its host and every subdomain when the URL's
path starts with the rule's path.  Each URL is turned into the few rule texts that could
fit it (every suffix of its host with every path length in use).  Their 64-bit digests
are looked up by binary search in one sorted, memory-mapped array, and the stored rule
text is compared, so that two texts with one digest are never confused.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.session import fresh_dir, read_table

#: The rules that the ``pages`` table is judged by: verdict, host, path.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Rules are packed by the driver and copied to every executor, so their number is
#: checked against this bound; a longer list is joined instead.
MAX_PACKED_RULES = 2_000_000

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def host_suffixes(host: str, longest: int) -> list[str]:
    """The host itself and each parent domain of at most ``longest`` characters, longest first."""
    first = len(host) - longest
    starts = [m.end() for m in re.compile(r"\.").finditer(host, max(0, first - 1))]
    return [host[at:] for at in ([0, *starts] if first <= 0 else starts) if at < len(host)]


def pack_rules(rules: list[tuple[str, str, str]]) -> bytes:
    """The rules as an Arrow file sorted by digest: digest, rule text, verdict, path length.

    Of equal rules the verdict last in the alphabet holds, so that *block* beats *allow*.
    """
    texts = {host + path: (verdict, len(path)) for verdict, host, path in sorted(rules)}
    order = sorted(texts, key=xxhash.xxh64_intdigest)
    table = pa.table(
        {
            "digest": pa.array([xxhash.xxh64_intdigest(t) for t in order], pa.uint64()),
            "rule": pa.array(order, pa.string()),
            "verdict": pa.array([texts[t][0] for t in order], pa.string()),
            "path_length": pa.array([texts[t][1] for t in order], pa.int32()),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=max(1, len(table)))
    return sink.getvalue().to_pybytes()


class RuleIndex:
    """Reads a packed rule file through a memory map, shared by all workers of a machine."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        self.digests = table["digest"].to_numpy() if len(table) else np.empty(0, np.uint64)
        self.rules, self.verdicts = table["rule"], table["verdict"]
        self.longest = max(map(len, self.rules.to_pylist()), default=0)
        self.path_lengths = np.unique(table["path_length"].to_numpy()).tolist() if len(table) else []

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule text that would fit this URL, longest first."""
        paths = [path[:n] for n in self.path_lengths if n <= len(path)]
        return sorted((h + p for h in host_suffixes(host, self.longest) for p in paths), key=len, reverse=True)

    def judge(self, urls: list[tuple[str, str]]) -> list[int]:
        """The position of the longest fitting rule of each (host, path), or -1."""
        found = [-1] * len(urls)
        texts, owner = [], []
        for i, (host, path) in enumerate(urls):
            own = self.candidates(host, path)
            texts += own
            owner += [i] * len(own)
        probes = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        first = np.searchsorted(self.digests, probes, "left")
        after = np.searchsorted(self.digests, probes, "right")
        for k in np.flatnonzero(after > first).tolist():
            if found[owner[k]] < 0:
                same = (r for r in range(first[k], after[k]) if self.rules[r].as_py() == texts[k])
                found[owner[k]] = next(same, -1)
        return found


def write_shared(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file through Spark's own file system layer."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def judge_urls(pages: DataFrame, id_column: str, url_column: str, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``.

    ``rules`` has the text columns verdict, host and path.  The longest fitting rule
    wins; of two equally long ones, the one with the longer host, and of equal ones *block*.  Where none fits, or
    the URL is null or has no ``://``, the rule is null and the verdict ``otherwise``.
    Only the id and URL columns are read; repeated rows are judged each.  An empty rule
    table leaves every URL to ``otherwise``.
    """
    spark = pages.sparkSession
    rules = rules.select("verdict", "host", "path").dropna()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    known = rules.limit(MAX_PACKED_RULES + 1).collect()
    if len(known) > MAX_PACKED_RULES:
        return judge_by_join(rows, rules, otherwise).withColumnRenamed("id", id_column)
    name = f"url-rules-{uuid.uuid4().hex}.arrow"
    shared = f"{fresh_dir(spark, 'url-rules')}/{name}"
    write_shared(spark, shared, pack_rules([tuple(r) for r in known]))
    spark.sparkContext.addFile(shared)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            urls = [split_url(u) for u in batch["url"].to_pylist()]
            found = pa.array([None if r < 0 else r for r in index.judge(urls)], pa.int64())
            verdicts = index.verdicts.take(found).combine_chunks().fill_null(otherwise)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([h for h, _ in urls], pa.string()), pa.array([p for _, p in urls], pa.string())]
                + [index.rules.take(found).combine_chunks(), verdicts],
                names=["id", "host", "path", "rule", "verdict"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)


def judge_by_join(rows: DataFrame, rules: DataFrame, otherwise: str) -> DataFrame:
    """The same verdicts for a rule list too long to copy to every machine.

    Each URL's host suffixes are joined with the rules by host; a rule stays if the path
    starts with its own.
    """
    split = F.udf(split_url, "host string, path string")
    urls = rows.select("id", F.monotonically_increasing_id().alias("row"), split("url").alias("u")).select("id", "row", "u.*")
    longest = rules.agg(F.max(F.length("host"))).first()[0] or 0
    end = F.right("host", F.lit(longest + 1))  # no rule fits a longer suffix
    labels = F.split(F.when(F.length("host") <= longest, F.col("host")).otherwise(F.regexp_replace(end, r"^[^.]*\.?", "")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (
        urls.select("row", "path", F.explode(suffixes).alias("suffix"))
        .filter("suffix <> ''")
        .join(rules.select("verdict", F.col("host").alias("suffix"), F.col("path").alias("rule_path")), "suffix")
        .filter(F.col("path").startswith(F.col("rule_path")))
        .select("row", "verdict", F.concat("suffix", "rule_path").alias("rule"), F.length("suffix").alias("host_length"))
        .groupBy("row")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "host_length", "verdict")).alias("best"))
    )
    return urls.join(fitting, "row", "left").select("id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``pages`` with its host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages"), "page_id", "url", rules)
