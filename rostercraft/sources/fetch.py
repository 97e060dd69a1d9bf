"""Fetching files listed in a table of URLs, with retries, on the executors.

* :func:`screen_urls` accepts only a case-sensitive ``http://`` or ``https://``
  prefix; everything else is rejected with a message and never requested.
* :func:`disposition_filename` extracts the file name hint of a Content-Disposition
  header (a Spark regex; the URL is never used).
* :func:`fetch` makes at most ``1 + retries`` attempts per accepted request and stops at
  the first 2xx/3xx answer.  Answers come from the network (:func:`fetched_live`) or from a
  recorded table, one row per attempt (:func:`fetched_from_recording`).
"""

from __future__ import annotations

import http.client
import re
import time
import urllib.error
import urllib.request
from collections import Counter, deque
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISPOSITION_PATTERN = r"""filename=["']?([^"';\s]+)"""

RETRIES = 3
DELAY_SECONDS = 2.0
TIMEOUT_SECONDS = 15.0

#: The host and port of an accepted URL.
HOST_PATTERN = r"https?://([^/?#]*)"

#: Requests that a task has under way at once, in all and to one host.
CONNECTIONS = 16
PER_HOST = 2

#: Tasks that send requests to the same host.
TASKS_PER_HOST = 8

#: Requests that a task reads ahead.
BACKLOG = 10_000


def url_accepted(url: Column) -> Column:
    return F.coalesce(url.startswith("http://") | url.startswith("https://"), F.lit(False))


def url_error(url: Column) -> Column:
    shown = F.coalesce(url, F.lit("None"))
    return F.when(~url_accepted(url), F.concat(F.lit("Invalid URL scheme: '"), shown, F.lit("'")))


def screen_urls(requests: DataFrame) -> DataFrame:
    """request_id, url, accepted, error (null when accepted)."""
    u = F.col("url")
    return requests.select("request_id", "url", url_accepted(u).alias("accepted"), url_error(u).alias("error"))


def disposition_filename(header: Column) -> Column:
    """Group 1 of the first ``filename=`` match, or null."""
    return F.nullif(F.regexp_extract(header, DISPOSITION_PATTERN, 1), F.lit(""))


# ------------------------------------------------------------------ transports


@dataclass
class Answer:
    """What one attempt got back."""

    status: int | None
    error: str | None
    content_disposition: str | None = None
    body: bytes | None = None


def succeeded(a: Answer) -> bool:
    return a.status is not None and 200 <= a.status <= 399


class HttpTransport:
    """Real HTTP GET following redirects, with a per-attempt timeout."""

    def __init__(self, timeout: float = TIMEOUT_SECONDS):
        self.timeout = timeout

    def attempt(self, url: str, number: int) -> Answer:
        """The answer, or what went wrong: a malformed URL or a body cut short is a failure too."""
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return Answer(resp.status, None, resp.headers.get("Content-Disposition"), resp.read())
        except urllib.error.HTTPError as exc:
            return Answer(exc.code, f"{exc.code} {exc.reason}")
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
            return Answer(None, str(getattr(exc, "reason", exc)) or type(exc).__name__)

    def now(self) -> float:
        return time.monotonic()

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass
class Download:
    """A request on its way: attempts made so far and the last answer."""

    request: int
    url: str
    made: int = 0
    last: Answer | None = None

    @property
    def host(self) -> str:
        return re.match(HOST_PATTERN, self.url)[1].lower()


def download_all(
    requests: Iterator[tuple[int, str]],
    transport,
    retries: int = RETRIES,
    delay: float = DELAY_SECONDS,
    connections: int = CONNECTIONS,
    per_host: int = PER_HOST,
) -> Iterator[Download]:
    """Every request (id, URL) after its first success or last attempt, in the order in which they end.

    A failed request waits for its next attempt while others proceed.  At most ``connections``
    requests are under way at once, at most ``per_host`` of them to one host, and BACKLOG more are
    read ahead.
    """
    ready: dict[str, deque[Download]] = {}  # by host, those that may be sent now
    later: list[tuple[float, int, Download]] = []
    sent: dict[Future, Download] = {}
    busy: Counter[str] = Counter()
    known, order, more = 0, count(), True
    with ThreadPoolExecutor(connections) as pool:
        while True:
            while more and known < BACKLOG:
                request = next(requests, None)
                more = request is not None
                if more:
                    known += 1
                    new = Download(*request)
                    ready.setdefault(new.host, deque()).append(new)
            while later and later[0][0] <= transport.now():
                again = heappop(later)[2]
                ready.setdefault(again.host, deque()).append(again)
            for host in list(ready):
                while ready[host] and busy[host] < per_host and len(sent) < connections:
                    job = ready[host].popleft()
                    busy[host] += 1
                    sent[pool.submit(transport.attempt, job.url, job.made + 1)] = job
                if not ready[host]:
                    del ready[host]
                if len(sent) == connections:
                    break
            if not sent and not later:
                return
            pause = max(0.0, later[0][0] - transport.now()) if later else None
            if not sent:
                transport.wait(pause)
                continue
            for done in wait(sent, pause, FIRST_COMPLETED).done:
                job = sent.pop(done)
                busy[job.host] -= 1
                job.made, job.last = job.made + 1, done.result()
                if succeeded(job.last) or job.made > retries:
                    known -= 1
                    yield job
                else:
                    heappush(later, (transport.now() + delay, next(order), job))


FETCH_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def outcome(answers: DataFrame) -> DataFrame:
    """Results of requests from their last answers: request_id, url, attempts, status,
    detail (the error text), content_disposition, file_id and content."""
    ok = F.coalesce(F.col("status").between(200, 399), F.lit(False))
    failure = F.concat(
        F.lit("Failed to download file from '"),
        F.col("url"),
        F.lit("' after "),
        F.col("attempts").cast("string"),
        F.lit(" attempt(s). Last error: "),
        F.coalesce("detail", F.lit("None")),
    )
    return answers.select(
        "request_id",
        "url",
        "attempts",
        "status",
        F.when(ok, F.col("file_id")).alias("file_id"),
        F.when(ok, disposition_filename(F.col("content_disposition"))).alias("file_name"),
        F.when(~ok, failure).alias("error"),
        F.when(ok, F.col("content")).alias("content"),
    )


def fetched_from_recording(todo: DataFrame, recording: DataFrame, retries: int = RETRIES) -> DataFrame:
    """Results of requests whose answers are recorded, one row per attempt.

    The first success within the allowed attempts is the answer, or else the last allowed
    attempt; repeated rows of the recording make no difference.
    """
    allowed = retries + 1
    answer = F.struct("attempt", "status", "error", "content_disposition", "file_id")
    last = recording.where(F.col("attempt") <= allowed).groupBy("request_id").agg(
        F.min(F.when(F.col("status").between(200, 399), answer)).alias("success"),
        F.min(F.when(F.col("attempt") == allowed, answer)).alias("final"),
    )
    one = last.select("request_id", F.coalesce("success", "final").alias("answer"))
    return outcome(
        todo.join(one, "request_id", "left").select(
            "request_id",
            "url",
            F.coalesce("answer.attempt", F.lit(allowed)).cast("int").alias("attempts"),
            F.col("answer.status").cast("int").alias("status"),
            F.when(F.col("answer").isNull(), "no recorded answer").otherwise(F.col("answer.error")).alias("detail"),
            "answer.content_disposition",
            "answer.file_id",
            F.lit(None).cast("binary").alias("content"),
        )
    )


def fetched_live(
    todo: DataFrame, transport, retries: int = RETRIES, delay: float = DELAY_SECONDS, partitions: int | None = None
) -> DataFrame:
    """Results of requests made through ``transport``, such as :class:`HttpTransport`.

    Requests are spread over ``partitions`` tasks, by default as many as a shuffle has; those to one
    host over at most TASKS_PER_HOST, so that no host gets more than that times PER_HOST at
    once.  Every answer leaves its task as it arrives, so a task holds few bodies at a time.
    """
    tasks = partitions or int(todo.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["request_id", "url", "attempts", "status", "detail", "content_disposition", "file_id", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (pair for b in batches for pair in zip(b["request_id"].to_pylist(), b["url"].to_pylist(), strict=True))
        for job in download_all(requests, transport, retries, delay):
            last = job.last
            row = (job.request, job.url, job.made, last.status, last.error, last.content_disposition, None, last.body)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    schema = (
        "request_id long, url string, attempts int, status int, detail string, content_disposition string, "
        "file_id long, content binary"
    )
    host = F.lower(F.regexp_extract("url", HOST_PATTERN, 1))
    spread = todo.repartition(tasks, host, F.xxhash64("request_id") % TASKS_PER_HOST)
    return outcome(spread.select("request_id", "url").mapInArrow(run, schema))


def fetch(
    requests: DataFrame,
    recording: DataFrame | None = None,
    retries: int = RETRIES,
    delay: float = DELAY_SECONDS,
    timeout: float = TIMEOUT_SECONDS,
    partitions: int | None = None,
) -> DataFrame:
    """One row per request: attempts made, last status, body reference, name hint, error.

    Rejected URLs get 0 attempts and their screening message without any request.
    With ``recording`` (request_id, attempt, status, error, content_disposition,
    file_id) the answers are looked up there; otherwise URLs are fetched over HTTP and the
    body is returned in ``content``.
    """
    screened = screen_urls(requests)
    rejected = screened.where(~F.col("accepted")).select(
        "request_id",
        "url",
        F.lit(0).alias("attempts"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("long").alias("file_id"),
        F.lit(None).cast("string").alias("file_name"),
        "error",
        F.lit(None).cast("binary").alias("content"),
    )
    todo = screened.where(F.col("accepted")).select("request_id", "url")
    if recording is not None:
        fetched = fetched_from_recording(todo, recording, retries)
    else:
        fetched = fetched_live(todo, HttpTransport(timeout), retries, delay, partitions)
    return rejected.unionByName(fetched)


def with_bodies(results: DataFrame, files: DataFrame) -> DataFrame:
    """Results with the ``content`` of the file that each refers to.

    Failed requests refer to none and stay out of the join, so they don't meet in one task.
    """
    found = results.where(F.col("file_id").isNotNull()).drop("content")
    joined = found.join(files.select("file_id", "content"), "file_id", "left")
    return joined.select(*FETCH_SCHEMA.names).unionByName(results.where(F.col("file_id").isNull()))
