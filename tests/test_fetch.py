"""Fetch retry loop with a replayed transport; no network is used (made-up URLs)."""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.sql import functions as F

from rostercraft.sources.fetch import Answer, HttpTransport, download_all, fetch, fetched_live, screen_urls

REQ = "request_id long, url string"
ATT = "request_id long, attempt int, status int, error string, content_disposition string, file_id long"


def stub_transport(failures: int):
    """A transport that fails so often for each URL, then answers with the URL as the body.

    Its class is local, so that it travels to the workers by value.
    """

    class Stub:
        waited = 0.0

        def attempt(self, url: str, number: int) -> Answer:
            if number <= failures:
                return Answer(None, "refused")
            return Answer(200, None, 'attachment; filename="a.csv"', url.encode())

        def now(self) -> float:
            return self.waited

        def wait(self, seconds: float) -> None:
            self.waited += seconds

    return Stub()


def test_screening_needs_no_request(spark):
    urls = [(1, "https://h.test/a"), (2, "http://h.test/b"), (3, ""), (4, "ftp://h.test/c"), (5, None),
            (6, "HTTP://h.test/d"), (7, " https://h.test/e"), (8, "roster.csv")]
    got = {r["request_id"]: (r["accepted"], r["error"]) for r in screen_urls(spark.createDataFrame(urls, REQ)).collect()}
    assert got[1] == (True, None) and got[2] == (True, None)
    assert got[3] == (False, "Invalid URL scheme: ''")
    assert got[4] == (False, "Invalid URL scheme: 'ftp://h.test/c'")
    assert got[5] == (False, "Invalid URL scheme: 'None'")
    assert got[6][0] is False and got[7][0] is False and got[8][0] is False


def test_retry_loop_waits_between_attempts():
    t = stub_transport(failures=2)
    (job,) = download_all(iter([(1, "https://h.test/x")]), t, retries=2, delay=2.0)
    assert job.made == 3 and job.last.status == 200 and t.waited == 4.0


def test_failing_requests_wait_together():
    """Made-up URLs of three hosts, none of which ever answers."""
    t, under_way, most = stub_transport(failures=9), Counter(), Counter()
    lock, attempt = threading.Lock(), t.attempt

    def watched(url: str, number: int) -> Answer:
        host = url.split("/")[2]
        with lock:
            under_way[host] += 1
            most[host] = max(most[host], under_way[host])
        answer = attempt(url, number)
        with lock:
            under_way[host] -= 1
        return answer

    t.attempt = watched
    jobs = list(download_all(((n, f"http://h{n % 3}.test/{n}") for n in range(1000)), t, per_host=2))
    assert sorted(j.request for j in jobs) == list(range(1000)) and {j.made for j in jobs} == {4}
    assert t.waited <= 6.1 and max(most.values()) <= 2


def test_every_malformed_url_is_a_failure():
    """No request leaves the machine: these URLs can't be sent at all."""
    urls = ["http://", "http://host/a b", "http://host:99x/", "http://[::1", "https://\x7f/", "http://a\nb/"]
    jobs = list(download_all(iter(enumerate(urls)), HttpTransport(timeout=1), delay=0.0))
    assert {j.url for j in jobs} == set(urls)
    assert all(j.made == 4 and j.last.status is None and j.last.error for j in jobs)


def test_live_fetch_spreads_requests_and_returns_bodies(spark):
    todo = spark.createDataFrame([(n, f"https://h.test/{n}") for n in range(20)], REQ).coalesce(1)
    rows = fetched_live(todo, stub_transport(failures=1), delay=0, partitions=4)
    assert rows.rdd.getNumPartitions() == 4
    got = rows.collect()
    assert {(r["request_id"], bytes(r["content"])) for r in got} == {(n, f"https://h.test/{n}".encode()) for n in range(20)}
    assert {(r["attempts"], r["file_name"], r["error"]) for r in got} == {(2, "a.csv", None)}
    lost = fetched_live(todo.limit(1), stub_transport(failures=9), delay=0).first()
    assert lost["attempts"] == 4 and lost["content"] is None and lost["error"].endswith("after 4 attempt(s). Last error: refused")


def test_fetch_outcomes(spark):
    reqs = spark.createDataFrame(
        [(1, "https://h.test/ok"), (2, "https://h.test/flaky"), (3, "https://h.test/down"),
         (4, "ftp://h.test/no"), (5, "https://h.test/late")], REQ)
    att = spark.createDataFrame(
        [
            (1, 1, 200, None, 'attachment; filename="employees.csv"', 11),
            (2, 1, None, "Connection refused", None, None),
            (2, 2, None, "Connection refused", None, None),
            (2, 2, None, "Connection refused", None, None),
            (2, 3, 200, None, None, 12),
            (3, 1, 503, "503 Server Error", None, None),
            (3, 2, 503, "503 Server Error", None, None),
            (3, 3, 503, "503 Server Error", None, None),
            (3, 4, 503, "503 Server Error", None, None),
            (5, 1, 404, "404 Client Error", None, None),
            (5, 2, 404, "404 Client Error", None, None),
            (5, 3, 404, "404 Client Error", None, None),
            (5, 4, None, "Read timed out.", None, None),
            (5, 5, 200, None, "inline", 13),
        ],
        ATT,
    )
    got = {r["request_id"]: r for r in fetch(reqs, att).drop("content").collect()}
    assert (got[1]["attempts"], got[1]["status"], got[1]["file_id"], got[1]["file_name"], got[1]["error"]) == (
        1, 200, 11, "employees.csv", None)
    assert (got[2]["attempts"], got[2]["file_id"], got[2]["file_name"]) == (3, 12, None)
    assert got[3]["attempts"] == 4 and got[3]["status"] == 503 and got[3]["file_id"] is None
    assert got[3]["error"] == (
        "Failed to download file from 'https://h.test/down' after 4 attempt(s). Last error: 503 Server Error"
    )
    assert got[4]["attempts"] == 0 and got[4]["error"] == "Invalid URL scheme: 'ftp://h.test/no'"
    assert got[5]["attempts"] == 4 and got[5]["status"] is None and got[5]["error"].endswith("Read timed out.")


def test_disposition_filename(spark):
    from rostercraft.sources.fetch import disposition_filename

    headers = ['attachment; filename="employees.csv"', "attachment; filename=roster.xlsx",
               "attachment;filename='r.xls'", 'attachment; filename="my roster.csv"',
               "attachment; filename*=UTF-8''r.csv", "inline"]
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    got = [r[0] for r in df.select(disposition_filename(F.col("h"))).collect()]
    assert got == ["employees.csv", "roster.xlsx", "r.xls", "my", None, None]


def test_replayed_batch_fetches_nothing_again(spark, tmp_path, monkeypatch):
    """A made-up batch that stops after its results are written, before it is done."""
    from rostercraft.streaming import fetch_stream

    fetches = []

    def counted(requests, recording):
        fetches.append(requests.count())
        return fetch(requests, recording)

    monkeypatch.setattr(fetch_stream.fetching, "fetch", counted)
    requests = spark.createDataFrame([(1, "http://h.test/a"), (2, "ftp://h.test/b")], REQ)
    answers = spark.createDataFrame([(1, 1, 200, None, None, None)], ATT)
    fetch_stream.fetch_batch(requests, 0, str(tmp_path), answers, None)
    fetch_stream.process_batch(requests, 0, str(tmp_path), answers, None)
    fetch_stream.process_batch(requests, 1, str(tmp_path), answers, None)
    assert fetches == [2, 0]
    assert fetch_stream.results(spark, str(tmp_path)).count() == 2
