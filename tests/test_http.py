"""Fetching a table of URLs, with a transport that answers from a dictionary; all URLs and answers are made up."""

from driftwood.sources.http import fetch_urls

ANSWERS = {
    "http://one.example/": (200, "body", None),
    "http://one.example/missing": (404, "not here", "HTTP 404"),
    "http://slow.example/": (None, None, "timeout: 2.5"),
}


def transport_factory():
    answers = dict(ANSWERS)

    def fetch(url, headers, timeout):
        assert headers == {"User-Agent": "test"} and timeout == 2.5
        return answers[url]

    return fetch


def test_fetch_urls(spark):
    urls = [*ANSWERS, None]
    frame = spark.createDataFrame(list(enumerate(urls)), "id int, url string").coalesce(1)
    fetched = fetch_urls(frame, headers={"User-Agent": "test"}, timeout=2.5, transport_factory=transport_factory, parallelism=3)
    assert fetched.columns == ["id", "url", "status", "body", "error"]
    assert fetched.rdd.getNumPartitions() == 3
    got = {r.id: (r.status, r.body, r.error) for r in fetched.collect()}
    assert got == {**dict(enumerate(ANSWERS.values())), 3: (None, None, "no url")}
