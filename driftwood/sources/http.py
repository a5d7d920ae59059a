"""Fetch a table of URLs over HTTP: one status, body and error per row.

The fetch runs in Spark tasks (``mapInPandas``): each task opens one HTTP session and works through
its Arrow batches of URLs, so the work spreads over executors and connections are reused. Failures
never fail the job; they are reported per row (``status`` NULL on timeout or connection error,
non-2xx statuses kept with their body, ``error`` holding the reason).

The transport is injectable: a callable ``(url, headers, timeout) -> (status, body, error)``. Tests
and replays pass their own; the default uses ``requests`` when installed, else ``urllib``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str, Mapping[str, str], float], tuple]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def default_transport_factory() -> Transport:
    """One HTTP session per task; status checks are left to the caller (4xx/5xx are not errors here)."""
    try:
        import requests

        session = requests.Session()

        def fetch(url, headers, timeout):
            try:
                resp = session.get(url, headers=dict(headers), timeout=timeout)
                err = None if resp.ok else f"HTTP {resp.status_code}"
                return resp.status_code, resp.text, err
            except requests.Timeout as exc:
                return None, None, f"timeout: {exc}"
            except requests.RequestException as exc:
                return None, None, f"{type(exc).__name__}: {exc}"

        return fetch
    except ImportError:
        import urllib.error
        import urllib.request

        def fetch(url, headers, timeout):
            req = urllib.request.Request(url, headers=dict(headers))
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as exc:
                return exc.code, exc.read().decode("utf-8", errors="replace"), f"HTTP {exc.code}"
            except Exception as exc:
                return None, None, f"{type(exc).__name__}: {exc}"

        return fetch


def fetch_urls(
    df: DataFrame,
    url_col: str = "url",
    headers: Mapping[str, str] | None = None,
    timeout: float = 15.0,
    transport_factory: Callable[[], Transport] | None = None,
    context_cols: tuple[str, ...] = (),
    parallelism: int | None = None,
) -> DataFrame:
    """Add ``status``, ``body`` and ``error`` to every row of ``df`` by fetching ``url_col``.

    ``context_cols`` are passed to the transport as keyword arguments, row by row (for example a
    replay transport reading a recorded response that was joined onto each URL). ``parallelism`` deals the
    URLs out to so many tasks first: fetching waits for servers, so even a small table gains from many.
    A NULL URL is not fetched and gets an error.
    """
    headers = dict(headers or {"User-Agent": "driftwood/0.1"})
    factory = transport_factory or default_transport_factory
    keep = [f.name for f in df.schema.fields if f.name not in context_cols]
    out_schema = T.StructType([df.schema[c] for c in keep] + list(FETCH_SCHEMA.fields))

    def run(batches):
        fetch = factory()
        for pdf in batches:
            contexts = pdf[list(context_cols)].to_dict("records") if context_cols else [{}] * len(pdf)
            results = [
                fetch(u, headers, timeout, **ctx) if u is not None else (None, None, "no url")
                for u, ctx in zip(pdf[url_col], contexts)
            ]
            pdf = pdf.copy()
            pdf["status"] = [r[0] for r in results]
            pdf["body"] = [r[1] for r in results]
            pdf["error"] = [r[2] for r in results]
            pdf["status"] = pdf["status"].astype("Int32")
            yield pdf.drop(columns=[c for c in context_cols if c not in keep])

    return (df.repartition(parallelism) if parallelism else df).mapInPandas(run, out_schema)
