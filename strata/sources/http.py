"""Fetching the feeds: endpoint sources, the document fetch and the retry policy.

* ``FeedDataSource`` - a Python data source reading one API endpoint as a
  one-row DataFrame holding the whole unparsed body, and
  ``EstablishmentsSource``, one row per document that the authority list names.
  ``register_sources`` registers one source per feed under ``fhrs_<entity>``.
* ``fetch_documents`` - downloads the documents of a work list (one row per
  listed file) in parallel: the work list is spread over tasks and each task
  fetches its rows with one connection policy, inside ``mapInArrow``.  The
  manifest never passes through the driver.
* ``RetryPolicy`` - retries 429, 500, 502, 503 and 504 responses and connection
  failures up to ``total`` times with exponential backoff, on every scheme; any
  other HTTP error fails the task, and so the scan.

Listed documents are fetched over ``http`` and ``https`` only, unless the caller
allows other schemes: a manifest must not make a worker copy its local files.
Bodies are decoded with the charset the response declares, else UTF-8.
"""

from __future__ import annotations

import codecs
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata import feeds, schemas

# Headers the ratings API expects on endpoint calls (not on document downloads).
API_HEADERS = {"Accept": "application/json", "x-api-version": "2"}
RETRY_STATUSES = (429, 500, 502, 503, 504)
WEB = ("http", "https")


class FetchError(RuntimeError):
    """A fetch that failed for good: a non-retryable status, or retries exhausted."""

    def __init__(self, url: str, status: int | None, message: str):
        super().__init__(f"{url}: {message}")
        self.url = url
        self.status = status


@dataclass(frozen=True)
class Response:
    status: int
    body: bytes
    charset: str | None = None

    def text(self) -> str:
        return self.body.decode(self.charset or "utf-8", errors="replace")

    def column(self) -> pa.Array:
        """``text`` as a column of one row.  A body in UTF-8 becomes the column as it is:
        strings of documents need several times the memory, and leave gaps in it that
        make a long-lived worker grow with every document."""
        if codecs.lookup(self.charset or "utf-8").name == "utf-8":
            ends = pa.array([0, len(self.body)], pa.int32()).buffers()[1]
            column = pa.StringArray.from_buffers(1, ends, pa.py_buffer(self.body))
            try:
                column.validate(full=True)
                return column
            except pa.ArrowInvalid:  # bytes that are not UTF-8 are replaced
                pass
        return pa.array([self.text()], pa.string())


def urllib_transport(url: str, headers: dict, timeout: float) -> Response:
    """Plain standard-library transport; HTTP errors become responses."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as r:
            charset = r.headers.get_content_charset() if hasattr(r, "headers") and r.headers else None
            return Response(getattr(r, "status", None) or 200, r.read(), charset)
    except urllib.error.HTTPError as e:
        return Response(e.code, e.read() or b"", None)


@dataclass(frozen=True)
class RetryPolicy:
    """How a fetch is retried.  ``transport`` must be picklable: tasks carry it."""

    total: int = 5
    backoff_factor: float = 2.0
    statuses: tuple[int, ...] = RETRY_STATUSES
    timeout: float = 30.0
    transport: Callable[[str, dict, float], Response] = field(default=urllib_transport)

    def backoff(self, retry: int) -> float:
        """Seconds to wait before retry number ``retry`` (1-based)."""
        return 0.0 if retry <= 1 else self.backoff_factor * (2 ** (retry - 1))


# Documents are far larger than endpoint responses.
DOCUMENT_POLICY = RetryPolicy(timeout=120.0)


def fetch_listed(url: str, policy: RetryPolicy, schemes: Sequence[str] = WEB) -> tuple[Response, int]:
    """``respond`` for a URL taken from a manifest: only ``schemes`` are followed."""
    if urlsplit(url).scheme not in schemes:
        raise FetchError(url, None, f"only {', '.join(schemes)} URLs are fetched")
    return respond(url, policy)


def fetch(url: str, policy: RetryPolicy, headers: dict | None = None) -> tuple[str, int]:
    """(body text, attempts) of ``url`` under ``policy``."""
    response, attempts = respond(url, policy, headers)
    return response.text(), attempts


def respond(url: str, policy: RetryPolicy, headers: dict | None = None) -> tuple[Response, int]:
    """(successful response, attempts) of ``url`` under ``policy``."""
    headers = headers or {}
    attempt = 0
    while True:
        attempt += 1
        try:
            resp = policy.transport(url, headers, policy.timeout)
        except (urllib.error.URLError, OSError) as e:
            resp, error = None, str(e)
        if resp is not None and 200 <= resp.status < 300:
            return resp, attempt
        if resp is not None and resp.status not in policy.statuses:
            raise FetchError(url, resp.status, f"HTTP {resp.status}")
        if attempt > policy.total:
            status = resp.status if resp is not None else None
            raise FetchError(url, status, f"gave up after {attempt} attempts ({status or error})")
        time.sleep(policy.backoff(attempt))


# --------------------------------------------------------------------------
# Endpoint sources
# --------------------------------------------------------------------------


class _EndpointReader(DataSourceReader):
    def __init__(self, url: str, policy: RetryPolicy):
        self.url = url
        self.policy = policy

    def read(self, partition):
        body, _ = fetch(self.url, self.policy, API_HEADERS)
        yield (body,)


class FeedDataSource(DataSource):
    """One API endpoint as a one-row DataFrame (``raw``).

    Options: ``url`` (default: the feed's endpoint), ``timeout``, ``retries``,
    ``backoff``.
    """

    feed: feeds.Feed = feeds.COUNTRIES

    @classmethod
    def name(cls) -> str:
        return cls.feed.source_name

    def schema(self):
        return schemas.ENDPOINT_SOURCE

    def policy(self, default: RetryPolicy = RetryPolicy()) -> RetryPolicy:
        return RetryPolicy(
            total=int(self.options.get("retries", default.total)),
            backoff_factor=float(self.options.get("backoff", default.backoff_factor)),
            timeout=float(self.options.get("timeout", default.timeout)),
        )

    def reader(self, schema):
        return _EndpointReader(self.options.get("url", self.feed.url), self.policy())


class _DocumentsReader(DataSourceReader):
    def __init__(self, url: str, endpoint_policy: RetryPolicy, policy: RetryPolicy, schemes: Sequence[str]):
        self.url, self.endpoint_policy, self.policy, self.schemes = url, endpoint_policy, policy, schemes

    def partitions(self):
        # One small record per authority, and one task per document.
        listed = json.loads(fetch(self.url, self.endpoint_policy, API_HEADERS)[0]).get("authorities", [])
        rows = [(a.get("LocalAuthorityId"), a.get("Name", ""), a.get("FileName"), a.get("LastPublishedDate") or "") for a in listed]
        return [InputPartition(row) for row in rows if row[2]]

    def read(self, partition):
        if partition is not None:  # Spark asks once when nothing is listed
            yield (*partition.value, fetch_listed(partition.value[2], self.policy, self.schemes)[0].text())


class EstablishmentsSource(FeedDataSource):
    """The documents that the authority list names: manifest fields and ``raw``.

    Options: those of the endpoint sources, where ``url`` is the authority list's, and
    ``schemes``, the URL schemes that listed documents may use (``http,https``).
    """

    feed = feeds.ESTABLISHMENTS

    def schema(self):
        return schemas.DOCUMENT_SOURCE

    def reader(self, schema):
        schemes = tuple(self.options.get("schemes", ",".join(WEB)).split(","))
        return _DocumentsReader(self.options.get("url", self.feed.url), self.policy(), self.policy(DOCUMENT_POLICY), schemes)


def source_class(feed: feeds.Feed) -> type[FeedDataSource]:
    """The data source class of ``feed``, registered as ``fhrs_<entity>``."""
    return type(f"{feed.name.title().replace('_', '')}Source", (FeedDataSource,), {"feed": feed})


SOURCES = {feed.name: source_class(feed) for feed in feeds.ALL_FEEDS if feed.format == "json"}
SOURCES[feeds.ESTABLISHMENTS.name] = EstablishmentsSource


def register_sources(spark: SparkSession) -> list[str]:
    """Registers every feed's source; returns their format names."""
    for cls in SOURCES.values():
        spark.dataSource.register(cls)
    return [cls.name() for cls in SOURCES.values()]


def read_endpoint(spark: SparkSession, feed: feeds.Feed, url: str | None = None, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """The endpoint's whole response body as one row (``raw``), with the retries,
    backoff and timeout of ``policy``."""
    register_sources(spark)
    reader = spark.read.format(feed.source_name).options(retries=policy.total, backoff=policy.backoff_factor, timeout=policy.timeout)
    if url:
        reader = reader.option("url", url)
    return reader.load()


# --------------------------------------------------------------------------
# The document fetch
# --------------------------------------------------------------------------

FETCHED = schemas.DOCUMENT_SOURCE
_ARROW_FETCHED = pa.schema(
    [
        ("authority_id", pa.int64()),
        ("authority_name", pa.string()),
        ("file_url", pa.string()),
        ("last_published", pa.string()),
        ("raw", pa.string()),
    ]
)


class DocumentStore(Protocol):
    """Where tasks put each document as soon as it is fetched.  Must be picklable."""

    def holds(self, row: dict) -> bool:
        """True when the document of this work-list row was put here before."""

    def put(self, document: pa.RecordBatch) -> None:
        """Keeps a fetched document, given as one row, for good."""


def _fetch_batches(policy: RetryPolicy, with_attempts: bool, schemes: Sequence[str], keep: Sequence[str], store: DocumentStore | None = None):
    more = [pa.field("attempts", pa.int32())] if with_attempts else []
    more += [pa.field("failure", pa.string())] if store is not None else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*_ARROW_FETCHED, *[batch.schema.field(c) for c in keep], *more])
            for row in batch.to_pylist():
                if store is not None and store.holds(row):
                    continue
                try:
                    response, attempts = fetch_listed(row["file_url"], policy, schemes)
                except FetchError as e:
                    if store is None:
                        raise
                    yield pa.RecordBatch.from_pylist([row | {"failure": str(e)}], schema=schema)
                    return
                # One document per output batch, and none kept in the listed rows: a task
                # holds one body at a time.
                listed = pa.RecordBatch.from_pylist([row | {"attempts": attempts}], schema=schema)
                fetched = listed.set_column(schema.get_field_index("raw"), schema.field("raw"), response.column())
                del response
                if store is not None:
                    store.put(fetched)
                    fetched = listed
                yield fetched
                del fetched
                # Arrow keeps freed memory for itself, and a worker lives on after its task.
                pa.default_memory_pool().release_unused()

    return run


def fetch_documents(
    worklist: DataFrame,
    policy: RetryPolicy = DOCUMENT_POLICY,
    tasks: int | None = None,
    with_attempts: bool = False,
    schemes: Sequence[str] = WEB,
    keep: Sequence[str] = (),
    store: DocumentStore | None = None,
) -> DataFrame:
    """Downloads every listed document: one output row per work-list row.

    ``worklist`` has ``authority_id``, ``authority_name``, ``file_url`` and
    ``last_published`` (as text); ``tasks`` sets the number of parallel
    downloads, and so the load on the publisher (default: one per core of the
    cluster).  A URL of a scheme other than ``schemes`` fails the job.  The rows also carry
    the work list's columns ``keep`` and, with ``with_attempts``, how many attempts each
    download took.

    With ``store``, each document goes there as soon as it is fetched, and its row comes
    without ``raw``.  Documents that the store holds, as after a task that was lost half-way,
    are neither fetched again nor returned.  A download that fails for good then ends its
    own task only, with a row that says why in ``failure``: the others go on.
    """
    work = worklist.select(
        F.col("authority_id").cast("bigint"),
        F.col("authority_name").cast("string"),
        F.col("file_url").cast("string"),
        F.col("last_published").cast("string"),
        *keep,
    )
    work = work.repartition(tasks or worklist.sparkSession.sparkContext.defaultParallelism)
    more = [T.StructField("attempts", T.IntegerType())] if with_attempts else []
    more += [T.StructField("failure", T.StringType())] if store is not None else []
    out = T.StructType(FETCHED.fields + [work.schema[c] for c in keep] + more)
    return work.mapInArrow(_fetch_batches(policy, with_attempts, schemes, keep, store), out)
