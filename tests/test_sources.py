"""Sources: the retry policy, endpoint reads, the document fetch and the manifest,
with ``file://`` URLs and a scripted transport; no server is started."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest

from strata import feeds
from strata.plans.lookups import manifest_entries_of
from strata.sources import http


class Scripted:
    """Answers with the given statuses in turn, then with ``body``; records headers.
    The responses are made up for the test."""

    def __init__(self, statuses, body=b"ok"):
        self.statuses = list(statuses)
        self.calls = []
        self.body = body

    def __call__(self, url, headers, timeout):
        self.calls.append(dict(headers))
        if len(self.calls) <= len(self.statuses):
            return http.Response(self.statuses[len(self.calls) - 1], b"")
        return http.Response(200, self.body, "utf-8")


def test_retry_then_success():
    t = Scripted([503, 429])
    body, attempts = http.fetch("https://x/y", http.RetryPolicy(backoff_factor=0, transport=t), http.API_HEADERS)
    assert (body, attempts) == ("ok", 3)
    assert t.calls[0] == {"Accept": "application/json", "x-api-version": "2"}


def test_gives_up_after_five_retries():
    t = Scripted([500] * 6)
    with pytest.raises(http.FetchError) as err:
        http.fetch("https://x/y", http.RetryPolicy(backoff_factor=0, transport=t))
    assert err.value.status == 500 and len(t.calls) == 6


def test_other_errors_fail_at_once():
    t = Scripted([404])
    with pytest.raises(http.FetchError):
        http.fetch("http://x/y", http.RetryPolicy(backoff_factor=0, transport=t))
    assert len(t.calls) == 1


def test_backoff_grows():
    p = http.RetryPolicy()
    assert [p.backoff(i) for i in (1, 2, 3)] == [0.0, 4.0, 8.0]


def test_charset_and_utf8_default():
    body = "Café".encode("latin-1")

    def t(url, headers, timeout):
        return http.Response(200, body, "latin-1")

    assert http.fetch("x", http.RetryPolicy(transport=t))[0] == "Café"


@pytest.mark.parametrize(
    ("body", "charset"),
    # The third body is broken on purpose: its last character is cut off.
    [("Tŷ Bwyta 🍴".encode(), None), (b"", "UTF-8"), ("Caffi Tŷ".encode()[:-1], "utf8"), ("Café".encode("latin-1"), "latin-1")],
)
def test_column_of_a_body_is_its_text(body, charset):
    response = http.Response(200, body, charset)
    assert response.column().to_pylist() == [response.text()] == [body.decode(charset or "utf-8", "replace")]


def test_endpoint_source_reads_whole_body(spark, tmp_path):
    payload = {"countries": [{"id": 1, "name": "A"}]}
    (tmp_path / "Countries").write_text(json.dumps(payload))
    df = http.read_endpoint(spark, feeds.COUNTRIES, f"file://{tmp_path}/Countries")
    rows = df.collect()
    assert len(rows) == 1 and json.loads(rows[0].raw) == payload
    assert "fhrs_countries" in http.register_sources(spark)


def test_document_fetch_carries_manifest_fields(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"d{i}.xml").write_text(f"<R>{i}</R>")
    work = spark.createDataFrame(
        [(i, f"A{i}", f"file://{tmp_path}/d{i}.xml", "2025-01-01T00:00:00.000") for i in range(3)],
        "authority_id bigint, authority_name string, file_url string, last_published string",
    )
    got = sorted(tuple(r) for r in http.fetch_documents(work, tasks=2, schemes=["file"]).collect())
    assert got == [(i, f"A{i}", f"file://{tmp_path}/d{i}.xml", "2025-01-01T00:00:00.000", f"<R>{i}</R>") for i in range(3)]


def test_missing_document_fails_the_scan(spark, tmp_path):
    work = spark.createDataFrame([(1, "A", f"file://{tmp_path}/none.xml", None)], "authority_id bigint, authority_name string, file_url string, last_published string")
    with pytest.raises(Exception):
        http.fetch_documents(work, http.RetryPolicy(backoff_factor=0, total=0), schemes=["file"]).collect()


def test_manifest_rules(spark):
    # Made-up authority lists covering missing, null and empty fields.
    body = json.dumps(
        {
            "authorities": [
                {"LocalAuthorityId": 1, "Name": "One", "FileName": "u1", "LastPublishedDate": "2025-01-03T22:30:37.131"},
                {"LocalAuthorityId": "2", "FileName": "u2", "LastPublishedDate": ""},
                {"LocalAuthorityId": 3, "Name": None, "FileName": "u3"},
                {"LocalAuthorityId": 4, "Name": "Four", "FileName": ""},
                {"LocalAuthorityId": 5, "Name": "Five", "FileName": None},
                {"LocalAuthorityId": 6, "Name": "Six"},
                {"Name": "Seven", "FileName": "u7", "LastPublishedDate": "2025-01-03T22:30:37"},
            ]
        }
    )
    older = json.dumps({"authorities": [{"LocalAuthorityId": 9, "FileName": "old"}]})
    df = spark.createDataFrame(
        [(body, "2025-01-02 00:00:00"), (older, "2025-01-01 00:00:00"), ('{"authorities": [', "2025-01-02 00:00:00")],
        "raw string, ingest_timestamp string",
    ).selectExpr("raw", "cast(ingest_timestamp as timestamp) as ingest_timestamp")
    got = sorted((tuple(r) for r in manifest_entries_of(df).collect()), key=lambda r: r[2])
    import datetime as dt

    assert got == [
        (1, "One", "u1", dt.datetime(2025, 1, 3, 22, 30, 37, 131000)),
        (None, "", "u2", None),
        (3, None, "u3", None),
        (None, "Seven", "u7", None),
    ]


def test_listed_local_files_are_refused(spark, tmp_path):
    (tmp_path / "d.xml").write_text("<R/>")
    work = spark.createDataFrame([(1, "A", f"file://{tmp_path}/d.xml", None)], "authority_id bigint, authority_name string, file_url string, last_published string")
    assert http.fetch_documents(work).rdd.getNumPartitions() > 1
    with pytest.raises(Exception, match="only http, https URLs"):
        http.fetch_documents(work).collect()


def test_documents_of_the_authority_list_as_a_source(spark, tmp_path):
    for i in range(2):
        (tmp_path / f"d{i}.xml").write_text(f"<R>{i}</R>")
    # Invented authorities; the last lists no document.
    listed = [{"LocalAuthorityId": i, "FileName": f"file://{tmp_path}/d{i}.xml"} for i in range(2)] + [{"LocalAuthorityId": 9, "FileName": ""}]
    (tmp_path / "Authorities").write_text(json.dumps({"authorities": listed}))
    assert "fhrs_establishments" in http.register_sources(spark)
    source = spark.read.format("fhrs_establishments").options(url=f"file://{tmp_path}/Authorities", schemes="file")
    docs = source.load()
    assert sorted((r.authority_id, r.authority_name, r.last_published, r.raw) for r in docs.collect()) == [(0, "", "", "<R>0</R>"), (1, "", "", "<R>1</R>")]
    (tmp_path / "Authorities").write_text("{}")  # without its array, the list names nothing
    assert source.load().count() == 0


def test_a_task_holds_one_fetched_body_at_a_time():
    size, n = 4 << 20, 20
    # Made-up documents of one repeated letter.
    policy = http.RetryPolicy(transport=lambda url, headers, timeout: http.Response(200, b"x" * size))
    listed = pa.RecordBatch.from_pylist([{"authority_id": i, "authority_name": "", "file_url": f"https://x.example/{i}", "last_published": ""} for i in range(n)])
    tracemalloc.start()
    try:
        fetched = sum(batch.num_rows for batch in http._fetch_batches(policy, False, http.WEB, [])(iter([listed])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert fetched == n and peak < 5 * size


def test_fetched_documents_are_not_copied_into_strings():
    # A made-up document; as a string it takes two bytes a letter, as Welsh needs.
    body = b"x" * (4 << 20) + "ŵ".encode()
    policy = http.RetryPolicy(transport=lambda url, headers, timeout: http.Response(200, body))
    listed = pa.RecordBatch.from_pylist([{"authority_id": i, "authority_name": "", "file_url": f"https://x.example/{i}", "last_published": ""} for i in range(3)])
    tracemalloc.start()
    try:
        rows = sum(batch.num_rows for batch in http._fetch_batches(policy, False, http.WEB, [])(iter([listed])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 3 and peak < len(body)
