"""Ingest: fetch every endpoint and every listed document, stamp the run once,
and append the responses to the raw tables.

Every entity has a raw table of its own (see ``raw_tables``).  A rerun appends again;
history downstream is unchanged by a repeated snapshot.

The authority list is fetched once per run and serves both as the authority
feed and as the manifest of documents, so the two cannot disagree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds, schemas
from strata.functions import json as js
from strata.plans.lookups import manifest_entries_of
from strata.plans.raw_tables import append_lookups, append_responses, read_raw
from strata.sources.http import DOCUMENT_POLICY, WEB, RetryPolicy, fetch_documents, read_endpoint

TS = schemas.INGEST_TS


def ingest_all(
    spark: SparkSession,
    root: str,
    *,
    api_root: str = feeds.API_ROOT,
    at: dt.datetime | None = None,
    policy: RetryPolicy = RetryPolicy(),
    document_policy: RetryPolicy = DOCUMENT_POLICY,
    tasks: int | None = None,
    schemes: Sequence[str] = WEB,
) -> DataFrame:
    """Runs one fetch and returns (entity, rows) appended per raw table.

    Endpoints are read under ``policy`` and documents under ``document_policy``;
    ``tasks`` and ``schemes`` are those of ``fetch_documents``.
    """
    run_at = F.lit(at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    stamp = run_at.alias(TS)

    authorities = read_endpoint(spark, feeds.AUTHORITIES, f"{api_root}/{feeds.AUTHORITIES.path}", policy)
    append_responses(authorities.select("raw", stamp), root, feeds.AUTHORITIES)
    this_run = read_raw(spark, root, feeds.AUTHORITIES).where(F.col(TS) == run_at)

    lookups = None
    for feed in feeds.LOOKUP_FEEDS:
        one = read_endpoint(spark, feed, f"{api_root}/{feed.path}", policy).select(F.lit(feed.name).alias("endpoint"), "raw", stamp)
        lookups = one if lookups is None else lookups.unionByName(one)
    append_lookups(lookups, root)

    worklist = manifest_entries_of(this_run, parse_published=False)
    docs = fetch_documents(worklist, document_policy, tasks, schemes=schemes)
    files = docs.select(
        stamp,
        "authority_id",
        "authority_name",
        "file_url",
        js.utc_stamp(F.col("last_published")).alias("last_published"),
        "raw",
    )
    append_responses(files, root, feeds.ESTABLISHMENTS)

    counts = [(feed.name, read_raw(spark, root, feed).where(F.col(TS) == run_at).count()) for feed in feeds.ALL_FEEDS]
    return spark.createDataFrame(counts, "entity string, rows bigint")
