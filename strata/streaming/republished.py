"""Following the authority lists: each edition of a document is downloaded once.

Every run of the lists names every document, but few of them have changed.  A stream
over the raw authority lists picks the editions (a file name and its publication time)
that the raw table of documents does not hold yet, downloads those and appends them.
That table itself is the record of what was downloaded, so the order in which lists
arrive, repeated lists and restarts make no difference.

A document listed without a readable publication time cannot be recognised again; it is
downloaded once for every run that lists it so.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds, schemas
from strata.functions import json as js
from strata.plans.lookups import authority_elements
from strata.plans.raw_tables import raw_path, raw_schema, read_raw
from strata.sources.http import DOCUMENT_POLICY, WEB, RetryPolicy, fetch_documents
from strata.sources.tables import ensure_checkpoint_dir, make_folder, mounted_path
from strata.streaming.streams import StreamRun, finish, keep_all_progress, read_stream

TS = schemas.INGEST_TS
EDITION = ["file_url", "last_published", "unpublished_run"]


def _unpublished_run() -> Column:
    """The run that tells apart editions without a publication time."""
    return F.when(F.col("last_published").isNull(), F.col(TS)).alias("unpublished_run")


def listed_editions(responses: DataFrame) -> DataFrame:
    """One row per edition in ``responses``: ``EDITION``, the first run that lists it as
    ``ingest_timestamp``, and that run's ``authority_id``, ``authority_name`` and
    ``published`` (the publication time as written)."""
    record = F.from_json("__e", "LocalAuthorityId bigint, Name string, FileName string, LastPublishedDate string")
    rows = authority_elements(responses).where(js.is_object(F.col("__e"))).select(record.alias("r"), TS).where("r.FileName != ''")
    rows = rows.select(
        F.col("r.FileName").alias("file_url"),
        js.utc_stamp(F.col("r.LastPublishedDate")).alias("last_published"),
        F.struct(TS, F.col("r.LocalAuthorityId").alias("authority_id"), F.coalesce("r.Name", F.lit("")).alias("authority_name"), F.col("r.LastPublishedDate").alias("published")).alias("first"),
        TS,
    )
    return rows.groupBy("file_url", "last_published", _unpublished_run()).agg(F.min("first").alias("first")).select(*EDITION, "first.*")


def _held(editions: DataFrame, documents: DataFrame, how: str) -> DataFrame:
    """``editions`` that ``documents`` holds (``left_semi``) or lacks (``left_anti``)."""
    held = documents.select("file_url", "last_published", _unpublished_run()).alias("h")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"h.{c}")) for c in EDITION]
    return editions.alias("e").join(held, same, how)


@dataclass(frozen=True)
class EditionFiles:
    """The raw table of documents in the mounted folder ``path``, one file per edition.

    A file gets its name when it is complete, so readers never see half a document, and
    the name follows from the edition, so none is there twice."""

    path: str

    def _file(self, row: dict) -> str:
        edition = json.dumps([row["file_url"], *[at and at.timestamp() for at in (row["edition"], None if row["edition"] else row[TS])]])
        return f"part-{hashlib.sha256(edition.encode()).hexdigest()}.parquet"

    def holds(self, row: dict) -> bool:
        return os.path.exists(os.path.join(self.path, self._file(row)))

    def put(self, document: pa.RecordBatch) -> None:
        name = self._file(document.select(["file_url", "edition", TS]).to_pylist()[0])
        table = pa.table({c: document["edition" if c == "last_published" else c] for c in raw_schema(feeds.ESTABLISHMENTS).fieldNames()})
        unfinished = os.path.join(self.path, f"_{uuid.uuid4().hex}-{name}")
        pq.write_table(table, unfinished)
        os.replace(unfinished, os.path.join(self.path, name))


def download_editions(spark: SparkSession, responses: DataFrame, root: str, *, policy: RetryPolicy = DOCUMENT_POLICY, schemes: Sequence[str] = WEB) -> int:
    """Downloads the editions that ``responses`` list and the raw table of documents
    lacks, stamped with the first run that lists them; returns their number.

    Every document is in the table as soon as it is downloaded, so a failed or stopped run
    keeps what it finished.  On a mounted file system the tasks, one per core, write each
    document's file themselves.  Elsewhere only Spark can write, and only whole tasks: there
    are as many tasks as documents then, which takes several times as long.
    """
    ensure_checkpoint_dir(spark)
    path = raw_path(root, feeds.ESTABLISHMENTS)
    # Fixed before the first download: the table of documents grows meanwhile.
    due = _held(listed_editions(responses), read_raw(spark, root, feeds.ESTABLISHMENTS), "left_anti").checkpoint()
    count = due.count()
    if count:
        worklist = due.withColumn("edition", F.col("last_published")).withColumn("last_published", F.col("published"))
        folder = mounted_path(spark, path)
        if folder:
            make_folder(spark, path)
            docs = fetch_documents(worklist, policy, schemes=schemes, keep=[TS, "edition"], store=EditionFiles(folder))
            failure = docs.agg(F.min("failure")).first()[0]
            if failure:
                raise RuntimeError(failure)
        else:
            docs = fetch_documents(worklist, policy, count, schemes=schemes, keep=[TS, "edition"]).withColumn("last_published", F.col("edition"))
            table = docs.select(*raw_schema(feeds.ESTABLISHMENTS).fieldNames()).write.mode("append")
            table.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
    return count


def follow_authority_lists(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    *,
    policy: RetryPolicy = DOCUMENT_POLICY,
    schemes: Sequence[str] = WEB,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Downloads what the authority lists new since ``checkpoint`` name and the raw table
    of documents lacks.  ``documents`` in the run's metrics counts the downloads."""
    keep_all_progress(spark)
    downloads = []

    def download(batch: DataFrame, epoch_id: int) -> None:
        downloads.append(download_editions(spark, batch, root, policy=policy, schemes=schemes))

    lists = read_stream(spark, raw_path(root, feeds.AUTHORITIES), raw_schema(feeds.AUTHORITIES), max_files_per_trigger)
    query = lists.writeStream.foreachBatch(download).option("checkpointLocation", checkpoint).queryName("republished_documents").trigger(availableNow=True).start()
    run = finish(query)
    run.metrics["documents"] = sum(downloads)
    return run


def downloaded_editions(spark: SparkSession, root: str) -> DataFrame:
    """One row per downloaded edition: ``file_url``, ``last_published`` and
    ``first_listed``, the earliest run that lists it."""
    editions = listed_editions(read_raw(spark, root, feeds.AUTHORITIES))
    return _held(editions, read_raw(spark, root, feeds.ESTABLISHMENTS), "left_semi").select("file_url", "last_published", F.col(TS).alias("first_listed"))
