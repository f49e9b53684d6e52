"""Jobs over the JSON feeds: authorities, lookups and their links to establishments.

Authority and lookup responses are small next to the establishment data; every
join of them onto establishment rows goes through ``bounded`` (a broadcast
behind a size check), and never the other way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import feeds, schemas
from strata.functions import json as js
from strata.functions import text, xml
from strata.operators.broadcast import bounded
from strata.operators.history import latest_rows, scd2_history
from strata.plans import observations as obs_jobs
from strata.sources.tables import VersionedTable, read_table, run_folder, write_parquet

TS = schemas.INGEST_TS
AUTHORITY_KEY = "authorities"


def load_authority_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "authority_responses")


def load_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_responses")


def latest_responses(df: DataFrame) -> DataFrame:
    """Rows carrying the greatest stamp of the table (several may share it)."""
    newest = df.agg(F.max(TS).alias("__t"))
    return df.join(F.broadcast(newest), F.col(TS) == F.col("__t")).drop("__t")


# --------------------------------------------------------------------------
# Bronze records of each feed
# --------------------------------------------------------------------------


def feed_records(raw: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Bronze rows of a JSON feed: its record fields and ``ingest_timestamp``.

    ``raw`` is either the feed's own raw table or the shared lookup table, whose
    ``endpoint`` column selects the feed's responses.
    """
    if "endpoint" in raw.columns:
        raw = raw.where(F.col("endpoint") == feed.name)
    return js.shred_json(raw, feed.record_path[0], feed.schema, keep=[TS])


def authority_records(responses: DataFrame) -> DataFrame:
    """Bronze authority rows, as the authority feed shreds them."""
    return feed_records(responses, feeds.AUTHORITIES)


def object_elements(raw: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Every object element of the feed's arrays, parsed one by one (reports that
    read "the elements of the array" keep the good elements of a mixed array)."""
    if "endpoint" in raw.columns:
        raw = raw.where(F.col("endpoint") == feed.name)
    return js.object_records(raw, feed.record_path[0], feed.schema, keep=[TS])


def authority_elements(responses: DataFrame) -> DataFrame:
    """One row per element of each response's authority array: ``__e`` (JSON text) and the stamp."""
    return responses.select(F.explode(js.elements(F.col("raw"), AUTHORITY_KEY)).alias("__e"), TS)


def authority_history_of(responses: DataFrame) -> DataFrame:
    """Type 2 history of authority records, one row per version."""
    return scd2_history(authority_records(responses), [feeds.AUTHORITIES.key], TS)


def authority_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the silver authority history and reads it back."""
    history = authority_history_of(load_authority_responses(spark, folder))
    table = VersionedTable(
        spark,
        f"{run_folder(spark, 'authority_history')}/silver_authorities",
        schemas.with_interval(schemas.AUTHORITY),
    )
    table.write(history)
    return table.read()


# --------------------------------------------------------------------------
# The manifest: which documents to fetch
# --------------------------------------------------------------------------


def manifest_entries_of(responses: DataFrame, parse_published: bool = True) -> DataFrame:
    """Work list of the newest authority responses: one row per listed file.

    ``last_published`` is the UTC timestamp of ``LastPublishedDate``, or its
    text as published when ``parse_published`` is false.
    """
    e = authority_elements(latest_responses(responses)).where(js.is_object(F.col("__e")))
    f = F.from_json(
        F.col("__e"),
        "LocalAuthorityId bigint, Name string, FileName string, LastPublishedDate string",
    ).alias("__r")
    rows = e.select("__e", f)
    name = F.when(js.has_key(F.col("__e"), "Name"), F.col("__r.Name")).otherwise(F.lit(""))
    return rows.where(F.col("__r.FileName").isNotNull() & (F.col("__r.FileName") != "")).select(
        F.col("__r.LocalAuthorityId").alias("authority_id"),
        name.alias("authority_name"),
        F.col("__r.FileName").alias("file_url"),
        (js.utc_stamp(F.col("__r.LastPublishedDate")) if parse_published else F.col("__r.LastPublishedDate")).alias(
            "last_published"
        ),
    )


def _url_candidates(url):
    """Listed names a fetched URL can match: the URL itself and each prefix ending
    before a '?' (a listed file served in pages carries ``?page=N``)."""
    parts = F.split(url, r"\?")
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, 1, i), "?"))
    return F.array_distinct(F.concat(F.array(url), prefixes))


def listed_files(responses: DataFrame) -> DataFrame:
    """(stamp, FileName, LocalAuthorityId, EstablishmentCount, LastPublishedDate) of every
    listed record with a non-empty file name."""
    recs = object_elements(responses, feeds.AUTHORITIES)
    return recs.where(F.col("FileName").isNotNull() & (F.col("FileName") != ""))


def documents_to_refetch_of(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files republished after the stored copy, or with either time unknown."""
    listed = listed_files(latest_responses(responses)).select(
        F.col("FileName").alias("file_url"), js.utc_stamp(F.col("LastPublishedDate")).alias("published")
    )
    stored = files.select(F.explode(_url_candidates(F.col("file_url"))).alias("file_url"), "last_published")
    stored = stored.groupBy("file_url").agg(F.max("last_published").alias("stored"))
    joined = listed.join(stored, "file_url", "left")
    due = F.col("published").isNull() | F.col("stored").isNull() | (F.col("published") > F.col("stored"))
    return joined.where(due).select("file_url", "published", "stored").distinct()


def manifest_coverage_of(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Per fetch run: listed, fetched, listed-but-missing and fetched-but-unlisted files."""
    listed = listed_files(responses).select(TS, F.col("FileName").alias("u")).distinct()
    fetched = files.select(TS, "file_url").distinct()
    cand = fetched.select(TS, "file_url", F.explode(_url_candidates(F.col("file_url"))).alias("u"))
    hits = cand.join(listed, [TS, "u"])
    found = hits.select(TS, "u").distinct().withColumn("__found", F.lit(True))
    matched = hits.select(TS, "file_url").distinct().withColumn("__matched", F.lit(True))
    listed_n = listed.join(found, [TS, "u"], "left").groupBy(TS).agg(
        F.count(F.lit(1)).alias("listed"), F.count(F.when(F.col("__found").isNull(), 1)).cast("bigint").alias("missing")
    )
    fetched_n = fetched.join(matched, [TS, "file_url"], "left").groupBy(TS).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count(F.when(F.col("__matched").isNull(), 1)).cast("bigint").alias("unlisted"),
    )
    runs = responses.select(TS).distinct().join(files.select(TS).distinct(), TS)
    out = runs.join(listed_n, TS, "left").join(fetched_n, TS, "left")
    return out.select(
        TS, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["listed", "fetched", "missing", "unlisted"]]
    )


def authority_reconciliation_of(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Declared establishment counts against records in the latest fetched documents."""
    latest = latest_responses(responses)
    auth = listed_files(latest).where(F.col("LocalAuthorityId").isNotNull())
    auth = auth.groupBy(F.col("LocalAuthorityId").cast("bigint").alias("authority_id"), "FileName", TS).agg(
        F.max("EstablishmentCount").cast("bigint").alias("declared")
    )
    stamp = latest.agg(F.max(TS).alias(TS))
    # Repeated rows count once.  They are told by the body's digest, worked out with its
    # records where the document lies: no body is shuffled.
    told = [c for c in files.columns if c != "raw"]
    docs = files.join(F.broadcast(stamp), TS).select(
        *told, F.sha2(F.col("raw"), 256).alias("__digest"), xml.document_status(F.col("raw"))["records"].alias("__records")
    )
    docs = docs.distinct().select(F.explode(_url_candidates(F.col("file_url"))).alias("FileName"), "__records")
    per_file = docs.groupBy("FileName").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("__records").cast("bigint").alias("records")
    )
    out = auth.join(per_file, "FileName", "left").groupBy("authority_id").agg(
        F.max("declared").alias("declared"),
        F.sum(F.coalesce("documents", F.lit(0))).cast("bigint").alias("documents"),
        F.sum(F.coalesce("records", F.lit(0))).cast("bigint").alias("records"),
    )
    return out.select("authority_id", "declared", "documents", "records", (F.col("records") - F.col("declared")).alias("difference"))


def authority_publication_history_of(responses: DataFrame) -> DataFrame:
    """Each authority's published-file time per fetch, flagged when it moved."""
    e = authority_elements(responses).where(js.is_object(F.col("__e")))
    rows = e.select(
        js.integer_member(F.col("__e"), "LocalAuthorityId").alias("authority_id"),
        TS,
        js.utc_stamp(F.get_json_object("__e", "$.LastPublishedDate")).alias("last_published"),
    ).where(F.col("authority_id").isNotNull())
    per = rows.groupBy("authority_id", TS).agg(F.max("last_published").alias("last_published"))
    w = Window.partitionBy("authority_id").orderBy(TS)
    prev_stamp = F.lag(TS).over(w)
    prev = F.lag("last_published").over(w)
    return per.select(
        "authority_id", TS, "last_published", (prev_stamp.isNull() | ~F.col("last_published").eqNullSafe(prev)).alias("changed")
    )


# --------------------------------------------------------------------------
# Linking establishments to the lookups
# --------------------------------------------------------------------------


def current_lookup(raw: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Per non-null key, the element of the feed's latest stamp (greatest tuple on ties)."""
    recs = object_elements(raw, feed)
    return latest_rows(recs, [feed.key], TS, feed.tracked)


def ratings_by_region_of(obs: DataFrame, responses: DataFrame) -> DataFrame:
    """Current establishments per (region, rating value), linked by authority name."""
    auth = current_lookup(responses, feeds.AUTHORITIES)
    by_name = auth.where(F.col("Name").isNotNull()).groupBy("Name").agg(
        F.max(F.struct("LocalAuthorityId", "RegionName")).alias("__a")
    )
    by_name = bounded(by_name.select(F.col("Name").alias("LocalAuthorityName"), F.col("__a.RegionName").alias("RegionName")))
    cur = obs_jobs.current_state_of(obs)
    return cur.join(by_name, "LocalAuthorityName", "left").groupBy("RegionName", "RatingValue").agg(
        F.count(F.lit(1)).alias("establishments")
    )


def business_type_validation_of(obs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Current business type names missing from the current business type lookup."""
    names = current_lookup(lookups, feeds.BUSINESS_TYPES).where(F.col("BusinessTypeName").isNotNull())
    names = bounded(names.select(F.col("BusinessTypeName").alias("__n")).distinct())
    used = obs_jobs.current_state_of(obs).where(F.col("BusinessType").isNotNull()).groupBy("BusinessType").agg(
        F.count(F.lit(1)).alias("establishments")
    )
    unknown = used.join(names, F.col("BusinessType") == F.col("__n"), "left_anti")
    near = unknown.join(names, text.folded(F.col("BusinessType")) == text.folded(F.col("__n")), "left")
    return near.groupBy("BusinessType", "establishments").agg(F.min("__n").alias("near_match"))


def unmatched_authority_names_of(obs: DataFrame, responses: DataFrame) -> DataFrame:
    """Authority names on establishment rows that no authority record carries."""
    names = object_elements(responses, feeds.AUTHORITIES).where(F.col("Name").isNotNull()).select(F.col("Name").alias("__n")).distinct()
    names = bounded(names)
    used = obs.where(F.col("LocalAuthorityName").isNotNull()).groupBy("LocalAuthorityName").agg(
        F.count(F.lit(1)).alias("rows")
    )
    unknown = used.join(names, F.col("LocalAuthorityName") == F.col("__n"), "left_anti")
    near = unknown.join(names, text.folded(F.col("LocalAuthorityName")) == text.folded(F.col("__n")), "left")
    return near.groupBy("LocalAuthorityName", "rows").agg(F.min("__n").alias("suggestion"))


def valid_rating_names(lookups: DataFrame) -> DataFrame:
    """Every rating name any valid ratings response published."""
    recs = object_elements(lookups, feeds.RATINGS)
    return recs.where(F.col("ratingName").isNotNull()).select(F.col("ratingName").alias("__n")).distinct()


def rating_value_validation_of(obs: DataFrame, lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) of bronze observations."""
    names = bounded(valid_rating_names(lookups))
    tagged = obs.join(names, F.col("RatingValue") == F.col("__n"), "left")
    reason = F.when(F.col("RatingValue").isNull(), "null").when(F.col("__n").isNull(), "unknown")
    tagged = tagged.withColumn("reason", reason).drop("__n")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def enriched_current_establishments_of(obs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Current establishments with business type ids, rating keys and scheme names."""
    bt = current_lookup(lookups, feeds.BUSINESS_TYPES).groupBy(F.col("BusinessTypeName").alias("BusinessType")).agg(
        F.min("BusinessTypeId").alias("BusinessTypeId")
    )
    rt = current_lookup(lookups, feeds.RATINGS).groupBy(F.col("ratingName").alias("RatingValue")).agg(
        F.min(F.struct("ratingId", "ratingKey")).alias("__r")
    )
    st = current_lookup(lookups, feeds.SCHEME_TYPES).groupBy(F.col("schemeTypeKey").alias("SchemeType")).agg(
        F.min(F.struct("schemeTypeid", "schemeTypeName")).alias("__s")
    )
    cur = obs_jobs.current_state_of(obs)
    out = (
        cur.join(bounded(bt), "BusinessType", "left")
        .join(bounded(rt), "RatingValue", "left")
        .join(bounded(st), "SchemeType", "left")
    )
    return out.select(
        "FHRSID",
        "BusinessName",
        "BusinessType",
        "BusinessTypeId",
        "RatingValue",
        F.col("__r.ratingKey").alias("ratingKey"),
        "SchemeType",
        F.col("__s.schemeTypeName").alias("schemeTypeName"),
        "LocalAuthorityName",
    )


# Record key of each lookup endpoint.
LOOKUP_KEYS = {f.name: (f.record_path[0], f.key) for f in feeds.LOOKUP_FEEDS}


def lookup_snapshot_diff_of(lookups: DataFrame) -> DataFrame:
    """Per endpoint, each valid response against the previous one: keys added,
    removed and changed (a different set of record contents)."""
    parts = []
    for endpoint, (array_key, key) in LOOKUP_KEYS.items():
        rows = lookups.where((F.col("endpoint") == endpoint) & js.valid_json(F.col("raw")))
        e = rows.select(F.lit(endpoint).alias("endpoint"), TS, F.explode(js.elements(F.col("raw"), array_key)).alias("__e"))
        e = e.where(js.is_object(F.col("__e"))).select(
            "endpoint", TS, js.integer_member(F.col("__e"), key).alias("__k"), js.canonical(F.col("__e")).alias("__c")
        )
        stamps = rows.select(F.lit(endpoint).alias("endpoint"), TS).distinct()
        parts.append((e.where(F.col("__k").isNotNull()), stamps))
    recs = parts[0][0]
    stamps = parts[0][1]
    for r, s in parts[1:]:
        recs = recs.unionByName(r)
        stamps = stamps.unionByName(s)
    sets = recs.groupBy("endpoint", TS, "__k").agg(F.array_sort(F.collect_set("__c")).alias("__set"))
    ws = Window.partitionBy("endpoint").orderBy(TS)
    stamps = stamps.select("endpoint", TS, F.lag(TS).over(ws).alias("previous"), F.lead(TS).over(ws).alias("__next"))
    stamps = bounded(stamps)
    wk = Window.partitionBy("endpoint", "__k").orderBy(TS)
    s = sets.join(stamps, ["endpoint", TS]).select(
        "*",
        F.lag(TS).over(wk).alias("__pts"),
        F.lag("__set").over(wk).alias("__pset"),
        F.lead(TS).over(wk).alias("__nts"),
    )
    both = F.col("__pts").isNotNull() & (F.col("__pts") == F.col("previous"))

    def one(cond):
        return F.when(cond, 1).otherwise(0)

    events = s.select(
        "endpoint",
        F.explode(
            F.array(
                F.struct(
                    F.col(TS).alias("at"),
                    one(F.col("previous").isNotNull() & ~both).alias("added"),
                    F.lit(0).alias("removed"),
                    one(both & (F.col("__pset") != F.col("__set"))).alias("changed"),
                ),
                F.struct(
                    F.col("__next").alias("at"),
                    F.lit(0).alias("added"),
                    one(F.col("__next").isNotNull() & (F.col("__nts").isNull() | (F.col("__nts") != F.col("__next")))).alias(
                        "removed"
                    ),
                    F.lit(0).alias("changed"),
                ),
            )
        ).alias("ev"),
    ).where(F.col("ev.at").isNotNull())
    counts = events.groupBy("endpoint", F.col("ev.at").alias(TS)).agg(
        *[F.sum(f"ev.{n}").cast("bigint").alias(n) for n in ["added", "removed", "changed"]]
    )
    out = stamps.where(F.col("previous").isNotNull()).join(counts, ["endpoint", TS], "left")
    return out.select(
        "endpoint", TS, "previous", *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in ["added", "removed", "changed"]]
    )


# --------------------------------------------------------------------------
# (spark, folder) entry points
# --------------------------------------------------------------------------


def manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_entries_of(load_authority_responses(spark, folder))


def documents_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    return documents_to_refetch_of(load_authority_responses(spark, folder), read_table(spark, folder, "establishment_files"))


def manifest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_coverage_of(load_authority_responses(spark, folder), read_table(spark, folder, "establishment_files"))


def authority_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return authority_reconciliation_of(
        load_authority_responses(spark, folder), read_table(spark, folder, "establishment_files")
    )


def authority_publication_history(spark: SparkSession, folder: str) -> DataFrame:
    return authority_publication_history_of(load_authority_responses(spark, folder))


def ratings_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_by_region_of(obs_jobs.load_observations(spark, folder), load_authority_responses(spark, folder))


def business_type_validation(spark: SparkSession, folder: str) -> DataFrame:
    return business_type_validation_of(obs_jobs.load_observations(spark, folder), load_lookup_responses(spark, folder))


def unmatched_authority_names(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_authority_names_of(obs_jobs.load_observations(spark, folder), load_authority_responses(spark, folder))


def rating_value_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the valid rows to a table for downstream jobs and the others to a
    quarantine table, which it reads back."""
    valid, quarantined = rating_value_validation_of(
        obs_jobs.load_observations(spark, folder), load_lookup_responses(spark, folder)
    )
    root = run_folder(spark, "rating_value_validation")
    write_parquet(valid, f"{root}/valid_establishments")
    path = f"{root}/quarantine_establishments"
    write_parquet(quarantined, path)
    return spark.read.parquet(path)


def enriched_current_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites the enriched gold table and reads it back."""
    out = enriched_current_establishments_of(obs_jobs.load_observations(spark, folder), load_lookup_responses(spark, folder))
    path = f"{run_folder(spark, 'enriched_current_establishments')}/gold_establishments_enriched"
    write_parquet(out, path, mode="overwrite")
    return spark.read.parquet(path)


def lookup_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_snapshot_diff_of(load_lookup_responses(spark, folder))
