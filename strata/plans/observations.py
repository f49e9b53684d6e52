"""Jobs and reports over bronze establishment observations.

Bronze holds one typed row per record per snapshot, repeats kept.  Every job
here takes that DataFrame (``*_of`` functions) and has a companion taking
``(spark, folder)`` that reads ``establishment_observations`` from ``folder``.

Three shapes recur:

* current state - per establishment, its latest row (``latest_rows``: top row
  per key, cut down on each mapper before the one exchange);
* collapsed rows - one row per establishment and snapshot (``collapse_ties``);
* history - type 2 versions (``scd2_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import text
from strata.operators.components import connected_components
from strata.operators.history import (
    changed,
    collapse_ties,
    latest_rows,
    scd2_history,
    valid_rows,
    versions_as_of,
    with_previous_version,
)
from strata.operators.runs import run_stamps
from strata.schemas import START_AT
from strata.sources.tables import read_table

KEY = schemas.ESTABLISHMENT_KEY
TS = schemas.INGEST_TS
TRACKED = schemas.ESTABLISHMENT_TRACKED
COLUMNS = schemas.ESTABLISHMENT_COLUMNS

# Rating values of the scored scheme, lowest to highest.
NUMERIC_RATINGS = ["0", "1", "2", "3", "4", "5"]
# Rating values of the pass/fail scheme.
PASS_FAIL_RATINGS = ["Pass", "Improvement Required"]
AWAITING_INSPECTION = "AwaitingInspection"
# Rating values that mean no rating has been published yet.
UNRATED = ["AwaitingInspection", "AwaitingPublication"]

AS_OF_DEFAULT = "2025-02-10T00:00:00Z"
SINCE_DEFAULT = "2025-02-17T00:00:00Z"
TERM_DEFAULT = "kettle"


def load_observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "establishment_observations").select(*COLUMNS, TS)


def collapsed_rows(obs: DataFrame) -> DataFrame:
    """One row per establishment and snapshot: the greatest tuple of its rows."""
    return collapse_ties(valid_rows(obs, [KEY], TS), [KEY], TS, TRACKED)


def history_of(obs: DataFrame) -> DataFrame:
    """Type 2 history: establishment columns, ``__START_AT``, ``__END_AT``."""
    return scd2_history(obs.select(*COLUMNS, TS), [KEY], TS)


def current_state_of(obs: DataFrame) -> DataFrame:
    """Latest row of every establishment, with the stamp it was seen at."""
    return latest_rows(obs, [KEY], TS, TRACKED)


def _count(name: str = "establishments"):
    return F.count(F.lit(1)).alias(name)


def _utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# --------------------------------------------------------------------------
# Current-state reports
# --------------------------------------------------------------------------


def rating_counts_by_authority_of(obs: DataFrame) -> DataFrame:
    """Establishments per (authority name, rating value) in the current state."""
    return current_state_of(obs).groupBy("LocalAuthorityName", "RatingValue").agg(_count())


def rating_mix_by_business_type_of(obs: DataFrame) -> DataFrame:
    """Establishments per (business type, rating value) in the current state."""
    return current_state_of(obs).groupBy("BusinessType", "RatingValue").agg(_count())


def mean_score_by_authority_of(obs: DataFrame) -> DataFrame:
    """Per authority: scored establishments, their mean rating and the share rated 5."""
    scored = current_state_of(obs).where(F.col("RatingValue").isin(NUMERIC_RATINGS))
    return scored.groupBy("LocalAuthorityName").agg(
        _count("scored"),
        F.avg(F.col("RatingValue").try_cast("int")).cast("double").alias("mean_score"),
        F.avg(F.when(F.col("RatingValue") == "5", 1.0).otherwise(0.0)).alias("top_share"),
    )


def postcode_district_counts_of(obs: DataFrame) -> DataFrame:
    """Current establishments per postcode district (outward code)."""
    cur = current_state_of(obs)
    return cur.groupBy(text.postcode_district(F.col("PostCode")).alias("district")).agg(_count())


def rating_date_anomalies_of(obs: DataFrame) -> DataFrame:
    """Current rows rated before 1950 or after the snapshot that reported them."""
    cur = current_state_of(obs)
    problem = (
        F.when(F.col("RatingDate") < F.lit("1950-01-01").cast("date"), "too_old")
        .when(F.col("RatingDate") > _utc_date(F.col(TS)), "future")
    )
    return (
        cur.select(KEY, "RatingDate", TS, "LocalAuthorityName", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def approx_rating_date_quartiles_of(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per authority, approximate quartiles of current rating dates."""
    cur = current_state_of(obs).where(F.col("RatingDate").isNotNull())
    q = F.percentile_approx("RatingDate", [0.25, 0.5, 0.75], accuracy)
    out = cur.groupBy("LocalAuthorityName").agg(_count("n"), q.alias("q"))
    return out.select(
        "LocalAuthorityName", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def common_business_names_of(obs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most common current business name forms, ranked."""
    cur = current_state_of(obs).where(F.col("BusinessName").isNotNull())
    counts = cur.groupBy(text.name_form(F.col("BusinessName")).alias("name")).agg(_count())
    ordered = counts.orderBy(F.col("establishments").desc(), F.col("name").asc()).limit(top)
    w = Window.orderBy(F.col("establishments").desc(), F.col("name").asc())
    return ordered.withColumn("rank", F.row_number().over(w).cast("int"))


def find_establishments_by_name_of(obs: DataFrame, term: str = TERM_DEFAULT) -> DataFrame:
    """Current establishments whose name contains ``term``, ignoring case."""
    cur = current_state_of(obs)
    hit = F.lower(F.col("BusinessName")).contains(F.lower(F.lit(term)))
    return cur.where(hit).select(KEY, "BusinessName", "LocalAuthorityName", "RatingValue")


def establishment_duplicate_groups_of(obs: DataFrame) -> DataFrame:
    """Current establishments probably listed under several keys.

    Linked when postcode forms are equal and non-empty and either the first
    address line or the business name forms are too; groups are the connected
    components of those links.
    """
    cur = current_state_of(obs).select(
        KEY,
        text.match_form(F.col("PostCode")).alias("pc"),
        text.match_form(F.col("AddressLine1")).alias("a1"),
        text.match_form(F.col("BusinessName")).alias("nm"),
    )
    comp = connected_components(cur, KEY, [["pc", "a1"], ["pc", "nm"]])
    return comp.select(KEY, F.col("component").alias("group_id"), F.col("component_size").alias("group_size"))


# --------------------------------------------------------------------------
# History and its derivatives
# --------------------------------------------------------------------------


def establishments_as_of_of(obs: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The establishment table as history knew it at ``as_of``."""
    return versions_as_of(history_of(obs), as_of)


def _with_prev(history: DataFrame, cols) -> DataFrame:
    return with_previous_version(history, [KEY], cols)


def changes_since_of(obs: DataFrame, since: str = SINCE_DEFAULT) -> DataFrame:
    """Versions opened after ``since``, marked ``new`` or ``changed``."""
    h = _with_prev(history_of(obs), [])
    at = F.lit(since).cast("timestamp")
    change = F.when(F.col("__first"), "new").otherwise("changed").alias("change")
    return h.where(F.col(START_AT) > at).select(*COLUMNS, START_AT, change)


def rating_changes_of(obs: DataFrame) -> DataFrame:
    """Every change of rating value between consecutive versions."""
    h = _with_prev(history_of(obs), ["RatingValue"])
    old, new = F.col("prev_RatingValue"), F.col("RatingValue")
    numeric = old.isin(NUMERIC_RATINGS) & new.isin(NUMERIC_RATINGS)
    direction = (
        F.when(numeric & (new.try_cast("int") > old.try_cast("int")), "up")
        .when(numeric & (new.try_cast("int") < old.try_cast("int")), "down")
        .otherwise("other")
    )
    return h.where(~F.col("__first") & ~old.eqNullSafe(new)).select(
        KEY,
        F.col(START_AT).alias("changed_at"),
        old.alias("old_rating"),
        new.alias("new_rating"),
        direction.alias("direction"),
    )


def attribute_change_counts_of(obs: DataFrame) -> DataFrame:
    """Per tracked column, how many version changes altered it."""
    h = _with_prev(history_of(obs), TRACKED).where(~F.col("__first"))
    sums = h.agg(
        *[F.sum(F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), 1).otherwise(0)).cast("bigint").alias(c) for c in TRACKED]
    )
    # An empty history gives null sums; every column still gets a row.
    sums = sums.select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in TRACKED])
    return sums.unpivot([], TRACKED, "column_name", "changes")


def establishment_moves_of(obs: DataFrame) -> DataFrame:
    """Consecutive versions whose authority name differs."""
    h = _with_prev(history_of(obs), ["LocalAuthorityName"])
    old, new = F.col("prev_LocalAuthorityName"), F.col("LocalAuthorityName")
    return h.where(~F.col("__first") & ~old.eqNullSafe(new)).select(
        KEY,
        F.col(START_AT).alias("moved_at"),
        old.alias("from_name"),
        new.alias("to_name"),
        text.folded(old).eqNullSafe(text.folded(new)).alias("same_folded"),
    )


def history_run_summary_of(obs: DataFrame) -> DataFrame:
    """Counts of one history build: input, left-out, ties, conflicts, versions."""
    valid = valid_rows(obs, [KEY], TS)
    ties = collapse_ties(valid, [KEY], TS, TRACKED, with_stats=True)
    w = Window.partitionBy(KEY).orderBy(TS)
    marked = ties.withColumn("__prev", F.lag(F.struct(*TRACKED)).over(w)).withColumn(
        "__next", F.lead(F.lit(1)).over(w)
    )
    zero = F.lit(0).cast("bigint")
    names = ["observations", "null_key_rows", "keys", "tie_groups", "conflict_groups", "versions", "open_versions"]

    def row(**vals):
        return [vals.get(n, zero).cast("bigint").alias(n) for n in names]

    inputs = obs.agg(*row(observations=F.count(F.lit(1)), null_key_rows=F.count(F.when(F.col(KEY).isNull(), 1))))
    groups = marked.agg(
        *row(
            keys=F.count(F.when(F.col("__prev").isNull(), 1)),
            tie_groups=F.count(F.when(F.col("__rows") > 1, 1)),
            conflict_groups=F.count(
                F.when((F.col("__rows") > 1) & ~F.col("__least").eqNullSafe(F.struct(*TRACKED)), 1)
            ),
            versions=F.count(F.when(changed(TRACKED), 1)),
            # The last row of a key always belongs to its open version.
            open_versions=F.count(F.when(F.col("__next").isNull(), 1)),
        )
    )
    both = inputs.unionByName(groups)
    return both.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


# --------------------------------------------------------------------------
# Per-snapshot reports
# --------------------------------------------------------------------------


def new_establishments_per_run_of(obs: DataFrame) -> DataFrame:
    """Per snapshot: establishments listed and those seen for the first time."""
    seen = valid_rows(obs, [KEY], TS).select(KEY, TS).distinct()
    first = seen.withColumn("__first", F.min(TS).over(Window.partitionBy(KEY)))
    return first.groupBy(TS).agg(
        _count("listed"), F.count(F.when(F.col(TS) == F.col("__first"), 1)).cast("bigint").alias("new")
    )


def snapshot_diff_of(obs: DataFrame) -> DataFrame:
    """Each snapshot against the one before: added, removed, changed, unchanged."""
    stamps = run_stamps(obs, TS)
    c = collapsed_rows(obs)
    w = Window.partitionBy(KEY).orderBy(TS)
    c = (
        c.withColumn("__prev", F.lag(F.struct(*TRACKED)).over(w))
        .withColumn("__prev_ts", F.lag(TS).over(w))
        .withColumn("__next_ts", F.lead(TS).over(w))
        .join(stamps.select(TS, "prev_run", "next_run"), TS)
    )
    at_prev = F.col("__prev_ts").isNotNull() & (F.col("__prev_ts") == F.col("prev_run"))
    same = F.col("__prev").eqNullSafe(F.struct(*TRACKED))
    gone = F.col("next_run").isNotNull() & (F.col("__next_ts").isNull() | (F.col("__next_ts") != F.col("next_run")))

    def i(cond):
        return F.when(cond, 1).otherwise(0)

    events = c.select(
        F.explode(
            F.array(
                F.struct(
                    F.col(TS).alias("at"),
                    i(F.col("prev_run").isNotNull() & ~at_prev).alias("added"),
                    F.lit(0).alias("removed"),
                    i(at_prev & ~same).alias("changed"),
                    i(at_prev & same).alias("unchanged"),
                ),
                F.struct(
                    F.col("next_run").alias("at"),
                    F.lit(0).alias("added"),
                    i(gone).alias("removed"),
                    F.lit(0).alias("changed"),
                    F.lit(0).alias("unchanged"),
                ),
            )
        ).alias("e")
    ).where(F.col("e.at").isNotNull())
    counts = events.groupBy(F.col("e.at").alias(TS)).agg(
        *[F.sum(f"e.{n}").cast("bigint").alias(n) for n in ["added", "removed", "changed", "unchanged"]]
    )
    runs = stamps.where(F.col("prev_run").isNotNull()).select(TS, F.col("prev_run").alias("previous"))
    out = runs.join(counts, TS, "left")
    return out.select(
        TS, "previous", *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in ["added", "removed", "changed", "unchanged"]]
    )


def rating_distribution_by_run_of(obs: DataFrame) -> DataFrame:
    """For every snapshot S, establishments per rating value as history stood at S.

    Each change of a key's rating value is a +1 for the new value and a -1 for
    the old one at the change's stamp; running sums of those deltas per value
    over the ordered snapshots give the counts, without pairing keys and stamps.
    """
    stamps = run_stamps(obs, TS)
    c = collapsed_rows(obs).select(KEY, TS, "RatingValue")
    w = Window.partitionBy(KEY).orderBy(TS)
    c = c.withColumn("__prev", F.lag("RatingValue").over(w)).withColumn("__first", F.lag(TS).over(w).isNull())
    flips = c.where(F.col("__first") | ~F.col("RatingValue").eqNullSafe(F.col("__prev")))
    deltas = flips.select(
        TS,
        F.explode(
            F.array(
                F.struct(F.col("RatingValue").alias("v"), F.lit(1).alias("d")),
                F.struct(F.col("__prev").alias("v"), F.when(~F.col("__first"), -1).otherwise(0).alias("d")),
            )
        ).alias("e"),
    )
    per_run = deltas.groupBy(TS, F.col("e.v").alias("RatingValue")).agg(F.sum("e.d").alias("d"))
    per_run = per_run.join(stamps.select(TS, "run_index", "runs_after"), TS)
    wv = Window.partitionBy("RatingValue").orderBy("run_index")
    running = per_run.select(
        "RatingValue",
        "run_index",
        F.sum("d").over(wv.rowsBetween(Window.unboundedPreceding, 0)).alias("establishments"),
        F.coalesce(F.lead("run_index").over(wv), F.col("run_index") + F.col("runs_after") + 1).alias("__until"),
    )
    spans = running.where(F.col("establishments") > 0).select(
        "RatingValue", "establishments", F.explode(F.sequence("run_index", F.col("__until") - 1)).alias("run_index")
    )
    return spans.join(stamps.select(TS, "run_index"), "run_index").select(
        TS, "RatingValue", F.col("establishments").cast("bigint")
    )


def observation_quality_report_of(obs: DataFrame) -> DataFrame:
    """Per snapshot: rows, null keys, exact repeats and keys with several distinct rows."""
    distinct = obs.groupBy(*COLUMNS, TS).agg(_count("__n"))
    per_key = distinct.groupBy(TS, KEY).agg(_count("__d"), F.sum("__n").alias("__r"))
    return per_key.groupBy(TS).agg(
        F.sum("__r").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("__r")).otherwise(0)).cast("bigint").alias("null_key_rows"),
        (F.sum("__r") - F.sum("__d")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col(KEY).isNotNull() & (F.col("__d") >= 2), 1)).cast("bigint").alias("multi_listed_keys"),
    )


def duplicate_listings_of(obs: DataFrame) -> DataFrame:
    """(establishment, snapshot) pairs listed with differing content."""
    others = [c for c in TRACKED if c != "LocalAuthorityName"]
    distinct = valid_rows(obs, [KEY], TS).select(*COLUMNS, TS).distinct()
    g = distinct.groupBy(KEY, TS).agg(
        _count("distinct_rows"),
        (F.countDistinct("LocalAuthorityName") + F.max(F.col("LocalAuthorityName").isNull().cast("int"))).alias(
            "authorities"
        ),
        F.min(F.struct(*others)).alias("__lo"),
        F.max(F.struct(*others)).alias("__hi"),
    )
    return g.where(F.col("distinct_rows") >= 2).select(
        KEY,
        TS,
        "distinct_rows",
        F.col("authorities").cast("bigint"),
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("conflicting"),
    )


def scheme_rating_mismatch_of(obs: DataFrame) -> DataFrame:
    """Rows whose rating value belongs to the other rating scheme."""
    rv, st = F.col("RatingValue"), F.col("SchemeType")
    bad = ((st == "SCORED") & rv.isin(PASS_FAIL_RATINGS)) | ((st == "PASSFAIL") & rv.isin(NUMERIC_RATINGS))
    return obs.where(bad).select(KEY, TS, "LocalAuthorityName", "SchemeType", "RatingValue")


def observations_per_run_by_authority_of(obs: DataFrame) -> DataFrame:
    """Rows and distinct establishments per snapshot and authority."""
    per_key = obs.groupBy(TS, "LocalAuthorityName", KEY).agg(_count("__n"))
    return per_key.groupBy(TS, "LocalAuthorityName").agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(KEY).cast("bigint").alias("establishments")
    )


def approx_distinct_postcodes_by_run_of(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per snapshot, estimated distinct postcode forms (HyperLogLog++)."""
    form = text.postcode_form(F.col("PostCode"))
    return obs.groupBy(TS).agg(F.approx_count_distinct(form, rsd).cast("double").alias("estimate"))


def approx_distinct_establishments_by_authority_of(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per authority name, estimated distinct establishments ever listed."""
    return obs.groupBy("LocalAuthorityName").agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("estimate"))


# --------------------------------------------------------------------------
# Per-establishment timelines
# --------------------------------------------------------------------------


def vanished_establishments_of(obs: DataFrame) -> DataFrame:
    """Establishments whose last sighting is before the latest snapshot."""
    stamps = run_stamps(obs, TS)
    last = valid_rows(obs, [KEY], TS).groupBy(KEY).agg(F.max(F.struct(TS, "LocalAuthorityName")).alias("__m"))
    last = last.select(KEY, F.col("__m.LocalAuthorityName").alias("LocalAuthorityName"), F.col(f"__m.{TS}").alias("last_seen"))
    joined = last.join(stamps.select(F.col(TS).alias("last_seen"), "runs_after"), "last_seen")
    return joined.where(F.col("runs_after") > 0).select(
        KEY, "LocalAuthorityName", "last_seen", F.col("runs_after").alias("missed_runs")
    )


def establishment_lifespans_of(obs: DataFrame) -> DataFrame:
    """First and last sighting, runs listed and runs skipped in between."""
    stamps = run_stamps(obs, TS)
    seen = valid_rows(obs, [KEY], TS).select(KEY, TS).distinct()
    span = seen.groupBy(KEY).agg(
        F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"), _count("runs_seen")
    )
    idx = stamps.select(TS, "run_index")
    span = span.join(idx.withColumnRenamed(TS, "first_seen").withColumnRenamed("run_index", "__i0"), "first_seen")
    span = span.join(idx.withColumnRenamed(TS, "last_seen").withColumnRenamed("run_index", "__i1"), "last_seen")
    return span.select(
        KEY,
        "first_seen",
        "last_seen",
        "runs_seen",
        (F.col("__i1") - F.col("__i0") + 1 - F.col("runs_seen")).cast("bigint").alias("runs_missed"),
    )


def awaiting_inspection_backlog_of(obs: DataFrame) -> DataFrame:
    """Per authority: establishments now awaiting inspection and the oldest wait."""
    c = collapsed_rows(obs).select(KEY, TS, "RatingValue", "LocalAuthorityName")
    other = ~F.col("RatingValue").eqNullSafe(AWAITING_INSPECTION)
    c = c.withColumn("__last_other", F.max(F.when(other, F.col(TS))).over(Window.partitionBy(KEY)))
    per_key = c.groupBy(KEY).agg(
        F.max(F.struct(TS, "RatingValue", "LocalAuthorityName")).alias("__last"),
        F.min(F.when(F.col("__last_other").isNull() | (F.col(TS) > F.col("__last_other")), F.col(TS))).alias("__since"),
    )
    waiting = per_key.where(F.col("__last.RatingValue") == AWAITING_INSPECTION)
    return waiting.groupBy(F.col("__last.LocalAuthorityName").alias("LocalAuthorityName")).agg(
        _count("waiting"), F.min("__since").alias("oldest_since")
    )


def time_to_first_rating_of(obs: DataFrame) -> DataFrame:
    """Establishments first listed awaiting inspection: days to their first rating."""
    c = collapsed_rows(obs).select(KEY, TS, "RatingValue")
    rated = F.col("RatingValue").isNotNull() & ~F.col("RatingValue").isin(UNRATED)
    per_key = c.groupBy(KEY).agg(
        F.min(F.struct(TS, "RatingValue")).alias("__first"),
        F.min(F.when(rated, F.struct(TS, "RatingValue"))).alias("__rated"),
    )
    hit = per_key.where((F.col("__first.RatingValue") == AWAITING_INSPECTION) & F.col("__rated").isNotNull())
    first_seen, first_rated = F.col(f"__first.{TS}"), F.col(f"__rated.{TS}")
    days = F.floor((F.unix_micros(first_rated) - F.unix_micros(first_seen)) / F.lit(86_400_000_000)).cast("int")
    return hit.select(
        KEY,
        first_seen.alias("first_seen"),
        first_rated.alias("first_rated"),
        F.col("__rated.RatingValue").alias("rating"),
        days.alias("days"),
    )


def rating_reverts_of(obs: DataFrame) -> DataFrame:
    """Rating changes undone at the next change: A, then B, then A again."""
    c = collapsed_rows(obs).select(KEY, TS, "RatingValue")
    w = Window.partitionBy(KEY).orderBy(TS)
    kept = c.withColumn("__prev", F.lag("RatingValue").over(w)).withColumn("__first", F.lag(TS).over(w).isNull())
    kept = kept.where(F.col("__first") | ~F.col("RatingValue").eqNullSafe(F.col("__prev"))).select(KEY, TS, "RatingValue")
    trio = (
        kept.withColumn("rating", F.lag("RatingValue", 2).over(w))
        .withColumn("interim", F.lag("RatingValue", 1).over(w))
        .withColumn("__has2", F.lag(F.lit(1), 2).over(w).isNotNull())
    )
    return trio.where(F.col("__has2") & F.col("rating").eqNullSafe(F.col("RatingValue"))).select(
        KEY, F.col(TS).alias("reverted_at"), "rating", "interim"
    )


# --------------------------------------------------------------------------
# (spark, folder) entry points
# --------------------------------------------------------------------------


def _on_obs(fn):
    def run(spark: SparkSession, folder: str, **params) -> DataFrame:
        return fn(load_observations(spark, folder), **params)

    run.__name__ = fn.__name__.removesuffix("_of")
    run.__doc__ = fn.__doc__
    return run


rating_counts_by_authority = _on_obs(rating_counts_by_authority_of)
rating_mix_by_business_type = _on_obs(rating_mix_by_business_type_of)
mean_score_by_authority = _on_obs(mean_score_by_authority_of)
postcode_district_counts = _on_obs(postcode_district_counts_of)
rating_date_anomalies = _on_obs(rating_date_anomalies_of)
approx_rating_date_quartiles = _on_obs(approx_rating_date_quartiles_of)
common_business_names = _on_obs(common_business_names_of)
find_establishments_by_name = _on_obs(find_establishments_by_name_of)
establishment_duplicate_groups = _on_obs(establishment_duplicate_groups_of)
establishments_as_of = _on_obs(establishments_as_of_of)
changes_since = _on_obs(changes_since_of)
rating_changes = _on_obs(rating_changes_of)
attribute_change_counts = _on_obs(attribute_change_counts_of)
establishment_moves = _on_obs(establishment_moves_of)
history_run_summary = _on_obs(history_run_summary_of)
new_establishments_per_run = _on_obs(new_establishments_per_run_of)
snapshot_diff = _on_obs(snapshot_diff_of)
rating_distribution_by_run = _on_obs(rating_distribution_by_run_of)
observation_quality_report = _on_obs(observation_quality_report_of)
duplicate_listings = _on_obs(duplicate_listings_of)
scheme_rating_mismatch = _on_obs(scheme_rating_mismatch_of)
observations_per_run_by_authority = _on_obs(observations_per_run_by_authority_of)
approx_distinct_postcodes_by_run = _on_obs(approx_distinct_postcodes_by_run_of)
approx_distinct_establishments_by_authority = _on_obs(approx_distinct_establishments_by_authority_of)
vanished_establishments = _on_obs(vanished_establishments_of)
establishment_lifespans = _on_obs(establishment_lifespans_of)
awaiting_inspection_backlog = _on_obs(awaiting_inspection_backlog_of)
time_to_first_rating = _on_obs(time_to_first_rating_of)
rating_reverts = _on_obs(rating_reverts_of)
