"""Type 2 slowly changing dimension history as DataFrame operators.

Rules (one key, one sequence column, every other column tracked unless excluded):

* Rows with a null key or a null sequence value are left out of history.
* Rows sharing a key and sequence value collapse to one: the greatest tuple of
  tracked columns in column order, nulls lowest, text by code point.
* In sequence order, a row opens a version when it is its key's first row or
  differs from the row before it in any tracked column (null equals null).
* A version starts at its row's sequence value and ends where the next version
  of the key starts; the last version is open (null end).
* A key missing from a snapshot is unchanged, and the result depends only on the
  set of rows, not on their order, batching or exact repeats.

Plan shape.  ``collapse_ties`` keeps the top row of each (key, sequence) with
``row_number() = 1``, which Spark also applies on every mapper before the
exchange (a partial window group limit), so repeated copies of a row (one
document fetched many times, a record listed by several authorities) are merged
before the shuffle and a hot key is spread over reducers by its sequence values.  After the collapse a
key holds at most one row per distinct sequence value (one per fetch run), which
bounds the per-key window that detects changes: ``lag``, the change filter and
``lead`` share one exchange on the key and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.schemas import END_AT, START_AT

_TUPLE = "__tuple"
_PREV = "__prev"
_ROWS = "__rows"
_LEAST = "__least"
_RANK = "__rank"


def tracked_columns(df: DataFrame, keys: Sequence[str], sequence_by: str, exclude: Sequence[str] = ()) -> list[str]:
    """Columns tracked by history: all but the keys, the sequence and the exclusions."""
    skip = set(keys) | {sequence_by} | set(exclude)
    return [c for c in df.columns if c not in skip]


def valid_rows(df: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """Rows that can enter history: non-null key columns and sequence."""
    cond = F.col(sequence_by).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def collapse_ties(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str],
    *,
    with_stats: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per (keys, sequence): the greatest tuple of tracked columns, with the
    columns ``keep`` of its row.

    Columns are compared left to right with nulls lowest and strings by UTF-8
    bytes, which is code point order.  With ``with_stats`` the result is an
    aggregate that also carries ``__rows`` (rows in the group) and ``__least``
    (the least tuple), from which ties and conflicting ties are counted without
    a second pass.
    """
    if not with_stats:
        # Top row per (keys, sequence): Spark keeps it on each mapper before the
        # exchange (a partial window group limit), so copies never cross it.
        order = [F.col(c).desc_nulls_last() for c in tracked]
        w = Window.partitionBy(*keys, sequence_by).orderBy(*order)
        ranked = df.withColumn(_RANK, F.row_number().over(w))
        return ranked.where(F.col(_RANK) == 1).select(*keys, sequence_by, *tracked, *keep)
    aggs = [
        F.max(F.struct(*tracked)).alias(_TUPLE),
        F.count(F.lit(1)).alias(_ROWS),
        F.min(F.struct(*tracked)).alias(_LEAST),
    ]
    out = df.groupBy(*keys, sequence_by).agg(*aggs)
    cols = [*keys, sequence_by] + [F.col(f"{_TUPLE}.{c}").alias(c) for c in tracked]
    if with_stats:
        cols += [F.col(_ROWS), F.col(_LEAST)]
    return out.select(*cols)


def changed(tracked: Sequence[str], prev: str = _PREV) -> Column:
    """True when the row differs from the previous one in any tracked column."""
    return F.col(prev).isNull() | ~F.col(prev).eqNullSafe(F.struct(*tracked))


def mark_versions(
    collapsed: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str],
    *,
    start_col: str = START_AT,
    end_col: str = END_AT,
    last_seen_col: str | None = None,
) -> DataFrame:
    """Versions from collapsed rows (one row per key and sequence value).

    ``last_seen_col``, when given, receives the latest sequence value at which the
    key had the version's values.  A row that stands for several sightings carries
    the last of them in that column; others are seen once.
    """
    w = Window.partitionBy(*keys).orderBy(sequence_by)
    flagged = collapsed.withColumn(_PREV, F.lag(F.struct(*tracked)).over(w))
    if last_seen_col:
        seen = F.col(last_seen_col if last_seen_col in collapsed.columns else sequence_by)
        flagged = flagged.withColumns({"__before": F.lag(seen).over(w), last_seen_col: F.max(seen).over(Window.partitionBy(*keys))})
    starts = flagged.where(changed(tracked)).drop(_PREV)
    if last_seen_col:
        # The row before the next version's first is this version's last.
        starts = starts.withColumn(last_seen_col, F.coalesce(F.lead("__before").over(w), last_seen_col))
    out = starts.withColumn(end_col, F.lead(sequence_by).over(w)).withColumnRenamed(sequence_by, start_col)
    cols = [*keys, *tracked, start_col, end_col] + ([last_seen_col] if last_seen_col else [])
    return out.select(*cols)


def scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    exclude: Sequence[str] = (),
    *,
    start_col: str = START_AT,
    end_col: str = END_AT,
    last_seen_col: str | None = None,
) -> DataFrame:
    """Type 2 history of ``df``: one row per version with ``[start, end)``.

    Columns: keys, tracked columns in input order, ``__START_AT``, ``__END_AT``.
    """
    keys = list(keys)
    tracked = tracked_columns(df, keys, sequence_by, exclude)
    collapsed = collapse_ties(valid_rows(df, keys, sequence_by), keys, sequence_by, tracked)
    return mark_versions(
        collapsed, keys, sequence_by, tracked, start_col=start_col, end_col=end_col, last_seen_col=last_seen_col
    )


def open_versions(history: DataFrame, end_col: str = END_AT) -> DataFrame:
    """The current version of every key: rows whose end is null."""
    return history.where(F.col(end_col).isNull())


def latest_rows(df: DataFrame, keys: Sequence[str], sequence_by: str, tracked: Sequence[str]) -> DataFrame:
    """Current state without building history: per key, its row with the greatest
    sequence value and, among those, the greatest tuple of tracked columns.

    Equal to the tracked values of the open version.  Planned as a per-key
    ``row_number() = 1``: Spark keeps the top row of each key within every map
    partition before the one exchange (a partial window group limit), so copies
    and a hot key are cut down before the shuffle.
    """
    keys = list(keys)
    order = [F.col(sequence_by).desc()] + [F.col(c).desc_nulls_last() for c in tracked]
    ranked = valid_rows(df, keys, sequence_by).withColumn(_RANK, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(_RANK) == 1).select(*keys, sequence_by, *tracked)


def versions_as_of(history: DataFrame, instant, *, start_col: str = START_AT, end_col: str = END_AT) -> DataFrame:
    """The version of each key valid at ``instant``: start <= instant < end."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col(start_col) <= at) & (F.col(end_col).isNull() | (at < F.col(end_col))))


def with_previous_version(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str], *, start_col: str = START_AT
) -> DataFrame:
    """Adds ``prev_<c>`` for each column in ``columns`` and ``__first``: the
    values of the key's previous version, by start, and whether there is none.
    History is already partitioned by key, so this adds no exchange."""
    w = Window.partitionBy(*keys).orderBy(start_col)
    out = history.withColumn("__first", F.lag(F.lit(1)).over(w).isNull())
    for c in columns:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out
