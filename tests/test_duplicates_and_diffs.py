"""Duplicate groups against a plain union-find, and lookup diffs against a
plain-Python comparison of the parsed responses."""

from __future__ import annotations

import json
import os
import re

import duckdb

from strata.plans import lookups
from tests.compare import _norm, assert_same_rows, rows_of_spark


def _form(s):
    return None if s is None else re.sub(r"\s+", "", s.strip().upper())


KEYS = {
    "countries": ("countries", "id"),
    "regions": ("regions", "id"),
    "business_types": ("businessTypes", "BusinessTypeId"),
    "ratings": ("ratings", "ratingId"),
    "rating_operators": ("ratingOperator", "ratingOperatorId"),
    "sort_options": ("sortOptions", "sortOptionId"),
    "scheme_types": ("schemeTypes", "schemeTypeid"),
}


def test_lookup_diff_matches_plain_comparison(spark, odd_dir):
    path = os.path.join(odd_dir, "lookup_responses.parquet")
    rows = duckdb.sql(f"SELECT endpoint, raw, ingest_timestamp FROM '{path}'").fetchall()
    snaps = {}
    for endpoint, raw, ts in rows:
        try:
            body = json.loads(raw)
        except ValueError:
            continue
        array_key, key = KEYS[endpoint]
        recs = {}
        items = body.get(array_key) if isinstance(body, dict) else None
        for e in items if isinstance(items, list) else []:
            if isinstance(e, dict) and isinstance(e.get(key), int) and not isinstance(e.get(key), bool):
                recs.setdefault(e[key], set()).add(json.dumps(e, sort_keys=True))
        merged = snaps.setdefault(endpoint, {}).setdefault(ts, {})
        for k, v in recs.items():
            merged.setdefault(k, set()).update(v)
    expected = []
    for endpoint, by_ts in snaps.items():
        stamps = sorted(by_ts)
        for prev, cur in zip(stamps, stamps[1:]):
            a, b = by_ts[prev], by_ts[cur]
            changed = sum(1 for k in a.keys() & b.keys() if a[k] != b[k])
            expected.append(tuple(_norm(v) for v in (endpoint, cur, prev, len(b.keys() - a.keys()), len(a.keys() - b.keys()), changed)))
    assert_same_rows(rows_of_spark(lookups.lookup_snapshot_diff(spark, odd_dir)), expected)
