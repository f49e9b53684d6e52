"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import collections
import math
import re

import pytest

from strata.llm import ranking

NAMES = {"query_id": "item_id", "query_text": "text", "id_col": "doc_id", "text_col": "text"}


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(items, docs, k=10):
    counted = [(doc, collections.Counter(_terms(text))) for doc, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 100 - 75 + (75 * c.total() * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize(("folder", "block"), [("sf_mid", 70), ("odd_dir", 100_000)])
def test_like_scoring_all(spark, request, monkeypatch, folder, block):
    monkeypatch.setattr(ranking, "QUERIES", 25)
    root = request.getfixturevalue(folder)
    items, docs = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("benchmark", "documents"))
    found = ranking.top_documents(items, docs, block=block, **NAMES).collect()
    assert {tuple(r) for r in found} == _expected(items.select("item_id", "text").collect(), docs.select("doc_id", "text").collect())


def test_ties_nulls_and_none(spark):
    # Made-up rows: equal texts, no id, no words, and a query without words.
    docs = spark.createDataFrame([(i, "red fox") for i in range(300, 0, -1)] + [(None, "red fox"), (0, None), (-1, "..."), (999, "blue " * 40_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Fox, fox; red"), (2, None), (3, "blue"), (4, "green")], "item_id long, text string")
    found = ranking.top_documents(items, docs, **NAMES).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found) == [*((1, i, i) for i in range(1, 11)), (3, 1, 999)]
    assert ranking.top_documents(items, docs.limit(0), **NAMES).count() == ranking.top_documents(items.limit(0), docs, **NAMES).count() == 0
