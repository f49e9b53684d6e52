"""Licence scans against a word-by-word search, and long notices with changes."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm import jobs, licenses


def _named(text):
    """(words, starts of the base notices, their labels), looked for at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, notice.label) for notice in jobs.BASE_NOTICES for i in range(len(words)) if words[i : i + len(notice.phrase.split())] == notice.phrase.split()]
    return len(words), sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_base_notices_by_brute_force(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text").distinct()
    texts = {}
    for doc_id, text in docs.collect():
        texts.setdefault(doc_id, []).append(_named(text))
    found = licenses.scan_licenses(docs, "doc_id", "text", jobs.BASE_NOTICES).collect()
    assert len(found) == docs.count() and any(r.n_base for r in found)
    for r in found:
        got = [(n, starts[0] if starts else None, starts[-1] if starts else None, len(starts), labels) for n, starts, labels in texts[r.doc_id]]
        assert (r.n_words, r.first_word, r.last_word, r.n_base, r.base_labels) in got


def test_a_long_notice_with_changed_words(spark):
    # A made-up licence text of 200 words among made-up prose, both with common words.
    rng = random.Random(5)
    common = "the of and to in any this software or a".split()
    notice = [rng.choice(common) if i % 2 else f"term{i}" for i in range(200)]
    changed = [w for i, w in enumerate(notice) if i != 60]
    changed[20] = changed[150] = "other"
    changed.insert(100, "new")
    prose = [rng.choice(common) if i % 2 else f"word{i}" for i in range(3000)]
    texts = [(1, " ".join(prose[:900] + changed + prose[900:])), (2, " ".join(prose)), (3, " ".join(prose[:50] + notice[:120])), (4, " ".join(notice * 2))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    spans = licenses.notice_spans(docs, ["doc_id"], "text", [licenses.Notice(" ".join(notice), "own")]).collect()
    assert sorted((r.doc_id, r.start, r.share == 1) for r in spans) == [(1, 900, False), (4, 0, True), (4, 200, True)]
