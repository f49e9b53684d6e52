"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pytest

from strata.llm import jobs, spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(counts, ratio=10):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in form.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _rows(found):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}


# With tiny lots many halves are spread over several.
@pytest.mark.parametrize(("letters", "lot"), [("ab", 40), ("abcdé", 1000), ("ab😀", 100_000)])
def test_words_at_distance_one(spark, letters, lot):
    rng = random.Random(1)
    counts = {"".join(rng.choices(letters, k=rng.randrange(2, 9))): 10 ** rng.randrange(7) + rng.randrange(2) for _ in range(700)} | {"a" * 3000: 5, "a" * 2999: 50}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.with_roots(spelling.near_words(words, lot=lot))
    assert found.count() == len(counts) and _rows(found) == _expected(counts)


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.with_roots(spelling.near_words(none)).count() == 0


def test_words_of_documents(spark, odd_dir):
    counts = collections.Counter()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    for doc, text in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    words = spelling.count_words(docs, "doc_id", "text", damage_every=31)
    assert {tuple(r) for r in words.collect()} == set(counts.items())
    some = dict(sorted(counts.items())[:1500])
    found = spelling.with_roots(spelling.near_words(words.where(words.word <= max(some))))
    assert _rows(found) == _expected(some)
    assert jobs.spelling_variants(spark, odd_dir).count() == len(counts)
