"""Text operators against brute-force versions, on rows made up for the tests:
nulls, empty and long texts, repeated rows, ties and columns with clashing names."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import jobs, language, licenses, lines, quality, simhash, toxicity, urls

SHARED = "One line that many documents hold."
# Made-up documents: (id, text).
ODD = [
    (1, f"{SHARED}\nown words here, number one\nshort"),
    (2, f"  {SHARED.upper()}\t\nshort\n{SHARED}"),
    (2, f"  {SHARED.upper()}\t\nshort\n{SHARED}"),
    (3, None),
    (4, ""),
    (5, "\n\n \n"),
    (None, f"{SHARED}\nown words of a row without an id"),
    (6, "word " * 30_000),
    (7, "é" * 10 + "\n" + "a" * 9),
    (8, "é" * 10 + "\n" + "a" * 9),
    (9, "mit MIT license, CC-BY cc by; the GNU general public license? apache license"),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_urls_follow_the_longest_host_rule(spark):
    # Invented addresses.
    rows = ["http://Example.com/en/x?q#f", "https://www.example.com/en/", "http://a.example.com/de", "http://notexample.com/en/", "ftp://x.net/es/1", "x.net/es/", None, "http://b.org/login/", "http://com", "http://net/fr/", "http://example.com?/en/"]
    found = urls.judge_urls(spark.createDataFrame([(u, 1) for u in rows], "url string, rule int"), "url", jobs.HOST_RULES)
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got["http://Example.com/en/x?q#f"] == ("example.com", "/en/x", "example.com/en/", "block")
    assert got["https://www.example.com/en/"][2:] == ("www.example.com/en/", "allow")
    assert got["http://a.example.com/de"][2:] == ("com/", "allow")
    assert got["http://notexample.com/en/"][2:] == ("com/", "allow")
    assert got["ftp://x.net/es/1"][2:] == ("net/es/", "block")
    assert got["x.net/es/"] == got[None] == ("", "", None, "allow")
    assert got["http://b.org/login/"][2:] == (None, "block")
    assert got["http://com"] == ("com", "", None, "allow")
    assert got["http://net/fr/"][2] == "net/fr/"
    assert got["http://example.com?/en/"] == ("example.com", "", None, "allow")


def _kept_lines(rows):
    first, cut = collections.defaultdict(lambda: float("inf")), []
    for doc, text in rows:
        doc = float("inf") if doc is None else doc
        cut.append([(line, key if len(key.decode()) >= 10 else None, doc) for line in (text or "").split("\n") for key in [line.encode().lower().strip()]])
        for _, key, _ in cut[-1]:
            first[key] = min(first[key], doc)
    return collections.Counter((doc, len(c), "\n".join(line for line, key, d in c if key is None or first[key] == d)) for (doc, _), c in zip(rows, cut))


def test_lines_stay_in_their_first_document(spark, odd):
    found = lines.drop_repeated_lines(odd.withColumn("n_lines", F.lit("x")), "doc_id", "text").collect()
    assert collections.Counter((r.doc_id, r.n_lines, r.text) for r in found) == _kept_lines(ODD)


def test_a_line_that_spans_partitions(spark):
    rows = [(i, f"{SHARED}\nline of document {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert collections.Counter((r.doc_id, r.n_lines, r.text) for r in lines.drop_repeated_lines(docs, "doc_id", "text").collect()) == _kept_lines(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lines.drop_repeated_lines(none, "doc_id", "text").count() == 0
    assert simhash.near_duplicates(none, "doc_id", "text").count() == 0
    assert licenses.scan_licenses(none, "doc_id", "text", jobs.BASE_NOTICES).count() == 0
    assert quality.judge_quality(none, "text").count() == 0
    assert language.fit_languages(none.withColumn("lang", F.lit("en")), "text", "lang").languages == []


def _components(fingerprints, radius):
    values = sorted(set(fingerprints))
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                parent[find(a)] = find(b)
    groups = collections.defaultdict(set)
    for v in values:
        groups[find(v)].add(v)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("crowd", [8, 512])
def test_masks_cover_every_pair_within_the_radius(spark, crowd):
    random = np.random.default_rng(3)
    fingerprints = []
    for centre in random.integers(-(2**63), 2**63, 60):
        for _ in range(12):
            flipped = sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), replace=False))
            fingerprints.append(int(np.uint64(int(centre) & (2**64 - 1) ^ flipped).astype(np.int64)))
    found = simhash.near_links(spark.createDataFrame([(f,) for f in set(fingerprints)], "fp long"), 3, crowd).collect()
    parts = collections.defaultdict(set)
    for r in simhash.link_components(spark.createDataFrame(found, "a long, b long"), "a", "b").collect():
        parts[r.component].add(r.node)
    assert {frozenset(p) for p in parts.values()} == _components(fingerprints, 3)


def test_near_duplicates_of_odd_rows(odd):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd, "doc_id", "text").collect()}
    assert {(3, 3), (4, 3), (5, 3), (2, 2), (6, 6)} <= found
    assert simhash.fingerprint("A b") == simhash.fingerprint(" a\tB ") != 0


def test_one_of_each_group_without_ids(spark):
    # Made-up texts, two with copies; some rows share an id or have none.
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    docs = spark.createDataFrame([(None, a), (None, a), (None, b), (None, c), (7, c), (7, d), (3, d), (7, e), (8, None), (9, "")], SCHEMA).withColumn("n_chars", F.length("text"))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, a), (None, b), (7, c), (3, d), (7, e), (8, None)]
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(expected)


def test_licences_word_for_word(odd):
    found = {r.doc_id: r for r in licenses.scan_licenses(odd, "doc_id", "text", jobs.BASE_NOTICES).collect()}
    assert (found[9].n_words, found[9].n_base, found[9].first_word, found[9].last_word) == (14, 5, 1, 12)
    assert found[9].base_labels == "apache,cc-by,gpl,mit" and found[9].score == 1.0
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels) == (0, 0, None, "")
    assert found[6].n_words == 30_000


def test_a_notice_with_a_word_left_out(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    texts = [(1, f"before {notice.replace('free of ', '')} after"), (2, "free of charge to any person"), (3, f"{notice} {notice}")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(texts, SCHEMA), "doc_id", "text", jobs.BASE_NOTICES).collect()}
    assert found[1].labels == found[3].labels == "mit" and found[1].base_labels == "" and found[2].labels == ""


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    count = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    with_words = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(with_words) - len(set(with_words)), len(repeated)


def test_quality_measures(spark):
    random = np.random.default_rng(2)
    texts = [t for _, t in ODD] + [" ".join(random.choice(list("abc#é\n"), random.integers(1, 80))) for _ in range(80)]
    found = quality.judge_quality(spark.createDataFrame([(t, 0) for t in texts], "text string, kept int"), "text").collect()
    assert len(found) == len(texts)
    for r in found:
        expected = _measures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_quality_runs_no_python(odd):
    plan = quality.judge_quality(odd, "text")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_stop_words_count_only_in_languages_with_a_list(spark):
    # Sixty made-up words, none of them a listed stop word.
    text = " ".join(f"sana{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = spark.createDataFrame([("fi", text), ("en", text), (None, text), ("fi", "short")], "lang string, text string")
    found = quality.judge_quality(rows, "text", lang_col="lang").collect()
    assert [r.kept for r in found] == [True, False, False, False]


def test_a_repeated_text_is_fitted_once(spark, monkeypatch):
    # Made-up labelled rows; one text makes up nearly all of them.
    rows = [("en", "the same words again")] * 500 + [("en", f"some words {'ab' * i}") for i in range(20)] + [("fr", f"des mots {'cd' * i}") for i in range(20)]
    fitted = []
    monkeypatch.setattr(language, "train_ftrl", lambda model, rows: fitted.extend(rows))
    language.fit_languages(spark.createDataFrame(rows, "lang string, text string"), "text", "lang", sample=10_000)
    assert len(fitted) == 41 - len(range(0, 41, 5))


def test_languages_of_held_out_documents(spark, sf_mid):
    found = jobs.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert n > 100 and right > 0.97
    model = language.LanguageModel(["xx"], np.ones(language.BUCKETS), np.zeros((language.BUCKETS, 1)))
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0) and model.predict("a")[0] == "xx"


def test_toxicity_of_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "toxic")
    found = jobs.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in found if r.toxic]
    clean = [r.predicted for r in found if r.toxic == 0]
    assert np.mean(toxic) > 0.7 and np.mean(clean) < 0.02


def test_toxic_words_behind_digits_and_look_alikes():
    # Mild insults, disguised for the test.
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " mor": 4.0})
    automaton = lexicon.automaton()
    assert lexicon.burden("You 1D10T!", automaton) > 0 and lexicon.burden("іdіоt", automaton) > 0 and lexicon.burden("moronic", automaton) > 0
    assert lexicon.burden("idiotic humor", automaton) == lexicon.burden(None, automaton) == lexicon.burden("", automaton) == 0
    for text in ("idiot\U0001f600", "idiot\uff01", "i\u0301diot", "\u00eddiot", "id\u200biot", "\uff29diot"):
        assert lexicon.burden(text, automaton) > 0, ascii(text)
    trash = toxicity.Lexicon({" trash ": 5.0})
    assert trash.burden("a trash can", trash.automaton()) == 0 < trash.burden("trash, can it", trash.automaton()) or trash.burden("trash talk", trash.automaton()) > 0


def test_exception_phrases_silence_the_words_in_them():
    # Mild insults in random order, against a search of every phrase for every word.
    lexicon = toxicity.Lexicon({" trash ": 5.0, " sore ": 1.0, " loser ": 2.0, " can ": 0.5}, exceptions=("trash can", "sore loser", "can sore"))
    automaton, random = lexicon.automaton(), np.random.default_rng(4)
    for _ in range(200):
        words = [str(w) for w in random.choice(["trash", "can", "sore", "loser", "x"], random.integers(1, 12))]
        silent = {i + k for i, pair in enumerate(zip(words, words[1:])) if " ".join(pair) in lexicon.exceptions for k in (0, 1)}
        heavy = sum(lexicon.weights.get(f" {w} ", 0) for i, w in enumerate(words) if i not in silent)
        assert lexicon.burden(" ".join(words), automaton) == pytest.approx(heavy / np.log(np.e + len(words) + 1))
    assert lexicon.burden("trash can " * 300_000, automaton) == 0


def test_kept_text_digest(spark, odd_dir):
    found = jobs.documents_without_repeated_lines(spark, odd_dir).where("n_dropped = 0").join(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text"), "doc_id").collect()
    by_id = collections.defaultdict(set)
    for r in found:
        by_id[r.doc_id].add(hashlib.sha256((r.text or "").encode()).hexdigest())
    assert all(r.kept_sha256 in by_id[r.doc_id] for r in found)
