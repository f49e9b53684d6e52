"""Language identification by character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams.  Document frequencies are counted over every labelled document; the
weights are learned from a bounded sample of them, with follow-the-regularised-
leader steps whose elastic-net penalty leaves most weights at zero.  A part of the
sample that the weights never saw sets the temperature, so that a score of 0.9 is
right about nine times in ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = (2, 3)
BUCKETS = 1 << 14
SAMPLE = 4_000


def ngram_counts(text: str, orders: tuple[int, ...] = ORDERS, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text, lower-cased, and how often each occurs.

    White space, digits and marks of the ASCII range count as one kind of gap.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    points = np.where((points < 128) & ((points < 97) | (points > 122)), np.uint64(32), points)
    counts = np.zeros(buckets, np.int64)
    for n in orders:
        if len(points) >= n:
            mixed = np.full(len(points) - n + 1, n, np.uint64)
            for k in range(n):
                mixed = (mixed ^ points[k : len(points) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            counts += np.bincount((mixed % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class LanguageModel:
    """Weights (bucket x language), document weights of the buckets, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[used]
        return x / max(np.linalg.norm(x), 1e-9)

    def logits(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.features(used, counts) @ self.weights[used]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(*ngram_counts(text)) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(model: LanguageModel, rows: list, *, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> None:
    """Learns ``model.weights`` from rows (language number, buckets, counts)."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            language, used, counts = rows[i]
            zi, ni, x = z[used], n[used], model.features(used, counts)
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2), 0)
            error = _softmax(x @ w)
            error[language] -= 1
            gradient = np.outer(x, error)
            step = (np.sqrt(ni + gradient**2) - np.sqrt(ni)) / alpha
            z[used], n[used] = zi + gradient - step * w, ni + gradient**2
    model.weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)


def calibrate(model: LanguageModel, rows: list) -> None:
    """Sets the temperature under which ``rows`` are likeliest."""
    if not rows:
        return
    logits, truth = np.array([model.logits(used, counts) for _, used, counts in rows]), np.array([r[0] for r in rows])

    def loss(t: float) -> float:
        p = _softmax(logits / t)[np.arange(len(truth)), truth]
        return -np.log(np.maximum(p, 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))


def fit_languages(docs: DataFrame, text_col: str, lang_col: str, *, sample: int = SAMPLE) -> LanguageModel:
    """Learns from the rows of ``docs`` that have a text and a language.

    Every such row counts towards the document frequencies.  About ``sample`` of
    them, as many of each language as there are, are fitted; only their n-gram
    counts reach the driver, and those of a repeated text once.  Without such rows
    the model knows no language.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    share = {lang: sample / len(languages) / n for lang, n in totals.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows = []
            for lang, chosen, text in zip(batch.column("lang").to_pylist(), batch.column("chosen").to_numpy(), batch.column("text")):
                used, counts = ngram_counts(text.as_py())
                frequency[used] += 1
                n += 1
                if chosen < share[lang]:
                    rows.append((lang, used, counts, chosen))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, arrow)], schema=arrow)
        used = np.flatnonzero(frequency)
        if n:
            yield pa.record_batch([pa.array([None], pa.string()), pa.array([np.append(used, BUCKETS)], arrow[1].type), pa.array([np.append(frequency[used], n)], arrow[2].type), pa.array([None], pa.float64())], schema=arrow)

    arrow = pa.schema([("lang", pa.string()), ("used", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("chosen", pa.float64())])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counted = labelled.withColumn("chosen", chosen).mapInArrow(count, "lang string, used array<int>, counts array<int>, chosen double").checkpoint()
    merged = counted.where("lang is null").select(F.explode(F.arrays_zip("used", "counts")).alias("b")).groupBy("b.used").agg(F.sum("b.counts")).collect()
    frequency = np.zeros(BUCKETS + 1)
    for bucket, n in merged:
        frequency[bucket] = n
    idf = np.log((1 + frequency[BUCKETS]) / (1 + frequency[:BUCKETS])) + 1
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    fitted = counted.where("lang is not null").dropDuplicates(["lang", "chosen"]).orderBy("chosen", "lang").drop("chosen").toArrow()
    rows = [(languages.index(lang.as_py()), used.values.to_numpy(), n.values.to_numpy()) for lang, used, n in zip(*fitted.columns)]
    train_ftrl(model, [r for i, r in enumerate(rows) if i % 5])
    calibrate(model, rows[::5])
    return model


def with_language(docs: DataFrame, text_col: str, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0.  Columns of these
    names are replaced; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        columns = zip(*found) if found else [[], []]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64()))], names=["lang", "score"])

    found = docs.withColumn("__found", identify(text_col))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")
