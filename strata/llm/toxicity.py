"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets and digits that
stand for letters become the letters they imitate, accents and invisible characters
go, and whatever else is no letter ends a word.  An Aho-Corasick automaton then finds all entries of the lexicon in one
pass over the text, whole words and word beginnings alike; exception phrases
silence the entries inside them.  The weights found are summed and divided by the
logarithm of the text's length, and a fitted logistic curve turns that into a score.

The lexicon starts with a few insults; its weights and further entries come from
labelled documents, as the log-odds of occurring in a toxic one.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import ensure_checkpoint_dir

INSULTS = ("idiot", "moron", "loser", "scum", "trash", "stupid", "pathetic", "disgusting", "worthless", "clown", "imbecile", "dumbass", "bastard")
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser")
INSULT_WEIGHT = 5.0
SAMPLE = 10_000
STEMS = (4, 5, 6)

# Cyrillic and Greek letters, then digits and signs, with the Latin letters they imitate.
LOOK_ALIKES = dict(zip("аеорсухіјѕкмтнвαοερτνικυ", "aeopcyxijskmthbaoeptviku")) | dict(zip("013457@$", "oieastas"))


class _Fold(dict):
    """What each character stands for, worked out when it first occurs."""

    def __missing__(self, point: int) -> str:
        self[point] = "".join(map(self._letter, unicodedata.normalize("NFKD", chr(point)).lower()))
        return self[point]

    @staticmethod
    def _letter(c: str) -> str:
        if c in LOOK_ALIKES or c.isalpha():
            return LOOK_ALIKES.get(c, c)
        # Marks such as accents, and format characters such as zero-width spaces.
        return "" if unicodedata.category(c) in ("Mn", "Mc", "Me", "Cf") else " "


FOLD = _Fold()


def folded(text: str | None) -> str:
    """The text's words in folded form, one space around each."""
    return f" {' '.join((text or '').translate(FOLD).split())} "


def terms(text: str | None) -> set[str]:
    """Lexicon entries that a text could give: its words, and the beginnings of
    longer ones.  A leading space stands for a word's start, a final one for its end."""
    words = {w for w in folded(text).split() if 3 <= len(w) <= 30}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


@dataclass
class Lexicon:
    """Weights of entries, phrases that silence them, and the score's curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 4.0
    middle: float = 0.5

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(folded(phrase), (len(folded(phrase)), None))
        found.make_automaton()
        return found

    def burden(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """The weights found, of each word its heaviest, by the text's length."""
        text = folded(text)
        words: dict[int, float] = {}
        silent = []
        for end, (length, weight) in automaton.iter(text):
            start = end + 1 - length
            if weight is None:
                silent.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        # Both in order of their starts: the phrases begun so far silence up to ``until``.
        silent.sort(reverse=True)
        total, until = 0.0, 0
        for at in sorted(words):
            while silent and silent[-1][0] <= at:
                until = max(until, silent.pop()[1])
            if at >= until:
                total += words[at]
        return total / math.log(math.e + text.count(" "))

    def score(self, burden: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * (burden - self.middle)))))


def _fit_curve(lexicon: Lexicon, burdens: np.ndarray, toxic: np.ndarray) -> None:
    """Puts the curve's middle where it parts the labels best, and its slope so that
    the nearest typical burden on either side scores clearly."""
    cuts = np.unique(np.concatenate([[0.0], burdens]))
    cuts = np.quantile(cuts, np.linspace(0, 1, min(len(cuts), 400)))
    wrong = [((burdens > c) != toxic).sum() for c in cuts]
    low = float(cuts[int(np.argmin(wrong))])
    above = burdens[(burdens > low) & toxic]
    high = float(np.quantile(above, 0.01)) if len(above) else low + 1
    lexicon.middle = (low + high) / 2
    lexicon.slope = 4 / max(high - low, 1e-3)


def fit_lexicon(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, *, sample: int = SAMPLE) -> Lexicon:
    """Learns from ``labels`` (id, 0 or 1) of documents in ``docs``.

    About ``sample`` labelled documents are read, up to a quarter of them toxic.  An
    entry joins when it occurs in toxic ones so much more often that chance would
    not bring one such entry among all those counted; the sample bounds their number.  Repeated labels of an id
    count once, as toxic if any is.  Without toxic labels the starting list remains.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lexicon = Lexicon({f" {w} ": INSULT_WEIGHT for w in INSULTS})
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    totals = dict(labelled.groupBy("toxic").count().collect())
    if not totals.get(1) or not totals.get(0):
        return lexicon
    share = F.when(F.col("toxic") == 1, sample / 4 / totals[1]).otherwise(sample * 3 / 4 / totals[0])
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share)
    # About ``sample`` rows whatever the size of the tables.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found[toxic].update(terms(text.as_py()) | {""})
        entries = list(found[0].keys() | found[1].keys())
        yield pa.record_batch({"entry": pa.array(entries, pa.string()), "clean": pa.array([found[0][e] for e in entries], pa.int64()), "toxic": pa.array([found[1][e] for e in entries], pa.int64())})

    counts = texts.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    all_clean, all_toxic = counts.where("entry = ''").select("clean", "toxic").first() or (0, 0)
    if all_clean and all_toxic:
        surprise = math.log(counts.count()) / math.log((all_clean + all_toxic) / all_toxic)
        odds = F.log((F.col("toxic") + 0.5) / (all_toxic + 1)) - F.log((F.col("clean") + 0.5) / (all_clean + 1))
        heavy = counts.withColumn("weight", odds).where((F.col("toxic") >= surprise) & (F.col("weight") > 3) & (F.col("entry") != ""))
        lexicon.weights |= {r.entry: r.weight for r in heavy.collect()}
        weighed = with_toxicity(texts, "text", lexicon).select("burden", "toxic").toPandas()
        _fit_curve(lexicon, weighed["burden"].to_numpy(), weighed["toxic"].to_numpy() == 1)
    return lexicon


def with_toxicity(docs: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``burden`` and ``score`` (0 to 1) of the whole text.

    A null or empty text has no burden.  Columns of these names are replaced;
    repeated rows stay.
    """

    @F.arrow_udf("burden double, score double")
    def weigh(texts: pa.Array) -> pa.Array:
        automaton = lexicon.automaton()
        burdens = [lexicon.burden(t.as_py(), automaton) for t in texts]
        return pa.StructArray.from_arrays([pa.array(burdens, pa.float64()), pa.array(map(lexicon.score, burdens), pa.float64())], names=["burden", "score"])

    found = docs.withColumn("__found", weigh(text_col))
    return found.withColumns({"burden": F.col("__found.burden"), "score": F.col("__found.score")}).drop("__found")
