"""Quality rules over whole texts, compiled from a table into one projection.

The measures are column expressions over the text's words and lines, and each
rule is a threshold on a ratio of two measures.  Everything runs inside Spark's
own expressions, row by row, without a shuffle.

Higher-order functions work out an expression again for each element that uses
it, so values used inside one are bound first (``_let``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
# Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that for it was as with be by on are this from or an at".split(),
    "fr": "le la les de des et un une en dans est que pour sur pas du".split(),
    "de": "der die das und von zu mit den ist nicht ein eine im für auf".split(),
    "es": "el la los las de y en del por con no su para se lo al un".split(),
}
ALL_STOP_WORDS = sorted(set().union(*STOP_WORDS.values()))


@dataclass(frozen=True)
class Rule:
    """``least`` <= ``part`` / ``whole`` <= ``most``, in measures of a text."""

    part: str
    whole: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        part, whole = F.col(self.part).cast("double"), F.col(self.whole).cast("double")
        held = F.lit(True)
        if self.least is not None:
            held &= part >= self.least * whole
        if self.most is not None:
            held &= part <= self.most * whole
        return held


# Keeps out word lists and fragments, symbol noise, tables, shouting and pages of
# repeated lines.
RULES = (
    Rule("word_chars", "n_words", least=2, most=15),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_capitals", "word_chars", most=0.4),
    Rule("n_stop_words", "n_words", least=0.02),
    Rule("n_dup_lines", "n_lines", most=0.5),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_capitals", "n_lines")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more.

    Windows are sorted by hash; those next to an equal one give their positions,
    and each position adds the words up to the next one, ``window`` at most.
    """

    def positions(marked: Column) -> Column:
        beside_equal = lambda x, i: (F.get(marked, i - 1)["h"] == x["h"]) | (F.get(marked, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(marked, beside_equal), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.get(at, i + 1) - x, F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def hashed(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]).alias("h"), i.alias("at")),
        )

    # Most texts repeat no window: they need no sorting.
    def count(marked: Column) -> Column:
        some = F.size(F.array_distinct(F.transform(marked, lambda x: x["h"]))) < F.size(marked)
        return F.when(some, _let(F.sort_array(marked), lambda m: _let(positions(m), covered))).otherwise(F.lit(0).cast("long"))

    return _let(words, lambda w: _let(hashed(w), count))


def measures(text: Column) -> Column:
    """A struct of longs, the fields of ``MEASURES``.

    Words are runs without ASCII white space and lines are split at ``\\n``; lines
    without a word don't count.  A null text has no words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> list[Column]:
        return [
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(ALL_STOP_WORDS))).alias("n_stop_words"),
        ]

    def of_lines(n: Column) -> list[Column]:
        return [F.size(n).alias("n_lines"), (F.size(n) - F.size(F.array_distinct(n))).alias("n_dup_lines")]

    return F.struct(
        _let(words, lambda w: F.struct(*of_words(w))).alias("words"),
        _let(lines, lambda n: F.struct(*of_lines(n))).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
    )


def judge_quality(docs: DataFrame, text_col: str, rules: Sequence[Rule] = RULES, *, lang_col: str | None = None, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words, or when over
    ``most_repeated`` of them lie in repeated three-word windows; the others are
    kept when all ``rules`` hold.  Rules on stop words are waived where ``lang_col``
    names a language that has no list of them.  A null or empty text fails.  Columns
    of these names are replaced; repeated rows stay.
    """
    m = "__measures"
    found = docs.drop(*MEASURES, "base_failed", "kept").withColumn(m, measures(F.col(text_col)))
    place = {c: m for c in MEASURES} | dict.fromkeys(("n_words", "word_chars", "n_repeat_words", "n_stop_words"), f"{m}.words") | dict.fromkeys(("n_lines", "n_dup_lines"), f"{m}.lines")
    found = found.withColumns({c: F.col(f"{place[c]}.{c}").cast("long") for c in MEASURES}).drop(m)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    unlisted = F.coalesce(~F.col(lang_col).isin(list(STOP_WORDS)), F.lit(False)) if lang_col else F.lit(False)
    kept = reduce(Column.__and__, [r.holds() | unlisted if r.part == "n_stop_words" else r.holds() for r in rules], ~failed)
    return found.withColumns({"base_failed": failed, "kept": kept})
