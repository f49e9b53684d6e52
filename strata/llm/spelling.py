"""Spelling variants: words of a vocabulary that differ in one character.

If one character was put in, left out or replaced, either the first or the second
half of the word is still whole.  Words meet by their halves, and in each lot of
words a search over suffix ranks finds, for a word, all others that hold one half
exactly and the rest with one error.  The index is that of a text holding the lot's
words between delimiters; the first halves are looked for in the reversed words.  A
search keeps a range of suffixes and extends it one character at a time, for all
words of the lot together.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.broadcast import bounded
from strata.sources.tables import ensure_checkpoint_dir

LOT = 65_536  # words in one index
HELD = 200_000  # counted words that a task holds before it passes them on
# A-Z lower-cased and U+00C0 to U+00FF as they are, in one byte each; a space for all else.
LETTERS = bytes(b if b >= 0xC0 or (b < 128 and chr(b).isalpha()) else 32 for b in range(256)).lower()


def count_words(docs: DataFrame, id_col: str, text_col: str, *, damage_every: int | None = None, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often each run of letters (A-Z, a-z, U+00C0 to U+00FF) stands in the texts:
    ``word`` with A-Z lower-cased, and ``n``.

    ``damage_every`` plants misspellings to test against: where it divides the crc32 h
    of ``<id>:<run>``, the run loses its code point h % length.  A null id counts as
    empty, a null text has no words, and repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column("doc"), batch.column("text")):
                start = zlib.crc32(f"{doc.as_py()}:".encode())
                for run, n in Counter((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()).items():
                    if damage_every:
                        h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                        if h % damage_every == 0:
                            run = run[: h % len(run)] + run[h % len(run) + 1 :]
                    if len(run) >= least_length:
                        found[run] += n
                if len(found) > HELD:
                    yield rows()
                    found.clear()
        yield rows()

    source = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc"), F.col(text_col).alias("text"))
    return source.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _expanded(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, k) for each k from 0 up to ``sizes[i]``."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordIndex:
    """Suffix ranks of distinct sorted words between delimiters."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(["\0", *(w + "\0" for w in words)]).encode("utf-32-le"), "<u4")
        self.alphabet, codes = np.unique(text, return_inverse=True)
        self.codes, self.n = codes, len(codes)
        self.starts = np.flatnonzero(codes == 0)  # of word i: its delimiter; its characters follow
        # Delimiters rank by place.  So all suffixes differ, and suffix i is that of the
        # delimiter before word i.
        rank = np.where(codes == 0, np.cumsum(codes == 0) - 1, codes + len(words))
        reach = 1
        while True:
            pairs = rank * (2 * self.n) + np.append(rank[reach:], np.zeros(min(reach, self.n), np.int64))
            order = np.argsort(pairs, kind="stable")
            rank[order] = np.cumsum(np.diff(pairs[order], prepend=-1) > 0) - 1
            if rank[order[-1]] == self.n - 1:
                break
            reach *= 2
        self.previous = codes[order - 1]  # the character before each suffix
        places = np.where(order == 0, self.n, np.arange(self.n))  # nothing stands before the text
        self.by_character = np.sort(self.previous * (self.n + 1) + places)

    def extend(self, code: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes in low..high with ``code`` put before them."""
        base = code * (self.n + 1)
        return np.searchsorted(self.by_character, base + low), np.searchsorted(self.by_character, base + high)

    def _before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range, code) for all letters that stand before a suffix of each range."""
        # Words with the same half ask for the same range: each is looked at once.
        ranges, of = np.unique(low * (self.n + 1) + high, return_inverse=True)
        first, sizes = ranges // (self.n + 1), ranges % (self.n + 1) - ranges // (self.n + 1)
        which, place = _expanded(sizes)
        width = len(self.alphabet)
        found = np.unique(which * width + self.previous[place + first[which]])
        found = found[found % width > 0]
        counts = np.bincount(found // width, minlength=len(ranges))
        asked, nth = _expanded(counts[of])
        return asked, found[(np.cumsum(counts) - counts)[of[asked]] + nth] % width

    def one_error(self, asking: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``asking``, word) of words at distance one that share the
        last ``exact`` characters.  ``asking`` holds numbers of words."""
        start = self.starts[asking]
        length = self.starts[asking + 1] - start - 1
        low, high = np.zeros(len(asking), np.int64), np.full(len(asking), len(self.starts), np.int64)
        for t in range(int(exact.max(initial=0))):
            now = np.flatnonzero(exact > t)
            low[now], high[now] = self.extend(self.codes[start[now] + length[now] - t], low[now], high[now])
        rest = length - exact
        clean = faulty = (np.empty(0, np.int64),) * 3  # (place in asking, low, high)
        for left in range(int(rest.max(initial=0)), -1, -1):  # characters still to match
            now = np.flatnonzero(rest == left)
            clean = tuple(map(np.append, clean, (now, low[now], high[now])))
            of, code = self._before(*clean[1:])
            wider = clean[0][of], *self.extend(code, clean[1][of], clean[2][of])
            faulty = tuple(map(np.append, faulty, wider))  # one put in
            if not left:
                break
            replaced = code != self.codes[start[wider[0]] + left]
            skipped = tuple(np.append(a, b[replaced]) for a, b in zip(clean, wider))  # left out, or replaced
            clean, faulty = (self._matching(start, left, *found) for found in (clean, faulty))
            faulty = tuple(map(np.append, faulty, skipped))
        word, end = self.extend(0, *faulty[1:])
        found = np.unique(faulty[0][word < end] * self.n + word[word < end])
        return found // self.n, found % self.n

    def _matching(self, start: np.ndarray, left: int, of: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = self.extend(self.codes[start[of] + left], low, high)
        return of[low < high], low[low < high], high[low < high]


def _search(lot: pa.Table) -> pa.Table:
    """The near words of one lot's asking rows: how many, and the most frequent."""
    n, key, asks, here, (first, *_) = (lot.column(c).to_numpy() for c in ("n", "key", "asks", "here", "first"))
    spelled = lot.column("word").to_pylist()
    words = sorted(set(spelled))
    number = {w: i for i, w in enumerate(words)}
    of = np.fromiter(map(number.__getitem__, spelled), np.int64, len(spelled))
    order = np.array(sorted(range(len(words)), key=lambda i: words[i][::-1]) if first else range(len(words)))
    index, place = WordIndex([words[i][::-1] if first else words[i] for i in order]), np.argsort(order)
    count = np.zeros(len(words), np.int64)
    count[of] = n
    asking = of[asks]
    lengths = np.array([len(words[i]) for i in asking], np.int64)
    query, found = index.one_error(place[asking], lengths // 2 if first else lengths - lengths // 2)
    found = order[found]
    # A word may be here for another half, or only to ask.
    _, key = np.unique(key, return_inverse=True)
    right = np.isin(found * len(key) + key[asks][query], (of * len(key) + key)[here])
    if not first:  # words that share the first half too were found by it
        right &= ~np.array([words[v].startswith(words[u][: len(words[u]) // 2]) for u, v in zip(asking[query].tolist(), found.tolist())], bool)
    query, found = query[right], found[right]
    best = np.lexsort((found, -count[found], query))
    top = best[np.diff(query[best], prepend=-1) > 0]
    form = np.full(len(asking), -1)
    form[query[top]] = found[top]
    return pa.table(
        {
            "word": pa.array([words[i] for i in asking], pa.string()),
            "n": count[asking],
            "n_near": np.bincount(query, minlength=len(asking)),
            "form": pa.array([words[i] if i >= 0 else None for i in form.tolist()], pa.string()),
            "form_n": pa.array(count[form], pa.int64(), mask=form < 0),
        }
    )


def near_words(words: DataFrame, *, lot: int = LOT) -> DataFrame:
    """For each of ``words`` (``word``, distinct and of at least two characters, and
    ``n``): ``n_near``, the words that differ in one character put in, left out or
    replaced, and of these the most frequent, ``form``, with its count ``form_n``.
    Among equals the smallest comes first.

    Words meet in lots by the hash of a half.  A half that more than ``lot`` words
    share is spread over several lots, and the words asking visit all of these.
    """
    ensure_checkpoint_dir(words.sparkSession)
    sides, length = [], F.length("word")
    for first in (True, False):
        # A near word's half may be a character shorter or longer than this one's.
        own = F.floor(length / 2) if first else F.ceil(length / 2)
        other = F.floor((length - 1) / 2) if first else F.ceil((length + 1) / 2)
        wider = F.when(own == other, own + (1 if first else -1)).otherwise(other)
        halves = F.explode(F.array(F.struct(own.alias("size"), F.lit(True).alias("asks")), F.struct(wider.alias("size"), F.lit(False).alias("asks")))).alias("half")
        keyed = words.select("word", "n", halves)
        half = F.substring("word", F.lit(1), F.col("half.size").cast("int")) if first else F.expr("right(word, cast(half.size AS int))")
        sides.append(keyed.select("word", "n", F.xxhash64(F.lit(first), half).alias("key"), "half.asks", F.lit(first).alias("first")))
    rows = sides[0].unionByName(sides[1]).checkpoint()
    lots = F.lit(max(1, -(-rows.count() // lot)))
    crowded = rows.groupBy("key").count().where(F.col("count") > lot).select("key", F.ceil(F.col("count") / lot).cast("int").alias("blocks"))
    spread = rows.join(bounded(crowded), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    home = F.pmod(F.hash("word"), F.col("blocks"))
    visits = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(home))
    placed = spread.select("word", "n", "key", "asks", "first", home.alias("home"), F.explode(visits).alias("block"))
    placed = placed.withColumn("here", F.col("home") == F.col("block"))
    dealt = placed.groupBy("first", F.pmod(F.xxhash64("key", "block"), lots).alias("lot"))
    found = dealt.applyInArrow(_search, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form"))).alias("best")
    return found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best).select("word", "n", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def with_roots(words: DataFrame, *, least_ratio: int = 10) -> DataFrame:
    """``words`` as ``near_words`` returns them, with ``form`` and ``form_n`` kept only
    where the form is at least ``least_ratio`` (2 or more) times as frequent, and
    ``root``: the last word reached by following forms, or the word itself."""
    close = F.col("form_n") >= least_ratio * F.col("n")
    found = words.withColumns({"form": F.when(close, F.col("form")), "form_n": F.when(close, F.col("form_n"))}).checkpoint()
    # Each step doubles the forms passed.  Counts grow with every form, so paths are short.
    links = found.where("form is not null").select(F.col("word").alias("at"), F.col("form").alias("next"))
    onward = links.join(links.select(F.col("next").alias("at")).distinct(), "at", "left_semi")
    while True:
        onward = bounded(onward)
        further = onward.alias("a").join(onward.alias("b"), F.col("a.next") == F.col("b.at"), "left")
        if not further.where("b.at is not null").limit(1).count():
            break
        onward = further.select("a.at", F.coalesce("b.next", "a.next").alias("next"))
    reached = found.join(onward, F.col("form") == F.col("at"), "left")
    return reached.select(*found.columns, F.coalesce("next", "form", "word").alias("root"))
