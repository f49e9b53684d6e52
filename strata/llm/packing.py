"""Packing tokenised documents into sequences of fixed capacity.

Best-fit decreasing puts each piece, longest first, into the fullest sequence
that still takes it.  It runs on lots of some ten thousand pieces side by side.
A lower bound from dual-feasible functions tells how many sequences a lot needs
at least; sequences above the bound are a gap.  A lot with a gap gives up its
emptiest sequences, and the documents in them are dealt into new lots, with those
of other lots, and packed again.  Each round works on far fewer pieces than the
one before, and the last is a single lot.  Documents are mostly short, and then no
more than the last sequence has room left; lots of few pieces, most of them over half
the capacity, can end a few per cent above the bound.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.pieces import Memory, glued, joined_by_word, packed
from strata.sources.tables import ensure_checkpoint_dir

CAPACITY = 4096
LOT = 32_768
TOGETHER = 4 << 20  # bytes of text tokenised together
# What the vocabulary file's own pre-tokeniser keeps of a normalised text.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokenizer:
    """Ids of whole texts by a word-based BPE vocabulary of the ``tokenizers``
    library, one whose pieces end in ``</w>`` and never hold white space."""

    def __init__(self, definition: str):
        # A task has one core; the library's threads would only hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cut = regex.compile(WORD_PIECES).findall
        self.pieces = Memory(self._encode_pieces)
        self.words = Memory(self._encode_words)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        lines = [" ".join(pieces[i : i + 256]) for i in range(0, len(pieces), 256)]
        # A few lines at a time: the library keeps far more of each than its ids.
        some = (self.tokenizer.encode_batch_fast(lines[i : i + 16], add_special_tokens=False) for i in range(0, len(lines), 16))
        ids = np.concatenate([np.array(e.ids, "<u4") for encoded in some for e in encoded])
        stops = 4 * (np.flatnonzero(self.ends[ids]) + 1)
        data, starts = ids.tobytes(), [0, *stops[:-1].tolist()]
        return [data[a:b] for a, b in zip(starts, stops.tolist())]

    def _cut(self, word: str) -> list[str] | None:
        """The pieces of a word, or None where cutting before normalising the whole
        could differ: inner white space, and letters that case or accents change
        in context."""
        if word.isascii():
            if word.isalpha():
                return [word.lower()]
            return self.cut(word.lower()) if len(word.split()) == 1 else None
        form = unicodedata.normalize("NFC", word).lower()
        same = len(form.split()) == 1 and "Σ" not in word and unicodedata.is_normalized("NFC", form)
        return self.cut(form) if same else None

    def _encode_words(self, words: list[str]) -> list[bytes]:
        cut = [self._cut(w) for w in words]
        pieces = pa.array([p or [] for p in cut], pa.list_(pa.string()))
        numbered = pieces.values.dictionary_encode()
        joined = glued(self.pieces.of(numbered.dictionary).take(numbered.indices), pieces.offsets.to_numpy()).to_pylist()
        others = [i for i, p in enumerate(cut) if p is None]
        if others:
            for i, whole in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
                joined[i] = packed(whole.ids)
        return joined

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Packed ids of each text."""
        return joined_by_word(pc.replace_substring(texts, "\n", " "), self.words.of)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokeniser for each worker: tasks that follow each other share its memory."""
    return WordTokenizer(definition)


def tokenised_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, *, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids, then ``end_id``, cut into pieces of ``capacity``:
    columns ``id_col``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).

    ``vocabulary`` is the text of the tokeniser's JSON file.  A null or empty text
    is a piece with ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end, width = packed([end_id]), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                rows = []
                texts = pc.fill_null(part.column("text"), "")
                for doc, ids in zip(part.column("doc").to_pylist(), tokenizer.encode(texts).to_pylist()):
                    ids += end
                    rows += [(doc, n, at // 4, len(ids[at : at + width]) // 4, ids[at : at + width]) for n, at in enumerate(range(0, len(ids), width))]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    kind = docs.schema[id_col].dataType.simpleString()
    arrow = pa.schema([("doc", docs.limit(0).select(id_col).toArrow().schema.field(0).type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return source.mapInArrow(cut, f"doc {kind}, piece int, start long, length long, ids binary").withColumnRenamed("doc", id_col)


def least_sequences(lengths: np.ndarray, capacity: int) -> float:
    """A lower bound on the sequences that ``lengths`` need, before rounding up.

    The greatest sum over two families of dual-feasible functions: one counts a
    length over capacity - e as a whole sequence and drops those below e; the
    other rounds shares of the capacity down to multiples of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(float)
    size = np.arange(capacity + 1)
    below, filled = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    dropped = below[-1] - below[capacity - e] + (filled[capacity - e] - filled[e - 1]) / capacity
    rounded = []
    for k in range(1, 33):
        share = size * (k + 1)
        rounded.append(count @ np.where(share % capacity == 0, size / capacity, share // capacity / k))
    return max(filled[-1] / capacity, dropped.max(), *rounded)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """(sequence, offset) of each length, which must come longest first, and the
    free room of each sequence."""
    rooms = [[] for _ in range(capacity + 1)]  # sequences by free room
    some = 0  # bit r: rooms[r] holds a sequence
    sequence, offset, free = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    for i, length in enumerate(lengths.tolist()):
        fits = some >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            to = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            to, room = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i] = to, capacity - room
        free[to] = room - length
        if free[to]:
            rooms[free[to]].append(to)
            some |= 1 << free[to]
    return sequence, offset, free


def _filler(length_col: str, capacity: int, turn: int, final: bool):
    """Packs one lot.  Pieces of sequences that the lot gives up come back open."""

    def fill(table: pa.Table) -> pa.Table:
        lengths = table.column(length_col).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset, free = best_fit(lengths[order], capacity)
        gap = len(free) - least_sequences(lengths, capacity)
        given_up = np.zeros(len(free), bool)
        if not final and gap > 0:
            given_up[np.argsort(free, kind="stable")[-int(np.ceil(gap)) - 1 :]] = True
        first = (turn << 56) + (table.column("__lot")[0].as_py() << 20)
        table = table.take(pa.array(order)).drop_columns(["__lot", "sequence_id", "offset", "__open"])
        for name, values in (("sequence_id", first + sequence), ("offset", offset), ("__open", given_up[sequence])):
            table = table.append_column(name, pa.array(values))
        return table

    return fill


def pack(pieces: DataFrame, length_col: str = "length", *, capacity: int = CAPACITY, lot: int = LOT) -> DataFrame:
    """``pieces`` with ``sequence_id`` (long) and ``offset``, the place in it.

    Sequences hold at most ``capacity`` and have no gaps from 0 on.  Lengths must
    lie between 1 and ``capacity``.  The other columns, of any kind and number,
    only travel along; repeated rows are packed as rows of their own.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "__open", "__lot")]
    nowhere = F.lit(None).cast("long")
    waiting = pieces.select(*names, nowhere.alias("sequence_id"), nowhere.alias("offset"), F.lit(True).alias("__open")).checkpoint()
    placed = []
    while True:
        lots, turn = max(1, -(-waiting.count() // lot)), len(placed)
        # Rows keep their number however often a checkpoint is read.
        dealt = waiting.withColumn("__lot", F.pmod(F.xxhash64(F.lit(turn), F.monotonically_increasing_id()), F.lit(lots)))
        filled = dealt.groupBy("__lot").applyInArrow(_filler(length_col, capacity, turn, lots == 1), waiting.schema).checkpoint()
        placed.append(filled.where("not __open").drop("__open"))
        if lots == 1:
            return reduce(DataFrame.unionByName, placed)
        waiting = filled.where("__open")
