"""Byte-level BPE encoding and decoding.

A text is split by a pattern, and each piece is merged on its own: of all pairs
of neighbours that form a token, the one of lowest rank merges first, the leftmost
of equals.  The next merge comes from a rank queue: a bucket per rank holds the
positions where that merge was possible, and a bitmap in two levels marks the
buckets in use, so that finding the lowest takes two find-first-set steps however
much is queued.  The parts of a piece form a linked list; a position whose
neighbours have merged since stays in its bucket and is skipped when it comes up.

Pieces don't touch each other, so all new pieces of many texts share one queue, and
each rank merges in all of them at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.pieces import Memory, glued, joined_by_word, packed

# Contractions, words, numbers and other marks with the space before them, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space after white space and before more of it, or before the end: the split
# pattern keeps such runs together.  \0 marks word starts here, so texts that hold it count too.
SPACED_OUT = r"[\t-\r\x{85}\p{Z}] ([\t-\r\x{85}\p{Z}]|$)|\x00"
# Bytes of text whose new pieces share one queue: more of them cost few further steps,
# but a worker's memory grows with them.
TOGETHER = 6 << 20
RANKED_AT_ONCE = 1 << 18


def _lowest(marks: int) -> int:
    """The number of the lowest set bit."""
    return (marks & -marks).bit_length() - 1


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.diff(places, prepend=-1) > 0]


class RankMerger:
    """Merges pieces by a table of ranks.  Every single byte must have one.

    Neighbouring ranks share a shelf as long as none of their merges can make a pair
    of the same shelf: the merges of one shelf then only compete where they touch.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.none = max(ranks.values()) + 1  # the rank of pairs that form no token
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, merged = np.array(pairs or [(-1, self.none)], np.int64).T.copy()
        self.merged = merged.astype(np.int32)
        first_use = np.full(self.none + 1, self.none)  # the lowest later rank of a pair that holds the token
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            later = self.merged > part
            np.minimum.at(first_use, part[later], self.merged[later])
        self.shelf, self.starts, limit = np.full(self.none + 1, -1, np.int32), [], 0
        for rank, use in enumerate(first_use[: self.none].tolist()):
            if rank >= limit:
                self.starts.append(rank)
                limit = self.none
            self.shelf[rank], limit = len(self.starts) - 1, min(limit, use)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], np.int32(self.none))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece."""
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        n = int(ends[-1]) if len(ends) else 0
        if not n:
            return [b""] * len(pieces)
        # Part i starts at byte i; place n stands for the end of every piece.
        token = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends[ends > 0] - 1] = n
        before[np.concatenate([[0], ends[:-1]])] = n
        after[n] = n
        rank = np.concatenate([self._rank(token[i : i + RANKED_AT_ONCE], token[after[i : i + RANKED_AT_ONCE]]) for i in range(0, n + 1, RANKED_AT_ONCE)])
        rank[n] = self.none
        buckets: dict[int, list[np.ndarray]] = {}
        marks = [0] * len(self.starts)  # bit r of a shelf: the bucket of its rank r is in use
        used = 0  # bit s: shelf s is in use
        fresh, uncertain = np.arange(n), []
        while True:
            fresh = fresh[rank[fresh] < self.none]
            fresh = fresh[np.argsort(rank[fresh], kind="stable")]
            cuts = np.flatnonzero(np.diff(rank[fresh], prepend=-1))
            found = rank[fresh[cuts]]
            for r, shelf, a, b in zip(found.tolist(), self.shelf[found].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(fresh)]):
                buckets.setdefault(r, []).append(fresh[a:b])
                marks[shelf] |= 1 << r - self.starts[shelf]
                used |= 1 << shelf
            if not used:
                break
            shelf, queued, changed = _lowest(used), [], []
            used &= used - 1
            while marks[shelf]:
                queued += buckets.pop(self.starts[shelf] + _lowest(marks[shelf]))
                marks[shelf] &= marks[shelf] - 1
            i = _distinct(np.concatenate(queued))
            while len(i := i[self.shelf[rank[i]] == shelf]):  # the others are stale
                # In a run of equal pairs every other one merges, from the left, unless
                # a pair of lower rank touches the run.
                now, j = rank[i], after[i]
                head = np.append(True, (i[1:] != j[:-1]) | (now[1:] != now[:-1]))
                run = np.flatnonzero(head)
                free = (rank[before[i[run]]] > now[run])[np.cumsum(head) - 1]
                odd = (np.arange(len(i)) - np.repeat(run, np.diff(np.append(run, len(i))))) % 2
                i, waiting = i[(go := free & (odd == 0) & (rank[j] >= now))], i[~go]
                j = after[i]
                end = after[j]
                token[i], token[j], rank[j] = rank[i], -1, self.none
                after[i], before[end] = end, i
                left = before[i]
                near = np.concatenate([i, left[left < n]])
                rank[near] = self._rank(token[near], token[after[near]])
                early = near[(rank[near] < self.none) & (self.shelf[rank[near]] <= shelf)]
                uncertain.append(early)
                rank[early] = self.none
                changed.append(near)
                i = waiting
            fresh = _distinct(np.concatenate([fresh[:0], *changed]))
        alive = token[:n] >= 0
        ids, stops = token[:n][alive].astype("<u4").tobytes(), (4 * np.cumsum(alive)[ends - 1]).tolist()
        packed_ids = [ids[a:b] for a, b in zip([0, *stops[:-1]], stops)]
        for at in np.unique(np.searchsorted(ends, np.concatenate(uncertain), side="right")).tolist() if uncertain else ():
            packed_ids[at] = packed(self._one_by_one(pieces[at]))
        return packed_ids

    def _one_by_one(self, piece: bytes) -> list[int]:
        """For pieces where a merge made a pair of lower rank than its own, which
        must go before further merges of that rank."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, self.none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.none:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


class BytePairEncoder:
    """Ids of whole texts by a file of ranks: lines of a base64 token and its rank.

    Most spaces between words start a new piece whatever stands around them, so
    texts are put together word by word; only those with longer runs of white
    space are split as a whole.
    """

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())
        self.split = regex.compile(pattern).findall
        self.merger = RankMerger(self.ranks)
        self.pieces = Memory(self._encode_pieces)
        self.words = Memory(self._encode_words)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [p.encode() for p in pieces]
        merged = iter(self.merger.merge([p for p in raw if p not in self.ranks]))
        return [packed([self.ranks[p]]) if p in self.ranks else next(merged) for p in raw]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        # A space and letters are one piece: no need to look.
        split = [[w] if w[1:].isalpha() and w[0] == " " else self.split(w) for w in words]
        new = list({p for pieces in split for p in pieces})
        ids = dict(zip(new, self.pieces.of(pa.array(new, pa.string())).to_pylist()))
        return [ids[pieces[0]] if len(pieces) == 1 else b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Packed ids of each text."""
        whole = pc.match_substring_regex(texts, SPACED_OUT)
        words = pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 ")
        ids = joined_by_word(words, self.words.of, "\0")
        if not pc.any(whole).as_py():
            return ids
        alone = iter(self._encode_words(texts.filter(whole).to_pylist()))
        return pa.array([next(alone) if w else i for w, i in zip(whole.to_pylist(), ids.to_pylist())], pa.binary())


@lru_cache(maxsize=1)
def _encoder(rank_file: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """One encoder for each worker: tasks that follow each other share its memory."""
    return BytePairEncoder(rank_file, pattern)


def encode(docs: DataFrame, text_col: str, ranks: str, name: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` as array ``name``.

    ``ranks`` is the text of a rank file: a base64 token and its rank on each line.
    No special tokens are added or recognised.  A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, pattern)
        parts = slices(pa.record_batch({"text": pc.fill_null(texts, "")}), "text", TOGETHER)
        ids = pa.concat_arrays([pa.array([], pa.binary()), *(encoder.encode(part.column("text")) for part in parts)])
        ends = np.cumsum(np.append(0, pc.binary_length(ids).to_numpy() // 4), dtype=np.int32)
        data = ids.buffers()[2]
        return pa.ListArray.from_arrays(ends, np.frombuffer(data or b"", "<i4", ends[-1]))

    return docs.withColumn(name, ids_of(text_col))


def decode(docs: DataFrame, ids_col: str, ranks: str, name: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the bytes that the token ids of ``ids_col`` stand for as binary
    ``name``: the UTF-8 form of the encoded text.  Null ids count as none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        return glued(_encoder(shared.value, pattern).tokens.take(ids.flatten()), np.append(0, np.cumsum(lengths)))

    return docs.withColumn(name, bytes_of(ids_col))
