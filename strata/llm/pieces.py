"""Token ids of whole texts, put together from the ids of their words.

Tokenisers cut a text into small pieces and encode each on its own, so a piece
always has the same ids.  Texts repeat their words far more often than they
bring new ones: Arrow numbers the distinct words of a slice of texts, only those
are looked up or encoded, and each text's ids are joined from the numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 400_000


class Memory:
    """Token ids by word.  Words not yet known are worked out together.

    Words and ids lie in two Arrow arrays, a few bytes each and no Python object per
    word.  When more than ``limit`` words are held, those not asked for longest go.
    """

    def __init__(self, work_out: Callable[[list[str]], Iterable[bytes]], limit: int = REMEMBERED):
        self.work_out, self.limit, self.turn = work_out, limit, 0
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.last_turn = np.empty(0, np.int32)

    def of(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word; ``words`` holds no word twice."""
        self.turn += 1
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        places = at.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.words) + np.arange(len(new))
        if len(new):
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, pa.array(self.work_out(new.to_pylist()), pa.binary())])
            self.last_turn = np.append(self.last_turn, np.zeros(len(new), np.int32))
        self.last_turn[places] = self.turn
        found = self.ids.take(pa.array(places))
        if len(self.words) > self.limit:
            latest = pa.array(np.argsort(-self.last_turn, kind="stable")[: self.limit // 2])
            self.words, self.ids, self.last_turn = self.words.take(latest), self.ids.take(latest), self.last_turn[latest]
        return found


def packed(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.fromiter(ids, "<u4").tobytes()


def glued(parts: pa.BinaryArray, ends: np.ndarray) -> pa.BinaryArray:
    """Neighbours joined: value i holds the parts from ``ends[i]`` up to ``ends[i + 1]``."""
    if not len(parts):
        return pa.array([b""] * (len(ends) - 1), pa.binary())
    _, offsets, data = parts.buffers()
    cuts = np.frombuffer(offsets, np.int32, len(parts) + 1)[ends]
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(cuts), data or pa.py_buffer(b"")])


def joined_by_word(texts: pa.Array, ids_of: Callable[[pa.StringArray], pa.BinaryArray], separator: str = " ") -> pa.BinaryArray:
    """For each text, what ``ids_of`` gives for its words between separators,
    joined.  ``ids_of`` sees each distinct word once; two separators in a row have
    an empty word between them."""
    words = pc.split_pattern(texts, separator)
    numbered = words.values.dictionary_encode()
    return glued(ids_of(numbered.dictionary).take(numbered.indices), words.offsets.to_numpy())
