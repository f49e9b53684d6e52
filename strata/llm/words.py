"""Words of texts: runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that are neither ASCII letters or digits nor part of another character end a word.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def numbered_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """(text, word) for each word of the texts in turn, as numbers, and the distinct
    words that the second ones number.  Null texts have none."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(WORD_BYTES))
    cut = pc.split_pattern(pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, offsets, plain], offset=texts.offset), b" ")
    numbered = cut.values.dictionary_encode()
    text, word = pc.list_parent_indices(cut).to_numpy(), numbered.indices.to_numpy()
    there = pc.binary_length(numbered.dictionary).to_numpy()[word] > 0 if len(word) else np.empty(0, bool)
    return text[there], word[there], numbered.dictionary
