"""Harmonic packing: every id once, no gaps, no padding."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import harmonic


@pytest.mark.parametrize("lengths", [[1], [64], [63, 1], [640, 65], [30] * 7, list(range(1, 200)), [1] * 500, np.random.default_rng(1).integers(1, 60, 4000).tolist()])
def test_places(lengths):
    pieces = harmonic.harmonic_places(np.array(lengths), 64)
    assert (pieces[:, 2] > 0).all()
    for by, at, whole in ((0, 1, lengths), (3, 4, None)):
        groups = collections.defaultdict(list)
        for piece in pieces.tolist():
            groups[piece[by]].append((piece[at], piece[2]))
        assert len(groups) == (len(lengths) if whole else pieces[:, 3].max() + 1)
        totals = collections.Counter()
        for group, parts in groups.items():
            end = 0
            for start, length in sorted(parts):
                assert start == end
                end += length
            totals[end] += 1
            assert end == whole[group] if whole else end <= 64 and end.bit_count() == 1
    assert sum(n for total, n in totals.items() if total < 64) <= 6
    if len(lengths) == 4000:
        assert collections.Counter(pieces[:, 0].tolist()).most_common()[1000][1] == 1  # most stay whole


def test_documents_come_back(spark, odd_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").distinct().withColumnRenamed("source", "start")
    found = harmonic.pack_harmonic(docs, "doc_id", "text", definition, capacity=256, lot_tokens=20_000).collect()
    ids, filled = collections.defaultdict(list), collections.defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
        ids[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert all(n <= 256 and n.bit_count() == 1 for n in filled.values())
    texts = collections.defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(library.encode(r.text or "", add_special_tokens=False).ids + [2])
    for doc, expected in texts.items():
        assert sum(map(len, expected)) == sum(len(part) for _, part in ids[doc])
        if len(expected) == 1:
            assert sum((part for _, part in sorted(ids[doc])), []) == expected[0]


def test_no_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert harmonic.pack_harmonic(spark.createDataFrame([], "id string, text string"), "id", "text", file.read()).count() == 0
