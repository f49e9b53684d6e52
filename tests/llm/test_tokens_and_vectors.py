"""Packing, tokenisation and neighbour search against libraries and brute force."""

from __future__ import annotations

import base64
import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, neighbours, packing

PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "\xa0", "\x85", " é", "'s", "'LL", "1", "٣", "!", "...", "日本", "\0", "\x1c", "Σ", "J̌", "😀", "é", "<|endoftext|>"]


def _texts(n):
    rng = random.Random(4)
    return [None, "", " ", "x" * 50_000, "ab " * 9000] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_like_tiktoken_and_back(spark, tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"), encoding="utf-8") as file:
        ranks = file.read()
    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    docs = spark.createDataFrame([(t,) for t in _texts(3000)], "text string")
    found = bpe.decode(bpe.encode(docs, "text", ranks), "token_ids", ranks).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.token_ids == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_ranks_out_of_order():
    # A made-up table where merging "ab" makes a pair of lower rank.
    ranks = {bytes([b]): b for b in range(256)} | {b"aba": 300, b"ab": 301, b"abab": 299}
    merger = bpe.RankMerger(ranks)
    for piece in (b"ababab", b"abab", b"aabbab", b"ababababa"):
        assert merger.merge([b"xy", piece, b"ab"])[1] == np.array(merger._one_by_one(piece), "<u4").tobytes()


def test_word_tokenizer_like_its_library(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = [t or "" for t in _texts(3000)]
    for text, ids in zip(texts, packing.WordTokenizer(definition).encode(pa.array(texts)).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


# Lots of 200 pieces are far too few for lengths spread over the whole capacity.
@pytest.mark.parametrize(("lot", "waste"), [(200, 0.03), (100_000, 0.01)])
def test_packing_leaves_no_gaps_and_little_room(spark, lot, waste):
    lengths = np.random.default_rng(1).integers(1, 101, 3000).tolist() + [100, 100, 1, 1]
    pieces = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    found = packing.pack(pieces, capacity=100, lot=lot).collect()
    assert collections.Counter((r.id, r.length) for r in found) == collections.Counter((i // 2, n) for i, n in enumerate(lengths))
    places = collections.defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(places) <= (1 + waste) * packing.least_sequences(np.array(lengths), 100) + 2


def test_lower_bound_counts_halves():
    assert packing.least_sequences(np.array([60] * 10), 100) == 10
    assert packing.least_sequences(np.array([34] * 9), 100) >= 4.5 - 1e-9


def test_short_pieces_fill_all_but_one_sequence(spark):
    lengths = np.random.default_rng(1).integers(1, 30, 5000).tolist()
    found = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long"), capacity=100, lot=500)
    assert found.select("sequence_id").distinct().count() == -(-sum(lengths) // 100)


def _brute(rows, query, vector, k):
    scored = sorted((-float(np.dot(v, vector)), i) for i, v in rows if i != query)
    return [(i, -s) for s, i in scored[:k]]


@pytest.mark.parametrize("found", [0.96, 0.001])
def test_neighbours_of_few_and_many(spark, monkeypatch, found):
    monkeypatch.setattr(neighbours, "BLOCK", 256)
    rng = np.random.default_rng(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((2000, 8)).round(3))]
    vectors += [(3000 + i, vectors[40][1]) for i in range(300)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), vectors[0]]
    table = spark.createDataFrame(vectors + odd, "id long, v array<double>")
    asks = F.col("id") % 20 == 0
    got = collections.defaultdict(list)
    for r in sorted(neighbours.nearest(table, "id", "v", asks, found=found).collect(), key=lambda r: r["rank"]):
        got[r.query_id].append((r.id, r.score))
    assert set(got) == {i for i, _ in vectors if i % 20 == 0}
    recall = []
    for query, vector in vectors:
        if query % 20 == 0:
            expected = _brute(vectors, query, vector, 20)
            assert len(got[query]) == 20
            recall.append(len({i for i, _ in expected} & {i for i, _ in got[query]}) / 20)
    assert np.mean(recall) >= (0.9 if found > 0.5 else 0.3)
    assert [i for i, _ in got[40]] == [3000 + i for i in range(20)] or got[40][0][1] > got[40][-1][1]


def test_neighbours_outside_a_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 256)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4500, 16))
    vectors[0, 0] = -4
    vectors[::3] = vectors[0] + 0.01 * rng.standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, v array<double>")
    got = collections.defaultdict(set)
    for r in neighbours.nearest(table, "id", "v", F.col("id") % 20 == 0).collect():
        got[r.query_id].add(r.id)
    recall = {True: [], False: []}
    for query in range(0, len(vectors), 20):
        scores = vectors @ vectors[query]
        scores[query] = -2
        recall[query % 3 == 0].append(len(got[query] & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(recall[True]) >= 0.9 and np.mean(recall[False]) >= 0.9, {c: np.mean(r) for c, r in recall.items()}


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0]), (2, [0.5, 0.5])], "vec_id long, v array<float>")
    found = neighbours.nearest(table, "vec_id", "v", F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 1.0), (2, 0.5)]
    assert neighbours.nearest(table.limit(0), "vec_id", "v", F.lit(True)).count() == 0
