"""Licence notices in documents, found by voting on diagonals.

Every two neighbouring words of a document are hashed and joined to the places of
the same two words in the notices looked for.  Where a notice stands in a text,
its joins share one offset between the two positions: a diagonal.  Joins are
counted by diagonal, diagonals a few words apart are merged, as a word put in or
left out moves the rest of a notice to the next one, and a span counts when it
holds enough of the notice.  Only 64-bit hashes and places travel; texts stay where
they are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.llm.words import words_of

GRAM = 2
# Common pairs like "of the" put lone votes on many diagonals of a long notice; there a
# diagonal takes this many to count.
LONG, VOTES = 32, 3


@dataclass(frozen=True)
class Notice:
    """A phrase that names a licence.  ``exact`` notices count only word for word;
    of others ``share`` of the neighbouring words must be there."""

    phrase: str
    label: str
    exact: bool = False
    share: float = 0.75


NOTICES = (
    Notice("all rights reserved", "all-rights-reserved"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("bsd license", "bsd"),
    Notice("mozilla public license", "mpl"),
    Notice("gnu lesser general public license", "lgpl"),
    Notice("public domain dedication", "public-domain"),
    Notice("creative commons attribution license", "cc-by"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    Notice("redistribution and use in source and binary forms with or without modification are permitted provided that", "bsd"),
    Notice("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    Notice("you may not use this file except in compliance with the license", "apache"),
)


def gram_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A hash of each ``GRAM`` neighbouring words, rolled from the words' own."""
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for k in range(GRAM if len(rolled) else 0):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + single[k : k + len(rolled)]
    return rolled.view(np.int64)


def _places(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """The notices' neighbouring words: (gram, notice, at)."""
    rows = []
    for n, notice in enumerate(notices):
        words = words_of(notice.phrase)
        if len(words) < GRAM:
            raise ValueError(f"a notice must have at least {GRAM} words: {notice.phrase!r}")
        rows += [(int(h), n, i) for i, h in enumerate(gram_hashes(words))]
    return docs.sparkSession.createDataFrame(rows, "gram long, notice int, at int")


def notice_spans(docs: DataFrame, keys: Sequence[str], text_col: str, notices: Sequence[Notice], *, slack: int = 3) -> DataFrame:
    """Where notices stand: ``keys``, ``notice`` (its number), ``start`` (a word's
    number, from 0) and ``share`` (how much of the notice is there).

    Notices may be of any length, whole licence texts included.  Rows with equal
    ``keys`` must hold equal texts; their spans are listed once.
    """

    @F.arrow_udf("array<long>")
    def grams(texts: pa.Array) -> pa.Array:
        hashes = [gram_hashes(words_of(t.as_py())) for t in texts]
        ends = np.cumsum([0, *map(len, hashes)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *hashes]))

    # The list of notices is a parameter: a few thousand rows.
    sizes = [len(words_of(notice.phrase)) - GRAM + 1 for notice in notices]
    traits = docs.sparkSession.createDataFrame(
        [(n, size, (1.0 if notice.exact else notice.share) * size, 0 if notice.exact else slack, VOTES if size >= LONG else 1) for n, (notice, size) in enumerate(zip(notices, sizes))],
        "notice int, size int, needed double, gap int, votes int",
    )
    rolled = docs.select(*keys, F.posexplode(grams(text_col)).alias("pos", "gram"))
    joined = rolled.join(F.broadcast(_places(docs, notices)), "gram")
    # What is there of a notice: a bit for each place, in blocks of 64.
    block, bit = F.shiftright("at", 6).alias("block"), F.expr("shiftleft(1L, at & 63)")
    diagonals = joined.groupBy(*keys, "notice", (F.col("pos") - F.col("at")).alias("start"), block).agg(F.bit_or(bit).alias("there")).join(F.broadcast(traits), "notice")
    along = W.partitionBy(*keys, "notice").orderBy("start")
    votes = F.sum(F.bit_count("there")).over(along.rangeBetween(0, 0))
    counting = diagonals.withColumn("found", votes).where(F.col("found") >= F.col("votes"))
    apart = F.coalesce((F.col("start") - F.lag("start").over(along) > F.col("gap")).cast("int"), F.lit(1))
    merged = counting.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
    blocks = merged.groupBy(*keys, "notice", "span", "size", "needed", "block").agg(F.max(F.struct("found", -F.col("start"))).alias("main"), F.bit_or("there").alias("there"))
    spans = blocks.groupBy(*keys, "notice", "span", "size", "needed").agg(-F.max("main")["col2"], F.sum(F.bit_count("there")).alias("there"))
    spans = spans.toDF(*keys, "notice", "span", "size", "needed", "start", "there").where(F.col("there") >= F.col("needed"))
    return spans.select(*keys, "notice", "start", (F.col("there") / F.col("size")).alias("share"))


def _listed(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def scan_licenses(docs: DataFrame, id_col: str, text_col: str, base: Sequence[Notice], notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``n_base`` (places of
    ``base`` notices), ``first_word`` and ``last_word`` (the first and last of their
    starts, else null), ``base_labels`` and ``labels`` (distinct, sorted, joined by
    commas, or empty) and ``score``, the largest share of a notice found.

    A null text has no words.  Repeated rows, and rows that share an id, are
    scanned each for itself.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(words_of(t.as_py())) for t in texts], pa.int64())

    every = [*base, *notices]
    marked = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    label = F.array(*[F.lit(n.label) for n in every])[F.col("notice")]
    is_base = F.col("notice") < len(base)
    found = (
        notice_spans(marked, ["id", "digest"], "text", every)
        .groupBy("id", "digest")
        .agg(
            F.count(F.when(is_base, 1)).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).cast("long").alias("last_word"),
            _listed(F.when(is_base, label)).alias("base_labels"),
            _listed(label).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    counted = marked.select("id", "digest", count("text").alias("n_words")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.digest") == F.col("f.digest"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(found.alias("f"), same, "left").select(
        F.col("d.id").alias(id_col), "n_words", *[F.coalesce(c, F.lit(none[c])).alias(c) if c in none else F.col(c) for c in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")]
    )
