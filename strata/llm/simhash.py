"""Near duplicates by SimHash fingerprint, searched with covering masks.

A fingerprint holds 64 bits; two texts are near duplicates when theirs differ in
at most ``radius`` bits.  Candidates come from covering locality-sensitive
hashing.  Every bit position gets a nonzero vector of radius + 1 bits, and mask
v keeps the positions whose vector has an odd overlap with v.  The vectors of
``radius`` differing positions cannot span the whole space, so some mask v keeps
none of them: the two fingerprints are equal under that mask.  With radius 3
that is 15 masks of about 34 bits, and no pair within the radius is missed.

Copies cost nothing: only distinct fingerprints are compared.  Those equal under
a mask form a crowd and are compared with each other; a crowd too large for one
task is parted again under two masks together, then three, which keeps the
guarantee.  Each crowd hands on at most one link per fingerprint, never its
pairs, and linked fingerprints are joined into components by
``strata.operators.links``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.operators.links import link_components
from strata.sources.tables import ensure_checkpoint_dir

BITS = 64
SEED = 42
CROWD = 512
FINGERPRINTS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    A-Z is lower-cased and words are runs without ASCII white space.  Each run of
    ``shingle_words`` words, repeats included, votes on every bit with its XXH64;
    a bit is set when more than half the votes set it.  A shorter text is one
    shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), FINGERPRINTS_AT_ONCE):
        part = hashes[start : start + FINGERPRINTS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with column ``text`` replaced by its fingerprint, a long ``name``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.withColumn(name, simhash(F.col(text))).drop(*({text} - {name}))


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The 2^(radius+1) - 1 masks of one covering family, as signed longs.  Each
    level deals the bit positions differently."""
    vectors = 2 ** (radius + 1) - 1
    dealt = np.random.default_rng(level).permutation(BITS) % vectors + 1 if level else np.arange(BITS) % vectors + 1
    kept = [np.array([int(v & d).bit_count() & 1 for d in dealt], np.uint8) for v in range(1, vectors + 1)]
    return [int(np.packbits(bits, bitorder="little").view(np.int64)[0]) for bits in kept]


def _star_links(fps: np.ndarray, radius: int) -> np.ndarray:
    """Rows (fingerprint, other) that connect whatever lies within ``radius`` in a
    crowd: every fingerprint with the first one it reaches."""
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= radius  # of unsigned numbers
    reached = np.arange(len(fps))
    while True:
        least = np.where(near, reached[None, :], len(fps)).min(axis=1)
        if np.array_equal(least, reached):
            break
        reached = least
    moved = reached != np.arange(len(fps))
    return np.column_stack([fps[moved], fps[reached[moved]]])


def near_links(fingerprints: DataFrame, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has distinct longs in column ``fp``.  Not every pair is
    listed, but the links have the same connected components as all pairs.
    ``crowd`` is the most fingerprints compared at once, 2^radius at least.
    """
    if crowd < 2**radius:
        raise ValueError(f"crowd must be at least {2**radius}: so many fingerprints can differ in {radius} bits alone")

    def compare(table: pa.Table) -> pa.Table:
        links = _star_links(table.column("fp").to_numpy().view(np.uint64), radius).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    def masks(level: int):
        return F.explode(F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, level)]))

    found = []
    rows = fingerprints.select("fp", masks(0).alias("mask"))
    while True:
        bucket = F.col("fp").bitwiseAND(F.col("mask")).alias("bucket")
        size = F.count(F.lit(1)).over(W.partitionBy("mask", "bucket"))
        met = rows.select("fp", "mask", bucket).withColumn("n", size).where("n > 1").checkpoint()
        found.append(met.where(F.col("n") <= crowd).groupBy("mask", "bucket").applyInArrow(compare, "a long, b long"))
        large = met.where(F.col("n") > crowd)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        rows = large.select("fp", "mask", masks(len(found)).alias("more"))
        rows = rows.select("fp", F.col("mask").bitwiseOR(F.col("more")).alias("mask")).distinct()


def _components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``fingerprints`` (distinct, in column ``fp``) with the ``component`` of each."""
    members = link_components(near_links(fingerprints.select("fp"), radius), "a", "b").withColumnRenamed("node", "fp")
    return fingerprints.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, *, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` (long) and ``component_id``:
    the smallest id reachable over near duplicates, the row's own included.

    Texts without words share fingerprint 0 and are linked like any other.  A row
    with a null id takes part and gets its component's smallest id, null when no
    member has one.  Repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprint(docs.select(id_col, text_col), text_col, shingle_words, "fingerprint").checkpoint()
    classes = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("least"))
    groups = _components(classes, radius)
    linked = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(linked, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str, text_col: str, *, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the
    smallest id, nulls last, and among equal ids the smallest digest of the text.

    Groups are told apart by their fingerprints, so rows that share an id or have
    none are kept like any others when their texts differ.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    texts = docs.select(order.alias("order"), F.col(text_col).alias("fp"))
    classes = with_fingerprint(texts, "fp", shingle_words, "fp").groupBy("fp").agg(F.min("order").alias("least")).checkpoint()
    chosen = _components(classes, radius).groupBy("component").agg(F.min(F.struct("least", "fp")).alias("first")).select("first.fp")
    # Each task hands on one row per fingerprint at most, however many copies it holds.
    marked = docs.withColumn("__text", F.col(text_col))
    first = F.row_number().over(W.partitionBy("__fp").orderBy(order))
    rows = with_fingerprint(marked, "__text", shingle_words, "__fp").withColumn("__n", first).where("__n = 1")
    return rows.join(chosen, rows["__fp"] == chosen["fp"], "left_semi").select(docs.columns)
