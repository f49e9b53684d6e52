"""Dropping lines that many documents share, all but in the first of them.

Every distinct line of a document gives one slim row: the hash of the line's key,
the document and the line's positions.  The rows are range-partitioned and
sorted by hash, then document, so that one pass sees the first document of each
hash before the others; a line held by a large share of all documents simply
spans several partitions, and the few hashes that do so are looked up
beforehand.  What leaves the pass is no text: a document that loses lines gets a
compressed bitmap of the lines it keeps, and only the last step, which applies
the bitmaps, reads the texts again.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.sources.tables import ensure_checkpoint_dir

MIN_CHARS = 10
DIGEST = "__text_digest"
KEEP = "__keep"


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> tuple[int, dict[bytes, list[int]]]:
    """The number of lines of a text, and the positions of each key of at least
    ``min_chars`` code points.  A key is the line without ASCII white space at
    its ends, A-Z lower-cased.  A null text is one empty line."""
    lines = (text or "").encode().lower().split(b"\n")
    keys: dict[bytes, list[int]] = {}
    for at, line in enumerate(lines):
        key = line.strip()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            keys.setdefault(key, []).append(at)
    return len(lines), keys


def _line_rows(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc, digest, text in zip(*(part.column(c).to_pylist() for c in ("doc", "digest", "text"))):
                    n, keys = line_keys(text, min_chars)
                    out += [(xxhash.xxh3_128_digest(key), doc, digest, n, at) for key, at in keys.items()]
                columns = zip(*out) if out else [[]] * 5
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    arrow = pa.schema([("line", pa.binary()), ("doc", pa.int64()), ("digest", pa.int64()), ("n_lines", pa.int32()), ("at", pa.list_(pa.int32()))])
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    return source.mapInArrow(rows, "line binary, doc long, digest long, n_lines int, at array<int>")


def _first_of_split_lines(rows: DataFrame) -> dict[bytes, int | None]:
    """The first document of each line that spans partitions: at most one line
    for each border between two partitions."""
    ends = rows.groupBy(F.spark_partition_id()).agg(F.array_distinct(F.array(F.min("line"), F.max("line")))).collect()
    seen = Counter(bytes(line) for _, lines in ends for line in lines)
    split = [line for line, partitions in seen.items() if partitions > 1]
    if not split:
        return {}
    firsts = rows.where(F.col("line").isin(*map(bytearray, split))).groupBy("line").agg(F.min("doc"))
    return {bytes(line): doc for line, doc in firsts.collect()}


def keep_bitmaps(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document that loses lines: ``id_col``, the digest of its text
    and ``keep``, a zlib-compressed bitmap with a set bit for each line that stays.

    A line goes when a document with a smaller id holds the same key.  Rows that
    share an id are the same document; a null id ranks after all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _line_rows(docs, id_col, text_col, min_chars)
    order = [F.col("line"), F.col("doc").asc_nulls_last(), F.col("digest")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    known = _first_of_split_lines(rows)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = first = None
        for batch in batches:
            goes = []
            for here, doc in zip(batch.column("line").to_pylist(), batch.column("doc").to_pylist()):
                if here != line:
                    line, first = here, known.get(here, doc)
                goes.append(doc != first)
            yield batch.filter(pa.array(goes, pa.bool_())).drop_columns(["line"])

    @F.arrow_udf("binary")
    def bitmap(n_lines: pa.Array, gone: pa.Array) -> pa.Array:
        packed = []
        for n, at in zip(n_lines.to_pylist(), gone):
            keep = np.ones(n, bool)
            keep[at.values.to_numpy()] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(packed, pa.binary())

    gone = rows.mapInArrow(repeats, "doc long, digest long, n_lines int, at array<int>")
    merged = gone.groupBy("doc", "digest").agg(F.first("n_lines").alias("n"), F.flatten(F.collect_list("at")).alias("at"))
    return merged.select(F.col("doc").alias(id_col), F.col("digest").alias(DIGEST), bitmap("n", "at").alias(KEEP))


def drop_repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col`` and the columns
    ``n_lines`` (before) and ``n_dropped`` added or replaced.

    A null text counts as one empty line and comes back empty.  Lines too short to
    count always stay.  Other columns and repeated rows pass through unchanged.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars)
    left = docs.drop("n_lines", "n_dropped").withColumn(DIGEST, F.xxhash64(text_col)).alias("d")
    same = F.col(f"d.{id_col}").cast("long").eqNullSafe(F.col(f"k.{id_col}")) & (F.col(f"d.{DIGEST}") == F.col(f"k.{DIGEST}"))
    joined = left.join(bitmaps.alias("k"), same, "left").select("d.*", f"k.{KEEP}").drop(DIGEST)

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for text, packed in zip(texts, bitmaps):
            text, packed = text.as_py() or "", packed.as_py()
            if packed is None:
                out.append((text, text.count("\n") + 1, 0))
                continue
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
            stay = [line for line, k in zip(lines, keep) if k]
            out.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))], names=["text", "n_lines", "n_dropped"])

    result = joined.withColumn(KEEP, kept(text_col, KEEP))
    return result.withColumns({text_col: F.col(f"{KEEP}.text"), "n_lines": F.col(f"{KEEP}.n_lines"), "n_dropped": F.col(f"{KEEP}.n_dropped")}).drop(KEEP)
