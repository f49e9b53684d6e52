"""Harmonic packing: sequences filled by counting, without moving a document.

Documents are classed by how many of their kind fill a sequence: a length over a
(k+1)th and up to a kth of the capacity is in class k, and each sequence of that class
takes k of them.  The room left over is filled with the longest documents, cut where a
room ends.  Each task packs the documents it reads by itself, lot by lot, so nothing
is shuffled; what remains of a lot goes to a few shorter sequences whose lengths are
powers of two, which need no padding either.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.packing import CAPACITY, TOGETHER, word_tokenizer
from strata.llm.pieces import packed

LOT_TOKENS = 1 << 22


def _by_count(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset, room left in each sequence) of ``sizes``, longest first.
    Sequence -1 is for those that are too few to fill one of their class."""
    fit = capacity // sizes
    classes, first, count = np.unique(fit, return_index=True, return_counts=True)
    of = np.repeat(np.arange(len(classes)), count)
    nth = np.arange(len(sizes)) - first[of]
    whole = count // classes
    sequence = np.where(nth < (whole * classes)[of], (np.cumsum(whole) - whole)[of] + nth // fit, -1)
    placed = np.flatnonzero(sequence >= 0)
    ends = np.cumsum(sizes[placed])
    fresh = np.diff(sequence[placed], prepend=-1) > 0
    base = (ends - sizes[placed])[fresh]
    offset = np.zeros(len(sizes), np.int64)
    offset[placed] = ends - sizes[placed] - np.repeat(base, np.diff(np.append(np.flatnonzero(fresh), len(placed))))
    return sequence, offset, capacity - np.bincount(sequence[placed], sizes[placed], int(whole.sum())).astype(np.int64)


def harmonic_places(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """How to cut and place documents of these lengths: a row (document, start, length,
    sequence, offset) for each piece.

    Only documents over the capacity and those that fill rooms are cut.  All sequences
    but the last few are full.
    """
    whole = np.repeat(np.arange(len(lengths)), lengths // capacity)
    nth = np.arange(len(whole)) - np.searchsorted(whole, whole)
    rows = [np.stack([whole, nth * capacity, np.full(len(whole), capacity), np.arange(len(whole)), np.zeros(len(whole), np.int64)], 1)]
    rest = lengths % capacity
    order = np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]
    sizes, start = rest[order], (lengths - rest)[order]
    if not len(order):
        return rows[0]
    # As few of the longest as fill what room the others leave.
    fit, total = capacity // sizes, sizes.sum()

    def enough(fillers: int) -> bool:
        classes, count = np.unique(fit[fillers:], return_counts=True)
        return (count // classes).sum() * capacity <= total

    fillers = bisect_left(range(len(sizes)), True, key=enough)
    sequence, offset, room = _by_count(sizes[fillers:], capacity)
    stay = np.flatnonzero(sequence >= 0)
    at = stay + fillers
    rows.append(np.stack([order[at], start[at], sizes[at], len(whole) + sequence[stay], offset[stay]], 1))
    # The others in one row, cut at the end of each and of each room.
    cut = np.append(np.arange(fillers), fillers + np.flatnonzero(sequence < 0))
    left = int(sizes[cut].sum() - room.sum())
    short = [1 << b for b in reversed(range(capacity.bit_length())) if left % capacity >> b & 1]
    rooms = np.concatenate([room, np.full(left // capacity, capacity), np.array(short, np.int64)]).astype(np.int64)
    taken = np.concatenate([capacity - room, np.zeros(len(rooms) - len(room), np.int64)])
    document_ends, room_ends = np.cumsum(sizes[cut]), np.cumsum(rooms)
    ends = np.union1d(document_ends, room_ends)
    ends = ends[ends > 0]
    begin = np.append(0, ends[:-1])
    doc, into = np.searchsorted(document_ends, begin, "right"), np.searchsorted(room_ends, begin, "right")
    from_start = begin - (document_ends - sizes[cut])[doc]
    rows.append(np.stack([order[cut][doc], start[cut][doc] + from_start, ends - begin, len(whole) + into, taken[into] + begin - (room_ends - rooms)[into]], 1))
    return np.concatenate(rows)


def pack_harmonic(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, *, end_id: int = 2, capacity: int = CAPACITY, lot_tokens: int = LOT_TOKENS) -> DataFrame:
    """The documents' token ids, each followed by ``end_id``, in sequences of at most
    ``capacity``: a row for each piece with ``id_col``, ``start`` and ``length`` (its
    place in the document), ``doc_tokens`` (the document's length), ``sequence_id``,
    ``offset`` (its place there, without gaps from 0) and ``ids`` (little-endian
    unsigned 32-bit integers).

    ``vocabulary`` is the text of the tokeniser's JSON file.  A null or empty text is
    ``end_id`` alone; repeated rows are documents of their own.  A task packs about
    ``lot_tokens`` at a time.  Sequence numbers name the task, so they are unique.
    """
    shared, end = docs.sparkSession.sparkContext.broadcast(vocabulary), packed([end_id])
    kind = docs.schema[id_col].dataType.simpleString()
    schema = pa.schema([("doc", docs.limit(0).select(id_col).toArrow().schema.field(0).type), *((c, pa.int64()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        sequences = TaskContext.get().partitionId() << 36
        lot, held = [], 0

        def placed() -> pa.RecordBatch:
            nonlocal sequences
            lengths = np.array([len(ids) // 4 for _, ids in lot], np.int64)
            doc, start, length, sequence, offset = harmonic_places(lengths, capacity).T
            numbers, sequences = sequences + sequence, sequences + int(sequence.max()) + 1
            ids = [lot[d][1][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            return pa.record_batch([pa.array([lot[d][0] for d in doc.tolist()], schema.field(0).type), start, length, lengths[doc], numbers, offset, pa.array(ids, pa.binary())], schema=schema)

        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                texts = tokenizer.encode(pc.fill_null(part.column("text"), ""))
                for doc, ids in zip(part.column("doc").to_pylist(), texts):
                    lot.append((doc, ids.as_py() + end))
                    held += len(lot[-1][1]) // 4
                    if held >= lot_tokens:
                        yield placed()
                        lot, held = [], 0
        if lot:
            yield placed()

    columns = f"doc {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(pack, columns).withColumnRenamed("doc", id_col)
