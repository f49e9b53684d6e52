"""Arrow batches cut into slices of bounded text.

Spark hands a Python task batches of up to ten thousand rows.  With long texts
that is far more than the working lists of a tokeniser should hold at once, so
the text operators walk a batch in slices of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices whose ``column`` totals about ``limit``
    bytes each; a single longer value forms a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    # Arrow keeps freed memory for itself, far more than the next batch's first slice needs.
    pa.default_memory_pool().release_unused()
