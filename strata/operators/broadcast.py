"""Broadcast joins only behind a size check.

``bounded`` counts the candidate side (stopping one row past the bound) and
adds a broadcast hint only when it fits; otherwise the join is left to the
shuffle-based plan that Catalyst and adaptive execution choose.  The checked
side is checkpointed, so the count and the join read the same rows.  A cache would
outlive the call and answer later ones, after its files have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import ensure_checkpoint_dir

DEFAULT_MAX_ROWS = 1_000_000


def bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    return kept
