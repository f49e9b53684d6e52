"""The fetch runs of a table: its distinct sequence values, numbered in order.

There is one row per fetch run (a weekly snapshot), so the table stays small
whatever the data volume; it is numbered with a window over that small set and
joined back by a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.broadcast import bounded

MAX_RUNS = 1_000_000


def run_stamps(df: DataFrame, sequence_by: str) -> DataFrame:
    """Columns: ``sequence_by``, ``run_index`` (1-based), ``prev_run``, ``next_run``,
    ``runs_after`` (runs later than this one)."""
    stamps = df.select(sequence_by).where(F.col(sequence_by).isNotNull()).distinct()
    w = Window.orderBy(sequence_by)
    total = Window.partitionBy()
    out = stamps.select(
        sequence_by,
        F.row_number().over(w).cast("bigint").alias("run_index"),
        F.lag(sequence_by).over(w).alias("prev_run"),
        F.lead(sequence_by).over(w).alias("next_run"),
        F.count(F.lit(1)).over(total).alias("__runs"),
    )
    out = out.withColumn("runs_after", F.col("__runs") - F.col("run_index")).drop("__runs")
    return bounded(out, MAX_RUNS)
