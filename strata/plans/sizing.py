"""How much a history build must handle, per run and authority, and how many shuffle
partitions suit it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.observations import KEY, TRACKED, TS, load_observations
from strata.sources.tables import ensure_checkpoint_dir

LOG = logging.getLogger(__name__)
AUTHORITY = "LocalAuthorityName"
# A bronze row in a shuffle, and what one task should sort without spilling.
ROW_BYTES = 250
PARTITION_BYTES = 128 << 20


def history_load(obs: DataFrame) -> DataFrame:
    """Rows, keys, ties and conflicts per run and authority name (null is a name too).

    A key tied at a run has several rows there, whichever authorities list it, and is in
    conflict when those differ.  It counts for each authority that lists it.
    """
    content = F.struct(*TRACKED)
    # One row per key, run and authority, counted before anything is shuffled.
    listed = obs.groupBy(TS, KEY, AUTHORITY).agg(F.count("*").alias("n"), F.min(content).alias("low"), F.max(content).alias("high"))
    at_run = Window.partitionBy(TS, KEY)
    keyed = F.col(KEY).isNotNull()
    marked = listed.select(
        TS,
        AUTHORITY,
        "n",
        keyed.alias("keyed"),
        (keyed & (F.sum("n").over(at_run) > 1)).alias("tied"),
        (keyed & (F.min("low").over(at_run) != F.max("high").over(at_run))).alias("differs"),
    )
    found = marked.groupBy(TS, AUTHORITY).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("keyed"), 0).otherwise(F.col("n"))).alias("null_key_rows"),
        F.count_if("keyed").alias("keys"),
        F.max(F.when(F.col("keyed"), F.col("n"))).alias("max_rows_per_key"),
        F.count_if("tied").alias("tie_groups"),
        F.count_if("differs").alias("conflict_groups"),
    )
    per_key = F.when(F.col("keys") > 0, (F.col("rows") - F.col("null_key_rows")) / F.col("keys"))
    return found.select(TS, AUTHORITY, "rows", "null_key_rows", "keys", per_key.alias("rows_per_key"), "max_rows_per_key", "tie_groups", "conflict_groups")


def shuffle_partitions(load: DataFrame, *, row_bytes: int = ROW_BYTES, partition_bytes: int = PARTITION_BYTES) -> int:
    """The shuffle partitions that a history build of this ``history_load`` needs: rows
    without a key are left out before its shuffle."""
    rows = load.agg(F.sum(F.col("rows") - F.col("null_key_rows"))).first()[0] or 0
    return max(1, -(-rows * row_bytes // partition_bytes))


def history_partition_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes up the next history build and logs the shuffle partitions to give it."""
    ensure_checkpoint_dir(spark)
    load = history_load(load_observations(spark, folder)).checkpoint()
    LOG.info("the next history build suits %d shuffle partitions", shuffle_partitions(load))
    return load
