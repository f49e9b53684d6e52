"""The load of a history build against its reference SQL, and the partitions proposed."""

from __future__ import annotations

from strata.plans import sizing
from tests.compare import check_query


def test_history_load(spark, sf_small, sf_mid, odd_dir):
    for folder in (sf_small, sf_mid, odd_dir):
        check_query(sizing.history_partition_sizing(spark, folder), folder, "history_partition_sizing")


def test_proposed_partitions_grow_with_the_rows(spark):
    load = spark.createDataFrame([(900, 100), (300, 100)], "rows long, null_key_rows long")
    assert sizing.shuffle_partitions(load, row_bytes=10, partition_bytes=1_000) == 10
    assert sizing.shuffle_partitions(load, row_bytes=10, partition_bytes=999) == 11
    assert sizing.shuffle_partitions(load.limit(0)) == 1
