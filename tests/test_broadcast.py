"""Broadcasts happen only below the checked bound; above it the join shuffles."""

from __future__ import annotations

import shutil

from strata.operators.broadcast import bounded
from strata.plans import observations


def _join_plan(spark, small):
    big = spark.range(1000).withColumnRenamed("id", "k")
    return big.join(small, "k")._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_below_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
        assert "BroadcastHashJoin" in _join_plan(spark, bounded(small, max_rows=10))
        plan = _join_plan(spark, bounded(small, max_rows=2))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_later_calls_see_files_added_in_between(spark, sf_small, tmp_path):
    path = str(tmp_path / "establishment_observations.parquet")
    rows = spark.read.parquet(f"{sf_small}/establishment_observations.parquet")
    stamps = [r[0] for r in rows.select("ingest_timestamp").distinct().orderBy("ingest_timestamp").collect()]
    (early := tmp_path / "parts").mkdir()
    for name, part in (("a", rows.where(rows.ingest_timestamp < stamps[-1])), ("b", rows.where(rows.ingest_timestamp == stamps[-1]))):
        part.coalesce(1).write.parquet(str(early / name))
    shutil.copytree(early / "a", path)
    before = observations.snapshot_diff(spark, str(tmp_path)).count()
    for file in (early / "b").glob("part-*.parquet"):  # as another process would add it
        shutil.copy(file, path)
    assert observations.snapshot_diff(spark, str(tmp_path)).count() == before + 1
    assert observations.establishment_lifespans(spark, str(tmp_path)).count() == observations.establishment_lifespans(spark, sf_small).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
