"""History builds that write tables, against the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.sources.tables import VersionedTable


def test_a_commit_cut_short_is_passed_over(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.range(0).schema)
    table.write(spark.range(3))
    (tmp_path / "t" / "_commits" / f"{1:020d}").touch()
    assert table.read().count() == 3
    assert table.write(spark.range(5)) == 2 and table.read().count() == 5
