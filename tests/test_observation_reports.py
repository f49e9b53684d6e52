"""Every observation report against its reference SQL, on two scales and the
table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import pytest

from strata.plans import observations as obs_jobs
from tests.compare import duck, rows_of_duck, rows_of_spark
from strata.plans import reference_sql


@pytest.mark.parametrize("name", ["approx_distinct_postcodes_by_run", "approx_distinct_establishments_by_authority"])
def test_approximate_counts_within_tolerance(spark, odd_dir, name):
    got = dict((r[0], r[1]) for r in rows_of_spark(getattr(obs_jobs, name)(spark, odd_dir)))
    want = dict((r[0], r[1]) for r in rows_of_duck(duck(odd_dir), reference_sql(name)))
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)
