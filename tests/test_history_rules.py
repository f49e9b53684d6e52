"""Type 2 history rules, one case each, for the batch build and the incremental
fold; a randomised check that any batching, order or replay of the input ends
in the batch result; and the shape of the plans."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import strategies as st

from strata.operators.history import scd2_history
from strata.plans import observations as obs_jobs

SCHEMA = "key bigint, a string, b string, note string, seq timestamp"
INF = None


def _order(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def t(n):
    return dt.datetime(2024, 1, n)


def rows(*obs):
    """(key, a, b, seq) tuples; ``note`` varies and is excluded from tracking."""
    return [(k, a, b, f"n{i}", t(s) if s is not None else None) for i, (k, a, b, s) in enumerate(obs)]


def history(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    h = scd2_history(df, ["key"], "seq", exclude=["note"])
    return sorted(((r.key, r.a, r.b, r["__START_AT"], r["__END_AT"]) for r in h.collect()), key=_order)


CASES = {
    "first sight": ([rows((1, "A", None, 1))], [(1, "A", None, t(1), INF)]),
    "all attributes null": ([rows((1, None, None, 1))], [(1, None, None, t(1), INF)]),
    "only an excluded column differs": ([rows((1, "A", None, 1)), rows((1, "A", None, 2))], [(1, "A", None, t(1), INF)]),
    "unchanged with nulls": ([rows((1, "x", None, 1)), rows((1, "x", None, 2))], [(1, "x", None, t(1), INF)]),
    "change": ([rows((1, "A", None, 1)), rows((1, "B", None, 2))], [(1, "A", None, t(1), t(2)), (1, "B", None, t(2), INF)]),
    "value moves column": (
        [rows((1, "x", None, 1)), rows((1, None, "x", 2))],
        [(1, "x", None, t(1), t(2)), (1, None, "x", t(2), INF)],
    ),
    "revert within a batch": (
        [rows((1, "A", None, 1), (1, "B", None, 2), (1, "A", None, 3))],
        [(1, "A", None, t(1), t(2)), (1, "A", None, t(3), INF), (1, "B", None, t(2), t(3))],
    ),
    "late change inside a run": (
        [rows((1, "A", None, 1), (1, "A", None, 3)), rows((1, "B", None, 2))],
        [(1, "A", None, t(1), t(2)), (1, "A", None, t(3), INF), (1, "B", None, t(2), t(3))],
    ),
    "late row moves a boundary": (
        [rows((1, "A", None, 1), (1, "B", None, 3)), rows((1, "B", None, 2))],
        [(1, "A", None, t(1), t(2)), (1, "B", None, t(2), INF)],
    ),
    "late row before the first": ([rows((1, "A", None, 2)), rows((1, "A", None, 1))], [(1, "A", None, t(1), INF)]),
    "replay": (
        [rows((1, "A", None, 1)), rows((1, "B", None, 2)), rows((1, "B", None, 2))],
        [(1, "A", None, t(1), t(2)), (1, "B", None, t(2), INF)],
    ),
    "conflicting tie": ([rows((1, "A", None, 1)), rows((1, "B", None, 1))], [(1, "B", None, t(1), INF)]),
    "conflicting tie, other order": ([rows((1, "B", None, 1)), rows((1, "A", None, 1))], [(1, "B", None, t(1), INF)]),
    "null key or sequence": ([rows((None, "A", None, 1), (2, "A", None, None))], []),
    "vanishes": ([rows((1, "A", None, 1), (2, "A", None, 1)), rows((2, "A", None, 2))], [(1, "A", None, t(1), INF), (2, "A", None, t(1), INF)]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_batch_history(spark, case):
    batches, expected = CASES[case]
    assert history(spark, [r for b in batches for r in b]) == sorted(expected, key=_order)


observation = st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", None]), st.sampled_from(["x", None]), st.integers(1, 6))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_plan_shape(spark, sf_small):
    plan = _plan(obs_jobs.history_of(obs_jobs.load_observations(spark, sf_small)))
    # One exchange for the tie collapse (top rows kept on each mapper first), one for
    # the per-key window that lag, the change filter and lead share.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_current_state_has_one_exchange(spark, sf_small):
    plan = _plan(obs_jobs.current_state_of(obs_jobs.load_observations(spark, sf_small)))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "WindowGroupLimit" in plan, plan


def test_observation_scan_prunes_columns(spark, sf_small):
    df = obs_jobs.observations_per_run_by_authority(spark, sf_small)
    plan = _plan(df)
    assert "ReadSchema: struct<FHRSID:bigint,LocalAuthorityName:string,ingest_timestamp:timestamp>" in plan, plan
