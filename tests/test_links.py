"""Connected components of links against a plain union-find."""

from __future__ import annotations

import random

from strata.operators import links as links_module
from strata.operators.links import link_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _components(spark, pairs):
    rows = link_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_links_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    expected = _union_find([p for p in pairs if p[0] != p[1]])
    assert _components(spark, [*pairs, *pairs[:5], (None, 3), (4, None), (999, 999)]) == expected


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    one_round = links_module._round
    monkeypatch.setattr(links_module, "_round", lambda links: rounds.append(1) or one_round(links))
    order = list(range(5000))
    random.Random(1).shuffle(order)
    found = _components(spark, list(zip(order, order[1:])))
    assert len(found) == 5000 and set(found.values()) == {0}
    assert len(rounds) < 20


def test_no_links(spark):
    assert _components(spark, []) == {}
