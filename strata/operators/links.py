"""Connected components of a table of links.

Each round hangs every node's greater neighbours, then its lesser ones, on the
least node it knows (alternating large and small stars), until every component
is a star around its least node.  Distances at least halve from round to round,
so a chain of n nodes takes about log n rounds; a round costs a few rows per
link, and a node with many links is never gathered in one place: its least
neighbour comes from an aggregate that every task starts for itself.  Each
round is written to the session's checkpoint folder and reads only the round
before it, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import ensure_checkpoint_dir


def _onto_least(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the least v of each u as column ``m``."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def _round(links: DataFrame) -> DataFrame:
    """One large star and one small star over links with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hung = _onto_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
    # The node itself and its other lesser neighbours all hang on the least one.
    return (
        _onto_least(hung)
        .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
        .select("l.u", "l.v")
        .where("u > v")
        .distinct()
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the least node reachable), one row for
    each node of ``links`` that is linked to another node.

    Links are undirected; repeats, links of a node to itself and links with a
    null end change nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.dropna(subset=[a, b])
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u > v")
        .distinct()
        .checkpoint()
    )
    before, now = None, _digest(links)
    while now[0] and now != before:
        links = _round(links).checkpoint()
        before, now = now, _digest(links)
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
