"""Connected components of nodes linked through shared group keys.

Two nodes are linked when they share the value of any one group key (a tuple of
columns, null or empty meaning "no group").  Links are never materialised as
pairs: every member of a group is linked to the group's least node, so a group
of n members costs n links, not n squared, and nodes without a group key take no
part in any join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.links import link_components


def _group_links(nodes: DataFrame, node_col: str, group: Sequence[str]) -> DataFrame:
    """(node, least node of its group) for every member of a group of ``group``."""
    present = reduce(lambda a, b: a & b, [F.coalesce(F.col(c), F.lit("")) != "" for c in group])
    members = nodes.where(present).select(F.col(node_col).alias("node"), F.struct(*group).alias("g"))
    least = members.groupBy("g").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    return members.join(least, "g").select("node", "least")


def connected_components(nodes: DataFrame, node_col: str, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Columns: ``node_col``, ``component`` (the least node of its component),
    ``component_size``; one row per node that shares a group with another node.

    ``nodes`` has one row per node with the group columns; a group column that
    is null or an empty string puts the node in no group for that key.
    """
    links = reduce(DataFrame.unionByName, [_group_links(nodes, node_col, g) for g in groups])
    members = link_components(links, "node", "least")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component").select(F.col("node").alias(node_col), "component", "component_size")
