"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    In each round every group joins the smallest of the groups it has an edge
    to, if that is smaller than itself, and edges within a group are dropped.
    The number of rounds grows slowly with the size of the components, and no
    step gathers a component.  Edges with a null end and loops are ignored.
    """
    left = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "a is not null and b is not null and a != b").distinct(), "components")
    groups = None
    while groups is None or not left.isEmpty():
        moves = _roots(left.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")))
        # Groups are named by their smallest node, so a node that moves now was alone or named its group.
        groups = moves if groups is None else stored(_moved(groups, "component", moves).unionByName(moves), "components")
        left = stored(_moved(_moved(left, "u", moves), "v", moves).where("u != v").select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    return groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())


def _roots(moves: DataFrame) -> DataFrame:
    """Follow ``component`` of each ``node``, always a smaller node, to one that does not move itself."""
    while True:
        further = moves.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moves = stored(moves.join(further, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"), F.col("next").isNotNull().alias("moved")), "components")
        if moves.where("moved").isEmpty():
            return moves.select("node", "component")
        moves = moves.select("node", "component")


def _moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by the groups that they move to."""
    target = moves.select(F.col("node").alias("moving"), F.col("component").alias("target"))
    return rows.join(target, F.col(column) == F.col("moving"), "left").withColumn(
        column, F.coalesce("target", column)).drop("moving", "target")
