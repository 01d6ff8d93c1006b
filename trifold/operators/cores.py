"""The tightest group of a graph: a set of vertices with many links per member."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trifold.operators.triangles import NumberedGraph, number_graph
from trifold.session import reliable_checkpoint


def _links(edges: DataFrame) -> DataFrame:
    """``(vid, links)`` of the vertices of ``edges (a, b)``."""
    return edges.select(F.explode(F.array("a", "b")).alias("vid")).groupBy("vid").agg(F.count("*").alias("links"))


def core(edges: DataFrame, k: int) -> DataFrame:
    """The edges of the largest part of ``edges (a, b)`` in which every vertex has ``k`` links or more.

    All vertices below ``k`` go at once, round by round.
    """
    left = edges.count()
    while left:
        stay = _links(edges).where(F.col("links") >= k)
        inside = edges.join(stay.select(F.col("vid").alias("a")), "a", "left_semi").join(stay.select(F.col("vid").alias("b")), "b", "left_semi")
        edges = reliable_checkpoint(inside.select("a", "b"))
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _highest(graph: NumberedGraph) -> int:
    """A bound for ``k``: a core of ``k`` has more than ``k`` members of that degree.

    There are at most ``sqrt(2m)`` different degrees, so their window is small.
    """
    many = graph.vertices.groupBy("degree").agg(F.count("*").alias("n"))
    above = many.select("degree", F.sum("n").over(Window.orderBy(F.desc("degree"))).alias("n"))
    return above.agg(F.coalesce(F.max(F.least("degree", F.col("n") - 1)), F.lit(0))).first()[0]


def tightest_group(edges: DataFrame) -> DataFrame:
    """``(id, links)``: the innermost core of a clean edge table, with each member's links inside.

    It is the largest part whose members all have ``k`` links inside, for the
    highest ``k`` that has one.  Its density (links over members) is at least
    ``k / 2``, while no set of vertices is denser than ``k``: the densest set
    leaves no member with fewer links than its density.  So the result is at
    least half as dense as any set, and each member has at least as many links
    as it is dense.  ``k`` is found by bisection; each core is searched inside
    the last one that was not empty.
    """
    graph = number_graph(edges)
    inner = reliable_checkpoint(graph.edges.select("a", "b"))
    links, members = inner.count(), graph.vertices.count()
    low, high = math.ceil(links / max(members, 1)), _highest(graph)  # some core has k links a member wherever the whole has
    while low < high:
        k = (low + high + 1) // 2
        found = core(inner, k)
        if found.isEmpty():
            high = k - 1
        else:
            inner, low = found, k
    return graph.ids_of(_links(core(inner, low)), "vid", "id").select("id", "links")
