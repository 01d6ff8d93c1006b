"""Rings of traded follows: three accounts that follow each other in a circle, one after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.operators.triangles import number_graph, triangle_numbers


def follow_rings(links: DataFrame, hours: int = 168) -> DataFrame:
    """``(a, b, c, started_at, closed_at)``: rings ``a -> b``, ``b -> c``, ``c -> a`` whose times strictly rise within ``hours``.

    ``links`` comes from :func:`trifold.operators.edges.two_way_edges` with
    the column of times, so each direction counts from when it was first seen,
    however late its row arrived.  Every ring is a triangle of the undirected
    graph, so the triangle search finds the candidates, from which each of the
    two ways round is kept if its times allow.  Equal times form no ring.
    """
    graph = number_graph(links)
    times = lambda a, b, name: graph.edges.select(F.col("a").alias(a), F.col("b").alias(b), F.struct("up", "down").alias(name))
    found = triangle_numbers(graph).join(times("na", "nb", "ab"), ["na", "nb"]).join(times("nb", "nc", "bc"), ["nb", "nc"]).join(times("na", "nc", "ac"), ["na", "nc"])
    rising = _ring(["na", "nb", "nc"], [F.col("ab.up"), F.col("bc.up"), F.col("ac.down")])
    falling = _ring(["na", "nc", "nb"], [F.col("ac.up"), F.col("bc.down"), F.col("ab.down")])
    rings = found.select(F.explode(F.array_compact(F.array(rising, falling))).alias("r")).select("r.*")
    rings = rings.where(F.col("closed_at") <= F.col("started_at") + F.make_interval(hours=F.lit(hours)))
    for number, name in (("x", "a"), ("y", "b"), ("z", "c")):
        rings = graph.ids_of(rings, number, name)
    return rings.select("a", "b", "c", "started_at", "closed_at")


def _ring(corners: list[str], times: list[Column]) -> Column:
    """The ring through ``corners`` from its earliest link on, or null if the times do not rise from there."""
    choice = F.lit(None)
    for i in range(3):
        x, y, z = corners[i:] + corners[:i]
        first, second, third = times[i:] + times[:i]
        ring = F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.col(z).alias("z"), first.alias("started_at"), third.alias("closed_at"))
        choice = F.when((first < second) & (second < third), ring).otherwise(choice)
    return choice
