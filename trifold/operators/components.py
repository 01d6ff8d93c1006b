"""Groups of vertices held together by links: connected and strongly connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.operators.spread import directed_arcs, settle
from trifold.operators.triangles import NumberedGraph, number_graph
from trifold.session import reliable_checkpoint

HOT_GROUPS = 1000  # groups above one part in so many of all members are joined by broadcast; there are fewer than that


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id that its links reach.

    Alternates two steps until nothing changes: every vertex hands its larger
    neighbours to the smallest vertex it knows, then its smaller ones.  Each
    step is a map-side-combined minimum and a join, so a vertex with very many
    links is never gathered in one task.  Links that already form stars, as
    the solvers of small groups emit them, settle after a few steps.  Rows
    with a null end and links from an id to itself are ignored; an empty table
    gives an empty result.
    """
    edges = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
        lowest = both.groupBy("v").agg(F.least(F.min("m"), F.col("v")).alias("low"))
        large = both.join(lowest, "v").where("m > v").select(F.col("m").alias("v"), F.col("low").alias("m"))
        large = large.where("v <> m").distinct()
        lowest = large.groupBy("v").agg(F.min("m").alias("low"))
        small = large.join(lowest, "v").select(F.explode(F.array(F.struct("v", F.col("low").alias("m")), F.struct(F.col("m").alias("v"), F.col("low").alias("m")))).alias("e"))
        edges = reliable_checkpoint(small.select("e.*").where("v <> m").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("v").alias("id"), F.col("m").alias("component"))
    return stars.union(edges.select(F.col("m").alias("id"), F.col("m").alias("component")).distinct())


def named_groups(graph: NumberedGraph, members: DataFrame) -> DataFrame:
    """``(id, group_id, size)`` of ``members (vid, group)``, with ``group`` the smallest number in a group.

    The few very large groups travel to their members; the others meet them in
    a shuffle, so no task gathers a large group.
    """
    members = reliable_checkpoint(members)
    hot = F.col("size") * HOT_GROUPS > members.count()
    sizes = reliable_checkpoint(graph.ids_of(members.groupBy("group").agg(F.count("*").alias("size")).withColumn("first", F.col("group")), "first", "group_id"))
    few = F.broadcast(sizes.where(hot))
    found = members.join(few, "group").union(members.join(few.select("group"), "group", "left_anti").join(sizes.where(~hot), "group"))
    return graph.ids_of(found, "vid", "id").select("id", "group_id", "size")


def mutual_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id, size)`` for every vertex linked in both directions with another.

    ``links`` comes from :func:`trifold.operators.edges.two_way_edges`.  A
    group is all that chains of mutual links reach; ``group_id`` is its
    smallest id.
    """
    graph = number_graph(reliable_checkpoint(links.where("up is not null and down is not null").select("lo", "hi")))
    reach = connected_components(graph.edges.select("a", "b"))
    return named_groups(graph, reach.select(F.col("id").alias("vid"), F.col("component").alias("group")))


def strong_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id, size)`` for every vertex: all that it reaches along the direction of links and that reach it.

    ``links`` comes from :func:`trifold.operators.edges.two_way_edges`.  In
    each round the highest number that reaches a vertex becomes its colour.  A
    vertex of its own colour and all that reach it inside that colour form a
    group.  Links between colours lie on no cycle and are dropped, as are
    links of vertices without one in or out.  Every colour settles its group
    in the same round, so rounds follow the nesting of the graph, not its
    number of groups.
    """
    graph = number_graph(links)
    arcs = reliable_checkpoint(directed_arcs(graph))
    found = []
    while not arcs.isEmpty():
        arcs = reliable_checkpoint(_on_both_sides(_on_both_sides(arcs)))
        ends = arcs.select(F.explode(F.array("u", "v")).alias("vid")).distinct()
        colours = settle(ends.withColumn("value", F.col("vid")), arcs)
        mark = lambda end: colours.select(F.col("vid").alias(end), F.col("value").alias(f"{end}_colour"))
        inside = reliable_checkpoint(arcs.join(mark("u"), "u").join(mark("v"), "v").where("u_colour = v_colour"))
        back = inside.select(F.col("v").alias("u"), F.col("u").alias("v"))
        reached = settle(colours.select("vid", (F.col("vid") == F.col("value")).cast("long").alias("value")), back)
        group = reached.where("value = 1").select("vid").join(colours, "vid").select("vid", F.col("value").alias("colour"))
        group = reliable_checkpoint(group)
        found.append(group)
        arcs = inside.select("u", "v").join(group.select(F.col("vid").alias("u")), "u", "left_anti").join(group.select(F.col("vid").alias("v")), "v", "left_anti")
        arcs = reliable_checkpoint(arcs.select("u", "v"))
    alone = graph.vertices.select("vid", F.col("vid").alias("group"))
    if not found:
        return named_groups(graph, alone)
    joined = reliable_checkpoint(reduce(DataFrame.union, found))
    firsts = joined.groupBy("colour").agg(F.min("vid").alias("group"))
    members = joined.join(firsts, "colour").select("vid", "group")
    return named_groups(graph, members.union(alone.join(members.select("vid"), "vid", "left_anti")))


def _on_both_sides(arcs: DataFrame) -> DataFrame:
    """``arcs (u, v)`` whose start has an arc in and whose end has an arc out; no others lie on a cycle."""
    into = arcs.select(F.col("v").alias("u")).distinct()
    out = arcs.select(F.col("u").alias("v")).distinct()
    return arcs.join(into, "u", "left_semi").join(out, "v", "left_semi").select("u", "v")
