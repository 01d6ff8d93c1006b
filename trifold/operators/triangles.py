"""Exact triangle search in degree order, reported in id order.

Each undirected edge is pointed from its end of lower degree to its end of
higher degree (ties go from the smaller id).  Every vertex then has at most
``sqrt(2m)`` out-neighbours for ``m`` edges, so no list grows with a hub's
degree and the whole search costs ``O(m^1.5)`` (Chiba and Nishizeki 1985;
Schank and Wagner 2005).  A triangle ``x < y < z`` in that order is found
exactly once, on the edge ``x -> y``, as the member ``z`` of
``out(x) ∩ out(y)``.

Vertices are first numbered densely in id byte order, so the lists, the
large join and the set intersections work on longs while every comparison
still follows id order.  The rows of :func:`closing_sets` carry
``(u, v, common)`` with ``common`` the third corners closed by edge
``u -> v``.  Every report is an aggregate over
those rows, so triangles are counted without first materialising one row per
triangle where that is avoidable.  Long lists are kept in blocks, so that the
work of one vertex spreads over many tasks.  Meanings that depend on id order, such as
crediting a triangle to its smallest id, are restored in the aggregates.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.operators.edges import anchor_vertices, vertex_degrees
from trifold.operators.totals import running_aggregate
from trifold.session import reliable_checkpoint


# Neighbours in one block of an out-list.  Blocks are dealt by hash, so one may
# be somewhat larger than planned.
LIST_BLOCK = 1024


@dataclass
class NumberedGraph:
    """A clean graph with vertices numbered densely in id byte order.

    ``vertices`` is ``(id, vid, degree)``; ``edges`` is ``(lo, hi, a, b, da, db)``
    with ``a < b`` the numbers of ``lo < hi`` and ``da``, ``db`` their degrees,
    next to any other columns of the edge table.
    Numbers keep the order of ids, so comparisons of numbers are comparisons
    of ids, while lists, joins and set operations work on 8-byte longs.
    ``ends`` is the sum of all degrees.
    """

    vertices: DataFrame
    edges: DataFrame
    ends: int
    lists: DataFrame | None = None

    def ids_of(self, df: DataFrame, vid: str, as_name: str) -> DataFrame:
        """Replace the number column ``vid`` of ``df`` with the id column ``as_name``."""
        names = self.vertices.select(F.col("vid").alias(vid), F.col("id").alias(as_name))
        return df.join(names, vid).drop(vid)


# Numbered graphs of the most recent edge DataFrames, so that several
# measures of one graph number it and build its lists once.  Keyed by the
# DataFrame object itself (kept alive here), never by its plan: re-reading a
# path whose files changed gives a new DataFrame and a new numbering.
_RECENT: OrderedDict = OrderedDict()
_RECENT_SIZE = 8


def number_graph(edges: DataFrame) -> NumberedGraph:
    """Number the vertices of a clean edge table and attach numbers and degrees.

    A vertex's number is its rank in id order, computed with the range and
    offset running count of :func:`trifold.operators.totals.running_aggregate`,
    so no step sorts all vertices in one task.  The vertex table is written
    once, and Spark chooses the joins by its size in bytes.
    """
    key = id(edges)
    if key in _RECENT and _RECENT[key][0] is edges:
        _RECENT.move_to_end(key)
        return _RECENT[key][1]
    degrees = reliable_checkpoint(vertex_degrees(edges).withColumn("_one", F.lit(1).cast("bigint")))
    n, ends = degrees.agg(F.count("*"), F.coalesce(F.sum("degree"), F.lit(0))).first()
    ranked = running_aggregate(degrees, "id", "_one", "vid", checkpointed=True, rows=n)
    vertices = reliable_checkpoint(ranked.select("id", F.col("vid").cast("bigint").alias("vid"), "degree"))
    numbered = (
        edges.join(vertices.select(F.col("id").alias("lo"), F.col("vid").alias("a"), F.col("degree").alias("da")), "lo")
        .join(vertices.select(F.col("id").alias("hi"), F.col("vid").alias("b"), F.col("degree").alias("db")), "hi")
    )
    result = NumberedGraph(vertices, numbered, ends)
    _RECENT[key] = (edges, result)
    while len(_RECENT) > _RECENT_SIZE:
        _RECENT.popitem(last=False)
    return result


def degree_oriented_lists(graph: NumberedGraph, block: int = LIST_BLOCK) -> DataFrame:
    """``(u, parts, part, out)``: each vertex's neighbours of higher (degree, id) rank, as numbers in that order.

    A list comes in ``parts`` blocks of about ``block`` neighbours, dealt by
    hash.  Members are 4-byte numbers wherever all of them fit.  A vertex of
    degree ``d`` has at most ``ends / d`` neighbours of its degree or more,
    so the number of blocks follows from the degree alone.
    """
    forward = F.col("da") <= F.col("db")
    pick = lambda x, y, name: F.when(forward, F.col(x)).otherwise(F.col(y)).alias(name)
    oriented = graph.edges.select(pick("a", "b", "u"), pick("b", "a", "v"), pick("da", "db", "du"), pick("db", "da", "dv"))
    longest = F.least(F.col("du"), F.lit(graph.ends) / F.col("du"))
    parts = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(longest / block, F.lit(1.0))))).cast("int")
    dealt = oriented.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("v"), "parts").cast("int"))
    # No number exceeds the sum of all degrees.
    member = F.struct("dv", F.col("v").cast("int" if graph.ends < 2**31 else "bigint").alias("v"))
    return dealt.groupBy("u", "parts", "part").agg(F.sort_array(F.collect_list(member))["v"].alias("out"))


def written_lists(graph: NumberedGraph) -> DataFrame:
    """The lists of :func:`degree_oriented_lists`, written once for each graph."""
    if graph.lists is None:
        graph.lists = reliable_checkpoint(degree_oriented_lists(graph))
    return graph.lists


def listed_edges(graph: NumberedGraph) -> DataFrame:
    """``(a, b)``, ``a < b``: every edge, read from the lists, where its ends are numbers already."""
    listed = written_lists(graph).select("u", F.explode(F.col("out").cast("array<bigint>")).alias("v"))
    return listed.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))


def named_with_zeros(graph: NumberedGraph, keys: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """``(lo, hi, value)`` for every edge of ``keys (a, b)``, 0 where ``values (a, b, value)`` has no row.

    Every row of ``values`` must be 1 or more and belong to an edge of
    ``keys``.  Ids only join once there is one row for each edge.
    """
    zeros = keys.select("a", "b", F.lit(0).cast("bigint").alias(value))
    every = values.select("a", "b", value).union(zeros).groupBy("a", "b").agg(F.max(value).alias(value))
    return graph.ids_of(graph.ids_of(every, "a", "lo"), "b", "hi").select("lo", "hi", value)


def list_probes(graph: NumberedGraph, rate: float = 1.0, seed: int = 0) -> DataFrame:
    """``(u, parts, part, v, out_u)``: the neighbours of ``u`` that are looked up in the list of its neighbour ``v``.

    Every block of ``u`` travels to the members of every block of ``u``, from
    a task of its own for each pair of blocks.  Block counts are powers of
    two, so a block only meets the blocks of ``v`` that can hold the same
    numbers.  A member of the block itself only gets those ranked after it, as
    no others can be in its own list, and the last one gets none.  With a ``rate``
    below 1 only that share of the probes, chosen by hash, is sent.
    """
    lists = written_lists(graph)
    members = lists.select("u", F.col("part").alias("from"), F.col("out").alias("members"))
    carried = lists.select(
        "u", "parts", "part", F.col("out").alias("out_u"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("from")
    )
    later = F.when(F.col("part") == F.col("from"), F.slice("out_u", F.col("at") + 2, F.size("out_u"))).otherwise(F.col("out_u"))
    probes = members.join(carried, ["u", "from"]).select("u", "parts", "part", "from", "out_u", F.posexplode("members").alias("at", "v"))
    probes = probes.where((F.col("part") != F.col("from")) | (F.col("at") + 1 < F.size("out_u")))
    probes = probes.select("u", "parts", "part", F.col("v").cast("bigint").alias("v"), later.alias("out_u"))
    if rate < 1:
        probes = probes.where(F.pmod(F.xxhash64("u", "v", "part", F.lit(seed)), F.lit(1 << 30)) < int(rate * (1 << 30)))
    return probes


def numbered_closing_sets(graph: NumberedGraph, rate: float = 1.0, seed: int = 0) -> DataFrame:
    """``(u, v, part, common)`` in vertex numbers, of a share ``rate`` of the probes; see :func:`closing_sets`."""
    probes = list_probes(graph, rate, seed)
    targets = written_lists(graph).select(F.col("u").alias("v"), F.col("parts").alias("parts_v"), F.col("part").alias("part_v"), F.col("out").alias("out_v"))
    may_share = F.pmod(F.col("part") - F.col("part_v"), F.least("parts", "parts_v")) == 0
    closed = probes.join(targets, "v").where(may_share).select(
        "u", "v", "part", F.array_intersect("out_u", "out_v").cast("array<bigint>").alias("common")
    )
    return closed.where(F.size("common") > 0)


def closing_sets(edges: DataFrame) -> DataFrame:
    """``(u, v, part, common)`` in vertex numbers, for every oriented edge that closes triangles.

    Each triangle appears in exactly one row, as one member of ``common``;
    an edge between long lists can have several rows.
    The lists are written once to the shared folder: both sides of the join
    read them, and otherwise each side would recompute the degrees, the
    degree joins and the list aggregate.
    """
    return numbered_closing_sets(number_graph(edges))


def triangle_numbers(graph: NumberedGraph) -> DataFrame:
    """``(a, b, c)`` vertex numbers of every triangle, ascending."""
    rows = numbered_closing_sets(graph).select("u", "v", F.explode("common").alias("w"))
    corners = F.array_sort(F.array("u", "v", "w"))
    return rows.select(corners[0].alias("na"), corners[1].alias("nb"), corners[2].alias("nc"))


def enumerate_triangles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``: every triangle once, with ``a < b < c`` by bytes."""
    graph = number_graph(edges)
    listed = triangle_numbers(graph)
    for num, name in (("na", "a"), ("nb", "b"), ("nc", "c")):
        listed = graph.ids_of(listed, num, name)
    return listed.select("a", "b", "c")


def triangle_list(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``: every triangle once, with ``a < b < c`` by bytes."""
    return enumerate_triangles(edges)


def triangle_total(edges: DataFrame) -> DataFrame:
    """``(total)``: the number of triangles, 0 for a graph without any."""
    return numbered_total(number_graph(edges))


def numbered_total(graph: NumberedGraph) -> DataFrame:
    """``(total)`` of a graph that is numbered already."""
    return numbered_closing_sets(graph).agg(
        F.coalesce(F.sum(F.size("common").cast("bigint")), F.lit(0).cast("bigint")).alias("total")
    )


def _with_zeros(keys: DataFrame, counts: DataFrame, on: list[str], value: str) -> DataFrame:
    """Left-join sparse counts onto every key, turning missing counts into 0."""
    joined = keys.join(counts, on, "left")
    return joined.select(*on, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))


def min_vertex_counts(edges: DataFrame) -> DataFrame:
    """``(id, triangles)`` for vertices that are the smallest id of a triangle.

    For a row ``(u, v, common)`` with ``m = least(u, v)``, the corners in
    ``common`` above ``m`` leave the triangle to ``m``; a corner below ``m``
    takes it.  One generator pass emits ``m`` once with its share and each
    lower corner with 1, so the closing join runs once.
    """
    graph = number_graph(edges)
    rows = numbered_closing_sets(graph)
    low = F.least("u", "v")
    credits = F.concat(
        F.array(F.struct(low.alias("vid"), F.size(F.filter("common", lambda w: w > low)).cast("bigint").alias("n"))),
        F.transform(F.filter("common", lambda w: w < low),
                    lambda w: F.struct(w.alias("vid"), F.lit(1).cast("bigint").alias("n"))),
    )
    flat = rows.select(F.explode(credits).alias("c")).select("c.vid", "c.n")
    summed = flat.groupBy("vid").agg(F.sum("n").alias("triangles"))
    return graph.ids_of(summed, "vid", "id").select("id", "triangles")


def triangles_by_min_vertex(edges: DataFrame) -> DataFrame:
    """``(id, triangles)`` per anchor: triangles whose smallest id it is, zeros kept."""
    return _with_zeros(anchor_vertices(edges), min_vertex_counts(edges), ["id"], "triangles")


def touching_counts(edges: DataFrame) -> DataFrame:
    """``(id, triangles)`` for vertices on at least one triangle.

    Each closing row credits its two ends with ``|common|`` and every member
    of ``common`` with 1, in one generator pass.
    """
    graph = number_graph(edges)
    rows = numbered_closing_sets(graph)
    size = F.size("common").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("u").alias("vid"), size.alias("n")), F.struct(F.col("v").alias("vid"), size.alias("n"))),
        F.transform("common", lambda w: F.struct(w.alias("vid"), F.lit(1).cast("bigint").alias("n"))),
    )
    flat = rows.select(F.explode(credits).alias("c")).select("c.vid", "c.n")
    summed = flat.groupBy("vid").agg(F.sum("n").alias("triangles"))
    return graph.ids_of(summed, "vid", "id").select("id", "triangles")


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``(id, triangles)`` for every vertex: the triangles that contain it."""
    vertices = vertex_degrees(edges).select("id")
    return _with_zeros(vertices, touching_counts(edges), ["id"], "triangles")


def _pair(x: Column, y: Column) -> Column:
    return F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))


def numbered_support(graph: NumberedGraph) -> DataFrame:
    """``(a, b, triangles)`` in vertex numbers for edges on at least one triangle.

    Each closing row credits its own edge with ``|common|`` and, for every
    third corner ``w``, the edges ``{u, w}`` and ``{v, w}`` with 1.
    """
    rows = numbered_closing_sets(graph)
    one = F.lit(1).cast("bigint")
    credits = F.concat(
        F.array(F.struct(_pair(F.col("u"), F.col("v")).alias("e"), F.size("common").cast("bigint").alias("n"))),
        F.transform("common", lambda w: F.struct(_pair(F.col("u"), w).alias("e"), one.alias("n"))),
        F.transform("common", lambda w: F.struct(_pair(F.col("v"), w).alias("e"), one.alias("n"))),
    )
    flat = rows.select(F.explode(credits).alias("c")).select("c.e.a", "c.e.b", "c.n")
    return flat.groupBy("a", "b").agg(F.sum("n").alias("triangles"))


def edge_triangle_support(edges: DataFrame) -> DataFrame:
    """``(lo, hi, triangles)`` for every edge: the vertices adjacent to both ends."""
    graph = number_graph(edges)
    return named_with_zeros(graph, listed_edges(graph), numbered_support(graph), "triangles")


def common_forward_neighbors(edges: DataFrame) -> DataFrame:
    """``(lo, hi, common)`` for linked anchors: ``|N+(lo) ∩ N+(hi)|``, zeros kept.

    Each shared forward neighbour ``c`` of ``lo < hi`` is a triangle whose two
    smallest ids are ``lo`` and ``hi``, so the sizes come from grouping the
    triangles by those two corners.
    """
    graph = number_graph(edges)
    shared = triangle_numbers(graph).groupBy(F.col("na").alias("a"), F.col("nb").alias("b")).agg(
        F.count(F.lit(1)).alias("common")
    )
    links = listed_edges(graph)
    anchors = links.select(F.col("a").alias("b")).distinct()
    return named_with_zeros(graph, links.join(anchors, "b", "left_semi"), shared, "common")


def probe_closures(probes: DataFrame, edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(lo, hi, w)``: for each probe edge ``{lo, hi}``, every common neighbour ``w`` in ``edges``.

    Only the probes' end of lower degree is expanded and each candidate is
    checked against ``edges`` with an equi-join, so the work is the sum of
    the smaller end degrees over the probes and a hub is never expanded for
    an edge to a low-degree vertex.  ``probes`` need not be part of ``edges``.
    ``degrees`` ``(id, degree)`` of ``edges`` may be given when the caller
    keeps them up to date; otherwise they are counted here.
    """
    if degrees is None:
        degrees = vertex_degrees(edges)
    degrees = reliable_checkpoint(degrees)
    ranked = (
        probes.select("lo", "hi")
        .join(degrees.select(F.col("id").alias("lo"), F.col("degree").alias("_dlo")), "lo", "left")
        .join(degrees.select(F.col("id").alias("hi"), F.col("degree").alias("_dhi")), "hi", "left")
    )
    low_first = F.coalesce(F.col("_dlo"), F.lit(0)) <= F.coalesce(F.col("_dhi"), F.lit(0))
    pivots = ranked.select(
        "lo", "hi",
        F.when(low_first, F.col("lo")).otherwise(F.col("hi")).alias("_x"),
        F.when(low_first, F.col("hi")).otherwise(F.col("lo")).alias("_y"),
    )
    around = edges.select(F.col("lo").alias("_x"), F.col("hi").alias("w")).unionByName(
        edges.select(F.col("hi").alias("_x"), F.col("lo").alias("w"))
    )
    candidates = pivots.join(around, "_x").where(F.col("w") != F.col("_y")).select(
        "lo", "hi", "w", F.least("_y", "w").alias("_a"), F.greatest("_y", "w").alias("_b")
    )
    present = edges.select(F.col("lo").alias("_a"), F.col("hi").alias("_b"))
    return candidates.join(present, ["_a", "_b"], "left_semi").select("lo", "hi", "w")


def sorted_corners(lo: str, hi: str, w: str) -> list[Column]:
    """``a < b < c`` columns of the triangle ``{lo, hi, w}``, where ``lo < hi``."""
    return [
        F.least(F.col(lo), F.col(w)).alias("a"),
        F.when(F.col(w) < F.col(lo), F.col(lo))
        .when(F.col(w) < F.col(hi), F.col(w))
        .otherwise(F.col(hi))
        .alias("b"),
        F.greatest(F.col(hi), F.col(w)).alias("c"),
    ]
