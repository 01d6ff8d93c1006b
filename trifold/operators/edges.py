"""From raw directed edges to the simple undirected graph and its adjacency.

Vertex ids are opaque strings compared by their UTF-8 bytes, which is how
Spark orders ``STRING`` values: ``"10" < "9"`` and ``"007" != "7"``.  A raw
edge in either direction gives one undirected edge; loops and rows with a
null end give none.  The clean edge table has columns ``lo < hi``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_self_loops(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Keep rows whose two ends are non-null and differ as exact strings.

    All other columns pass through unchanged.  The null tests are explicit so
    that they reach a Parquet scan as pushed filters.
    """
    s, d = F.col(src), F.col(dst)
    return raw.where(s.isNotNull() & d.isNotNull() & (s != d))


def orient_edges(
    raw: DataFrame, src: str = "src", dst: str = "dst", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Erase direction: ``lo`` is the smaller id and ``hi`` the larger.

    Loops and null ends are dropped first, since ``least`` and ``greatest``
    skip nulls.  Repeats are kept; ``keep`` names extra columns to carry.
    """
    s, d = F.col(src).cast("string"), F.col(dst).cast("string")
    clean = drop_self_loops(raw.select(*keep, s.alias("_s"), d.alias("_d")), "_s", "_d")
    return clean.select(
        *keep, F.least("_s", "_d").alias("lo"), F.greatest("_s", "_d").alias("hi")
    )


def distinct_edges(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The simple undirected graph: each unordered pair of distinct ids once.

    A partial aggregate removes repeats before the shuffle and a final one
    after it, so a hot pair costs one row per map task.
    """
    return orient_edges(raw, src, dst).distinct()


def two_way_edges(raw: DataFrame, time: str | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(lo, hi, up, down)``: every linked pair once, with the directions in which it is linked.

    ``up`` stands for the edge ``lo -> hi`` and ``down`` for ``hi -> lo``; a
    direction that no row has is null.  They hold the earliest value of the
    column ``time``, or true without one.
    """
    seen = F.lit(True) if time is None else F.col(time)
    rows = orient_edges(raw.select(F.col(src).alias("_s"), F.col(dst).alias("_d"), seen.alias("seen"), (F.col(src) < F.col(dst)).alias("rises")), "_s", "_d", ("seen", "rises"))
    return rows.groupBy("lo", "hi").agg(
        F.min(F.when(F.col("rises"), F.col("seen"))).alias("up"), F.min(F.when(~F.col("rises"), F.col("seen"))).alias("down")
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: distinct neighbours of every vertex of a clean edge table."""
    ends = edges.select(F.explode(F.array("lo", "hi")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def anchor_vertices(edges: DataFrame) -> DataFrame:
    """``(id)``: vertices with at least one neighbour of larger id."""
    return edges.select(F.col("lo").alias("id")).distinct()


def forward_adjacency(edges: DataFrame, max_list: int | None = None) -> DataFrame:
    """``(id, neighbors)``: each anchor's larger neighbours, sorted by bytes.

    By default the whole list of a vertex lands in one row, so a hub's row
    is as long as its forward degree; triangle counting never builds this
    table.  With ``max_list``, a vertex with more forward neighbours gets
    ``ceil(degree / max_list)`` rows, its neighbours spread over them by hash
    (each row sorted, about ``max_list`` long), so no row or task holds an
    unbounded list; readers of adjacency merge the rows of one id.
    """
    if max_list is None:
        return edges.groupBy(F.col("lo").alias("id")).agg(
            F.array_sort(F.collect_list("hi")).alias("neighbors")
        )
    forward = edges.groupBy("lo").agg(F.count(F.lit(1)).alias("_n"))
    rows = F.greatest(F.ceil(F.col("_n") / F.lit(max_list)), F.lit(1))
    keyed = edges.join(forward, "lo").withColumn("_part", F.pmod(F.xxhash64("hi"), rows))
    grouped = keyed.groupBy(F.col("lo").alias("id"), "_part").agg(
        F.array_sort(F.collect_list("hi")).alias("neighbors")
    )
    return grouped.select("id", "neighbors")


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Clean undirected edges from ``(id, neighbors)`` rows of any origin.

    Lists may repeat ids, hold smaller ids or the vertex itself, and one id
    may have several rows; the result is still the simple graph.
    """
    raw = adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))
    return distinct_edges(raw)


def linked_anchor_pairs(edges: DataFrame) -> DataFrame:
    """``(lo, hi)``: edges whose larger end is itself an anchor."""
    anchors = anchor_vertices(edges).withColumnRenamed("id", "hi")
    return edges.join(anchors, "hi", "left_semi").select("lo", "hi")
