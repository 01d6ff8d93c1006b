"""Estimates for graphs too large to count exactly in the time at hand.

- Graph size: HLL sketches of vertices and of unordered pairs,
  merged map-side, so the raw table is read once and never shuffled.
- Degree quantiles: exact degrees, then Greenwald-Khanna style quantile
  sketches instead of a sort.
- Triangle total: a Bernoulli sample of the probes of the degree-ordered
  search, each of which finds few triangles, at a rate that grows until the
  error is small enough.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.operators.edges import drop_self_loops, vertex_degrees
from trifold.operators.triangles import number_graph, numbered_closing_sets, triangles_per_vertex

# Log2 of the register count of the HLL sketches: 2^16 registers give a
# relative standard error of about 0.4%.
SKETCH_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Probes of the largest size that a sample may miss; more escape it with a
# probability under exp(-10).
UNSEEN = 10


def approx_graph_size(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertices, edges)``: sketch estimates of the simple undirected graph's size.

    One scan builds three sketches (sources, destinations, unordered pairs),
    merged map-side; the vertex estimate is the union of the first two.
    """
    valid = drop_self_loops(
        raw.select(F.col(src).cast("string").alias("s"), F.col(dst).cast("string").alias("d")), "s", "d"
    )
    pair = F.xxhash64(F.least("s", "d"), F.greatest("s", "d"))
    sketches = valid.agg(
        F.hll_sketch_agg("s", SKETCH_LG_K).alias("hs"),
        F.hll_sketch_agg("d", SKETCH_LG_K).alias("hd"),
        F.hll_sketch_agg(pair, SKETCH_LG_K).alias("hp"),
    )
    return sketches.select(
        F.coalesce(F.hll_sketch_estimate(F.hll_union("hs", "hd")), F.lit(0)).cast("double").alias("vertices"),
        F.coalesce(F.hll_sketch_estimate("hp"), F.lit(0)).cast("double").alias("edges"),
    )


def approx_degree_quantiles(edges: DataFrame) -> DataFrame:
    """``(p50, p90, p99, max)`` of vertex degrees; quantiles by sketch, max exact."""
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    stats = vertex_degrees(edges).agg(q.alias("q"), F.max("degree").alias("max"))
    return stats.select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )


def approx_triangle_total(edges: DataFrame, target_rse: float = 0.01, first_rate: float = 1 / 64, seed: int = 7) -> DataFrame:
    """``(estimate)``: the number of triangles, estimated from a sample of the search's probes.

    The degree-ordered search finds each triangle in one probe, and no probe
    finds more than a block of an out-list holds, however many triangles
    share an edge.  Probes sampled at rate ``p`` that find ``c`` triangles
    each give ``sum(c) / p`` with a relative standard error of
    ``sqrt((1 - p) * sum(c^2)) / sum(c)``.  ``UNSEEN`` probes of the largest
    possible size are added to ``sum(c^2)`` for large ones that the sample
    may have missed.  The rate grows until the error is at most
    ``target_rse``; at rate 1 it is 0 and the estimate exact, which is where
    graphs with few or no triangles end.  Only sums reach the driver.
    """
    graph = number_graph(edges)
    rate = first_rate
    while True:
        found = numbered_closing_sets(graph, rate, seed).groupBy("u", "v", "part").agg(F.sum(F.size("common")).cast("double").alias("c"))
        total, squares = found.agg(F.coalesce(F.sum("c"), F.lit(0.0)), F.coalesce(F.sum(F.col("c") * F.col("c")), F.lit(0.0))).first()
        if rate == 1:
            break
        longest = graph.lists.agg(F.max(F.size("out"))).first()[0] or 0
        squares += UNSEEN * longest**2
        if total and math.sqrt((1 - rate) * squares) <= target_rse * total:
            break
        # The share of probes that would do, by this sample, with some to spare.
        odds = 1.5 * squares * rate / (target_rse * total) ** 2 if total else math.inf
        needed = max(4 * rate, 1 / (1 + 1 / odds))
        rate, seed = (needed if needed < 0.5 else 1), seed + 1
    return edges.sparkSession.range(1).select(F.lit(total / rate).alias("estimate"))


def approx_triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``(id, estimate)`` for every vertex: the triangles touching it.

    The estimate is the exact count from the degree-ordered search.
    Sampling edges or wedges cannot promise an error proportional to a
    vertex's count when most of its triangles share one edge (a vertex next
    to a hub loses them all when that edge is left out), while the exact
    per-vertex pass costs the same ``O(m^1.5)`` as the search itself.
    """
    exact = triangles_per_vertex(edges)
    return exact.select("id", F.col("triangles").cast("double").alias("estimate"))
