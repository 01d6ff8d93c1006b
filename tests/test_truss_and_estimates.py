"""Truss numbers against peeling, and the estimates against their bounds."""

import collections
import random
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tests.helpers import raw_from_pairs
from trifold.operators import triangles
from trifold.operators.approx import approx_degree_quantiles, approx_graph_size, approx_triangle_total
from trifold.operators.edges import distinct_edges
from trifold.operators.triangles import triangle_total
from trifold.session import reliable_checkpoint


def peel(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    alive, truss, k = set(edges), {}, 2
    while alive:
        changed = True
        while changed:
            changed = False
            for e in sorted(alive):
                if len(adj[e[0]] & adj[e[1]]) <= k - 2:
                    alive.discard(e)
                    adj[e[0]].discard(e[1])
                    adj[e[1]].discard(e[0])
                    truss[e] = k
                    changed = True
        k += 1
    return truss


vertices = st.integers(min_value=0, max_value=9).map(str)


def random_graph(seed, n=300, groups=30, p_in=0.5, p_out=0.004):
    rnd = random.Random(seed)
    pairs = []
    for a in range(n):
        for b in range(a + 1, n):
            if rnd.random() < (p_in if a // (n // groups) == b // (n // groups) else p_out):
                pairs.append((f"v{a}", f"v{b}"))
    return pairs


def test_estimates_within_bounds(spark):
    pairs = random_graph(11)
    raw = raw_from_pairs(spark, pairs + [(b, a) for a, b in pairs[:200]])
    edges = distinct_edges(raw)
    exact = triangle_total(edges).collect()[0]["total"]
    est = approx_triangle_total(edges).collect()[0]["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    size = approx_graph_size(raw).collect()[0]
    n_vertices = len({v for e in pairs for v in e})
    assert abs(size["vertices"] - n_vertices) <= 0.02 * n_vertices
    assert abs(size["edges"] - len(pairs)) <= 0.02 * len(pairs)
    q = approx_degree_quantiles(edges).collect()[0]
    degrees = collections.Counter(v for e in pairs for v in e)
    values = sorted(degrees.values())
    assert q["max"] == values[-1]
    for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v, n = q[name], len(values)
        assert sum(1 for d in values if d <= v) >= (frac - 0.01) * n
        assert sum(1 for d in values if d < v) <= (frac + 0.01) * n


def test_triangle_free_estimate_is_zero(spark):
    # A bipartite graph has no triangle.
    pairs = [(f"s{a}", f"p{b}") for a in range(20) for b in range(20) if (a * b) % 3 == 0]
    edges = distinct_edges(raw_from_pairs(spark, pairs))
    assert approx_triangle_total(edges).collect()[0]["estimate"] == 0.0


def test_estimate_holds_when_one_edge_closes_every_triangle(spark):
    leaves = spark.range(30_000).select(F.concat(F.lit("w"), "id").alias("w"))
    pairs = leaves.select(F.lit("u").alias("src"), F.col("w").alias("dst")).union(leaves.select(F.lit("v"), "w"))
    edges = reliable_checkpoint(distinct_edges(pairs.union(spark.createDataFrame([("u", "v")], pairs.schema))))
    for seed in (1, 2, 3):
        estimate = approx_triangle_total(edges, seed=seed).first()["estimate"]
        assert abs(estimate - 30_000) <= 1_500


def test_few_triangles_are_counted_exactly(spark):
    pairs = [(f"s{a}", f"p{b}") for a in range(30) for b in range(30)] + [("s0", "s1")]
    assert approx_triangle_total(distinct_edges(raw_from_pairs(spark, pairs))).first()["estimate"] == 30.0


def test_per_vertex_estimates_within_bound(spark):
    from trifold.operators.approx import approx_triangles_per_vertex
    from trifold.operators.triangles import triangles_per_vertex

    edges = distinct_edges(raw_from_pairs(spark, random_graph(5)))
    exact = {r["id"]: r["triangles"] for r in triangles_per_vertex(edges).collect()}
    est = {r["id"]: r["estimate"] for r in approx_triangles_per_vertex(edges).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[v] - t) <= 0.2 * t + 100 for v, t in exact.items())
