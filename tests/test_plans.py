"""Plan guards: no triangle plan pairs rows without keys or leaves the JVM."""

import os

import pytest

from tests.helpers import raw_from_text
from trifold import jobs
from trifold.operators.edges import distinct_edges
from trifold.operators.triangles import (
    closing_sets,
    common_forward_neighbors,
    degree_oriented_lists,
    edge_triangle_support,
    list_probes,
    number_graph,
    triangle_list,
    triangles_by_min_vertex,
    triangles_per_vertex,
)
from trifold.session import reliable_checkpoint


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("op", [closing_sets, triangle_list, triangles_per_vertex, triangles_by_min_vertex])
def test_no_cartesian_nested_loop_or_python(spark, op):
    edges = distinct_edges(raw_from_text(spark, "1 2\n2 3\n3 1\n"))
    plan = plan_of(op(edges))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.vertex_degrees(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert "IsNotNull(src)" in plan and "IsNotNull(dst)" in plan


def test_hub_graph_finishes(spark, data_dir):
    # One vertex linked to every other: the skew case that defeats id order.
    rows = "\n".join(f"0 {i}\n{i} {i + 1}" for i in range(1, 3000))
    counts = triangles_by_min_vertex(distinct_edges(raw_from_text(spark, rows)))
    assert counts.agg({"triangles": "sum"}).collect()[0][0] == 2998


def test_long_lists_are_searched_in_blocks(spark):
    # Every two of 40 vertices are linked, so the first has 39 later neighbours.
    pairs = "\n".join(f"{a} {b}" for a in range(40) for b in range(a))
    edges = distinct_edges(raw_from_text(spark, pairs))
    graph = number_graph(edges)
    graph.lists = reliable_checkpoint(degree_oriented_lists(graph, block=4))
    sizes = graph.lists.selectExpr("max(size(out))", "max(parts)", "sum(size(out))").first()
    assert sizes[0] <= 12 and sizes[1] == 16 and sizes[2] == 780
    counts = {r["id"]: r["triangles"] for r in triangles_per_vertex(edges).collect()}
    assert counts == {str(v): 39 * 38 // 2 for v in range(40)}


def test_a_neighbour_is_only_asked_for_those_ranked_after_it(spark):
    # In a full graph, each triangle is then looked up exactly once.
    pairs = "\n".join(f"{a} {b}" for a in range(20) for b in range(a))
    probes = list_probes(number_graph(distinct_edges(raw_from_text(spark, pairs))))
    assert probes.selectExpr("sum(size(out_u))").first()[0] == 20 * 19 * 18 // 6
    assert dict(probes.dtypes)["out_u"] == "array<int>"


def test_counts_of_edges_get_their_ids_last(spark):
    edges = reliable_checkpoint(distinct_edges(raw_from_text(spark, "a b\nb c\na c\nc d")))
    for of_edges, rows in (
        (edge_triangle_support, {("a", "b", 1), ("a", "c", 1), ("b", "c", 1), ("c", "d", 0)}),
        (common_forward_neighbors, {("a", "b", 1), ("a", "c", 0), ("b", "c", 0)}),
    ):
        found = of_edges(edges)
        assert {tuple(r) for r in found.collect()} == rows
        assert "struct<lo:string" not in plan_of(found)
