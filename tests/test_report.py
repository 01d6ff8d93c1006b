"""Hand-sized graphs, laws and brute force for the triangle report."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import brute_report, brute_triangles, raw_from_pairs, raw_from_text, simple_graph, sorted_rows
from trifold.operators.edges import distinct_edges
from trifold.operators.triangles import (
    common_forward_neighbors,
    edge_triangle_support,
    triangle_list,
    triangle_total,
    triangles_by_min_vertex,
    triangles_per_vertex,
)
from trifold.plans.report import triangle_report

CASES = {
    "worked": ("3 4\n3 5\n3 6\n4 5\n4 6\n", [("3", 2, 2), ("4", 0, 2)]),
    "dirty": ("a b\nb a\na b\nc c\n\n  b\tc   c a\nz z\n", [("a", 1, 1), ("b", 0, 1)]),
    "order": ("9 10\n10 2\n2 9\n", [("10", 1, 1), ("2", 0, 1)]),
    "wide": (
        "7 007\n007 100000000000000000001\n100000000000000000001 7\n",
        [("007", 1, 1), ("100000000000000000001", 0, 1)],
    ),
    "k4": ("1 2\n1 3\n1 4\n2 3\n2 4\n3 4\n", [("1", 3, 3), ("2", 1, 4), ("3", 0, 4)]),
    "bowtie": ("a b\nb c\nc a\nc d\nd e\ne c\n", [("a", 1, 1), ("b", 0, 1), ("c", 1, 2), ("d", 0, 2)]),
    "square": ("a b\nb c\nc d\nd a\n", [("a", 0, 0), ("b", 0, 0), ("c", 0, 0)]),
    "loops": ("x x\n", []),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hand_sized_reports(spark, name):
    text, expected = CASES[name]
    assert sorted_rows(triangle_report(raw_from_text(spark, text))) == expected


def test_empty_graph_total_is_zero(spark):
    edges = distinct_edges(raw_from_text(spark, "x x\n"))
    assert triangle_total(edges).collect()[0]["total"] == 0


def test_null_ends_are_dropped(spark):
    raw = raw_from_pairs(spark, [("a", None), (None, "b"), ("a", "b"), ("b", "c"), ("a", "c")])
    assert sorted_rows(triangle_report(raw)) == [("a", 1, 1), ("b", 0, 1)]


def test_utf8_byte_order(spark):
    # U+FF5E sorts before U+1F600 by UTF-8 bytes (and code points), not by UTF-16 units.
    high, astral = "\uff5e", "\U0001f600"
    raw = raw_from_pairs(spark, [(astral, high)])
    assert sorted_rows(distinct_edges(raw)) == [(high, astral)]


# Composed and decomposed accents stay distinct ids.
ids = st.sampled_from(["1", "2", "3", "10", "9", "007", "7", "a", "A", "\u00e9", "e\u0301", "z", "\U0001f600"])
pairs = st.lists(st.tuples(ids, ids), max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs)
def test_report_matches_brute_force(spark, edge_pairs):
    edges = simple_graph(edge_pairs)
    raw = raw_from_pairs(spark, edge_pairs) if edge_pairs else raw_from_pairs(spark, [("x", "x")])
    assert sorted_rows(triangle_report(raw)) == brute_report(edges)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs)
def test_triangle_views_agree_with_brute_force(spark, edge_pairs):
    edges = simple_graph(edge_pairs)
    tri = brute_triangles(edges)
    df = distinct_edges(raw_from_pairs(spark, edge_pairs or [("x", "x")]))
    assert set(map(tuple, triangle_list(df).collect())) == tri
    per_vertex = {r["id"]: r["triangles"] for r in triangles_per_vertex(df).collect()}
    vertices = {v for e in edges for v in e}
    assert per_vertex == {v: sum(1 for t in tri if v in t) for v in vertices}
    support = {(r["lo"], r["hi"]): r["triangles"] for r in edge_triangle_support(df).collect()}
    assert support == {e: sum(1 for t in tri if e[0] in t and e[1] in t) for e in edges}
    by_min = {r["id"]: r["triangles"] for r in triangles_by_min_vertex(df).collect()}
    common = common_forward_neighbors(df).collect()
    summed: dict[str, int] = {}
    for r in common:
        summed[r["lo"]] = summed.get(r["lo"], 0) + r["common"]
    assert {k: v for k, v in by_min.items() if v} == {k: v for k, v in summed.items() if v}
    assert triangle_total(df).collect()[0]["total"] == len(tri)


def test_laws_reverse_repeat_and_loops(spark):
    text = CASES["k4"][0] + CASES["bowtie"][0]
    base = raw_from_text(spark, text)
    toks = text.split()
    flipped = [(toks[i + 1], toks[i]) for i in range(0, len(toks), 2)]
    noisy = raw_from_pairs(spark, flipped + flipped + [("q", "q"), ("r", "r")])
    assert sorted_rows(triangle_report(base)) == sorted_rows(triangle_report(noisy))
