"""Influence, groups, suggestions and patterns of small graphs against brute force."""

import collections
import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.helpers import key, raw_from_pairs, simple_graph
from trifold.operators.components import connected_components, mutual_groups, strong_groups
from trifold.operators.cores import tightest_group
from trifold.operators.edges import distinct_edges, two_way_edges
from trifold.operators.rings import follow_rings

ODD = [(None, "a"), ("b", None), ("x", "x")]


def random_arcs(seed, n, m, hub=0):
    """Directed pairs over ids whose order by bytes differs from any other; vertex 0 links to ``hub`` others."""
    draw = random.Random(seed)
    name = lambda i: ["Z", "é", "0", "a "][i % 4] + str(i)
    arcs = [(name(draw.randrange(n)), name(draw.randrange(n))) for _ in range(m)] + [(name(0), name(i)) for i in range(hub)]
    return arcs + arcs[:5] + ODD


def neighbours(pairs):
    near = collections.defaultdict(set)
    for a, b in simple_graph(pairs):
        near[a].add(b)
        near[b].add(a)
    return near


def reach(starts, step):
    """All that the ids of ``starts`` reach by ``step``, for each."""
    out = {}
    for s in starts:
        seen, todo = {s}, [s]
        while todo:
            for u in step(todo.pop()):
                if u not in seen:
                    seen.add(u)
                    todo.append(u)
        out[s] = seen
    return out


def grouped(sets):
    return {v: (min(s, key=key), len(s)) for v, s in sets.items()}


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_components_follow_chains_of_numbers_and_strings(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    names = spark.createDataFrame([("b", "é"), ("é", "10"), ("9", "z")], "a string, b string")
    assert {r.id: r.component for r in connected_components(names).collect()} == {"b": "10", "é": "10", "10": "10", "9": "9", "z": "9"}


def test_groups_of_mutual_and_of_circular_follows(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(30)]
    ring = [(f"r{i}", f"r{(i + 1) % 12}") for i in range(12)]
    arcs = random_arcs(2, 40, 70) + chain + [(b, a) for a, b in chain] + ring + [("r3", "c0"), ("far", "r0")]
    links = two_way_edges(raw_from_pairs(spark, arcs))
    follows = {(a, b) for a, b in arcs if a and b and a != b}
    out = collections.defaultdict(set)
    for a, b in follows:
        out[a].add(b)
    ids = {v for a in follows for v in a}

    mutual = {v: {u for u in out[v] if (u, v) in follows} for v in ids}
    assert by_id(mutual_groups(links)) == grouped(reach([v for v in ids if mutual[v]], lambda v: mutual[v]))
    down = reach(ids, lambda v: out[v])
    assert by_id(strong_groups(links)) == grouped({v: {u for u in down[v] if v in down[u]} for v in ids})


def test_rings_close_in_order_and_in_time(spark):
    draw, start = random.Random(6), datetime(2026, 6, 1)
    rows = [(*draw.choices("abcdefgh", k=2), start + timedelta(hours=24 * draw.randrange(12))) for _ in range(150)]
    rows += [("x", "y", start), ("y", "z", start + timedelta(hours=1)), ("z", "x", start + timedelta(hours=168)), ("z", "x", start + timedelta(hours=200)), (None, "x", start)]
    rows += [("p", "q", start), ("q", "r", start + timedelta(hours=1)), ("r", "p", start + timedelta(hours=168, seconds=1))]
    first = {}
    for a, b, t in rows:
        if a and a != b:
            first[a, b] = min(t, first.get((a, b), t))
    want = [
        (a, b, c, t, first[c, a])
        for (a, b), t in first.items()
        for (x, c), u in first.items()
        if x == b and (c, a) in first and t < u < first[c, a] <= t + timedelta(hours=168)
    ]
    links = two_way_edges(spark.createDataFrame(rows, "src string, dst string, at timestamp"), "at")
    got = [(r.a, r.b, r.c, r.started_at, r.closed_at) for r in follow_rings(links).collect()]
    assert sorted(got) == sorted(want) and ("x", "y", "z", start, start + timedelta(hours=168)) in got


def test_tightest_group_is_half_as_dense_as_any(spark):
    near = neighbours(arcs := random_arcs(7, 12, 22))
    densities = [
        sum(len(near[v] & set(some)) for v in some) / 2 / k for k in range(1, len(near) + 1) for some in itertools.combinations(near, k)
    ]
    got = {v: n for v, (n,) in by_id(tightest_group(distinct_edges(raw_from_pairs(spark, arcs)))).items()}
    density = sum(got.values()) / 2 / len(got)
    assert got == {v: len(near[v] & set(got)) for v in got}
    assert density >= max(densities) / 2 and min(got.values()) >= density
