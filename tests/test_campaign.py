"""Accounts with the widest reach against picking them one by one from sets of followers."""

import random

import pytest

from tests.helpers import key, raw_from_pairs
from trifold.operators import campaign
from trifold.operators.edges import two_way_edges


def greedy(pairs, picks):
    fans = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            fans.setdefault(b, set()).add(a)
    rows, seen = [], set()
    while len(rows) < picks:
        best = min(fans, key=lambda v: (-len(fans[v] - seen), key(v)), default=None)
        if best is None or not fans[best] - seen:
            break
        added = len(fans[best] - seen)
        seen |= fans[best]
        rows.append((len(rows) + 1, best, added, len(seen)))
    return rows


def follows(seed, n, m):
    """Random follows of ids whose byte order differs from any other; a few accounts have most followers."""
    draw = random.Random(seed)
    name = lambda i: ["Z", "é", "0", "a "][i % 4] + str(i)
    return [(name(draw.randrange(n)), name(int(n * draw.random() ** 3))) for _ in range(m)] + [(None, "a"), ("b", None), ("x", "x")]


@pytest.mark.parametrize("candidates", [1, 3, 16])
def test_picks_equal_those_made_one_by_one(spark, monkeypatch, candidates):
    """However many accounts a round looks at, the picks are the same."""
    monkeypatch.setattr(campaign, "CANDIDATES", candidates)
    pairs = follows(4, 60, 150)
    got = campaign.widest_reach(two_way_edges(raw_from_pairs(spark, pairs)), 12)
    assert sorted(map(tuple, got.collect())) == greedy(pairs, 12)


def test_picks_end_when_nobody_is_left_to_reach(spark):
    pairs = [("a", "b"), ("c", "b"), ("a", "c"), ("a", "b"), ("b", "a"), ("q", "q")]
    got = campaign.widest_reach(two_way_edges(raw_from_pairs(spark, pairs)))
    assert sorted(map(tuple, got.collect())) == greedy(pairs, 100) == [(1, "b", 2, 2), (2, "a", 1, 3)]
    assert campaign.widest_reach(two_way_edges(raw_from_pairs(spark, [(None, "a")]))).count() == 0
