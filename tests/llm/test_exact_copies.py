"""Exact copies against brute force, with and without an index of earlier texts.  All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from trifold.llm.exact_copies import build_index, digest_groups, exact_groups, index_groups, merge_groups, perfect_hash, slots, text_prints, without_copies

SCHEMA = "doc_id long, text string, digest string, bucket int, size int"


def table(spark, rows):
    """Documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    out = []
    for found in groups.values():
        best = min(found)
        out += [(i, best[3], len(found), (size, i) == (best[0], best[3])) for size, _, _, i in found]
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()), key=repr)


OLD = [(1, "a b"), (2, "ab"), (3, None), (4, "x\ty"), (5, "only old"), (6, "É t é"), (None, "lost id")]
NEW = [(10, "a  b"), (11, ""), (12, " \n "), (13, "only new"), (14, "only\fnew"), (15, "xy"), (16, "A b"), (17, "Été"), (17, "Été"), (18, "lost id"), (None, "new lost"), (19, "a b")]


@pytest.mark.parametrize("bucket", [1 << 12, 2])
def test_groups_equal_brute_force(spark, bucket):
    assert result(exact_groups(table(spark, NEW), table(spark, OLD), bucket)) == expected(OLD + NEW)
    assert result(exact_groups(table(spark, OLD + NEW), bucket=bucket)) == expected(OLD + NEW)


def test_a_batch_much_larger_than_the_index_meets_copies_of_it(spark):
    new = [(i, f"text {i % 60}") for i in range(100, 300)]
    old = [(i, f"text  {i}") for i in range(3)]
    assert result(exact_groups(table(spark, new), table(spark, old), 4)) == expected(old + new)


def test_common_text_and_empty_tables(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(3000)]
    assert result(exact_groups(table(spark, rows))) == expected(rows)
    none = table(spark, [])
    assert exact_groups(none).count() == 0
    assert result(exact_groups(none, table(spark, OLD))) == expected(OLD)


def test_perfect_hash_fills_every_slot_once():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    words[1000:2000, :3] = words[:1000, :3]  # differ in the last bytes only
    levels = perfect_hash(words)
    assert sorted(slots(words, levels)) == list(range(5000))
    assert perfect_hash(words[:0]) == []


def test_index_holds_what_it_was_built_from_and_reports_touched_groups(spark):
    groups = digest_groups(text_prints(table(spark, OLD)))
    index = build_index(groups, 2)
    assert sorted(index_groups(index).collect()) == sorted(groups.collect())
    arrived = digest_groups(text_prints(table(spark, [(20, "a b"), (21, "fresh")])))
    touched = merge_groups(index, arrived, 2, touched=True)
    assert sorted((r.keep_id, r.group_size) for r in touched.collect()) == [(1, 3), (21, 1)]


def test_one_row_of_every_text_stays_with_its_columns(spark):
    kept = without_copies(table(spark, OLD + NEW))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    best = {(r[1]) for r in expected(OLD + NEW)}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i in best if i is not None) + ["None"]
    fresh = without_copies(table(spark, NEW), table(spark, OLD))
    assert {r.doc_id for r in fresh.collect()} == {10, 12, 13, 16, 18, 19, None}
