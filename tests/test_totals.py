"""Running totals over many ranges, against a plain cumulative sum."""

import random

from pyspark.sql import functions as F

from tests.helpers import key
from trifold.operators import totals
from trifold.operators.edges import linked_anchor_pairs
from trifold.operators.quality import late_rows
from trifold.operators.totals import order_by_vertex, total_of_counts


def test_running_total_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(totals, "ROWS_PER_RANGE", 50)
    rnd = random.Random(3)
    ids = {f"{rnd.randint(0, 10**6)}{rnd.choice(['', 'a', 'Z', 'é'])}" for _ in range(1500)}
    rows = [(i, rnd.randint(0, 5)) for i in ids]
    df = spark.createDataFrame(rows, "id STRING, triangles BIGINT").repartition(7)
    got = sorted(((r["id"], r["triangles"], r["running_total"]) for r in totals.running_total(df).collect()),
                 key=lambda r: key(r[0]))
    acc, want = 0, []
    for i, n in sorted(rows, key=lambda r: key(r[0])):
        acc += n
        want.append((i, n, acc))
    assert got == want


def test_empty_running_total(spark):
    df = spark.createDataFrame([], "id STRING, triangles BIGINT")
    assert totals.running_total(df).collect() == []


def test_late_rows_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(totals, "ROWS_PER_RANGE", 40)
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 10_000)) for i in range(600)]
    rows += [rows[7], rows[7], rows[300]]  # re-delivered copies of crawl records
    df = spark.createDataFrame(rows, "crawl_id BIGINT, t BIGINT").select(
        "crawl_id", F.timestamp_seconds("t").alias("crawled_at"))
    newest, want = None, 0
    records = dict(rows)
    copies = {c: sum(1 for r in rows if r[0] == c) for c in records}
    for c in sorted(records):
        if newest is not None and records[c] < newest:
            want += copies[c]
        newest = records[c] if newest is None else max(newest, records[c])
    assert late_rows(df).collect()[0]["late_rows"] == want


def test_linked_anchors_totals_and_order_of_a_hand_made_graph(spark):
    edges = spark.createDataFrame([("10", "9"), ("9", "a"), ("10", "é"), ("a", "é")], "lo string, hi string")
    assert sorted(map(tuple, linked_anchor_pairs(edges).collect())) == [("10", "9"), ("9", "a")]  # é has no larger neighbour
    counts = spark.createDataFrame([("é", 1), ("9", 2**31 - 1), ("10", 0), ("a", 1)], "id string, triangles long")
    assert total_of_counts(counts).first().total == 2**31 + 1
    assert total_of_counts(counts.limit(0)).first().total == 0
    assert [r.id for r in order_by_vertex(counts).collect()] == ["10", "9", "a", "é"]
