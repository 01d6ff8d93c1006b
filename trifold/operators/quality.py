"""Checks and clean-up of a raw crawl of directed edges.

The raw table has ``crawl_id, src, dst, crawled_at``.  Rows that share a
``crawl_id`` are re-delivered copies of one crawl record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.operators.metrics import one_row
from trifold.operators.totals import running_aggregate


def dedupe_edge_pairs(raw: DataFrame) -> DataFrame:
    """One row per ``crawl_id``, values unchanged; loops, nulls and repeats stay."""
    return raw.dropDuplicates(["crawl_id"])


def late_rows(raw: DataFrame) -> DataFrame:
    """``(late_rows)``: rows seen before the newest row of any smaller ``crawl_id``."""
    records = raw.groupBy("crawl_id").agg(
        F.min("crawled_at").alias("crawled_at"), F.count(F.lit(1)).alias("copies")
    )
    seen = running_aggregate(records, "crawl_id", "crawled_at", "newest_before", F.max, inclusive=False)
    late = F.col("crawled_at") < F.col("newest_before")
    return seen.agg(F.coalesce(F.sum(F.when(late, F.col("copies"))), F.lit(0)).alias("late_rows"))


def edge_pairs_quality(raw: DataFrame) -> DataFrame:
    """One-row data-quality summary: copies, null ends, loops, repeats, reciprocity, lateness."""
    s, d = F.col("src"), F.col("dst")
    directed = raw.where(s.isNotNull() & d.isNotNull() & (s != d)).select("src", "dst").distinct()
    undirected = directed.groupBy(F.least(s, d).alias("lo"), F.greatest(s, d).alias("hi")).agg(
        F.count(F.lit(1)).alias("ways")
    )
    frames = [
        raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(s.isNull().cast("bigint")).alias("null_src"),
            F.sum(d.isNull().cast("bigint")).alias("null_dst"),
            F.sum((s == d).cast("bigint")).alias("loop_rows"),
        ),
        raw.select("crawl_id").distinct().agg(F.count(F.lit(1)).alias("crawl_records")),
        directed.agg(F.count(F.lit(1)).alias("distinct_directed")),
        undirected.agg(
            F.count(F.lit(1)).alias("distinct_undirected"),
            F.sum((F.col("ways") == 2).cast("bigint")).alias("reciprocal_pairs"),
        ),
        late_rows(raw),
    ]
    names = ["rows", "null_src", "null_dst", "loop_rows", "crawl_records", "distinct_directed",
             "distinct_undirected", "reciprocal_pairs", "late_rows"]
    row = one_row(frames, {k: "bigint" for k in names})

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return row.select(
        z("rows").alias("rows"), (z("rows") - z("crawl_records")).alias("copy_rows"),
        z("null_src").alias("null_src"), z("null_dst").alias("null_dst"), z("loop_rows").alias("loop_rows"),
        z("distinct_directed").alias("distinct_directed"), z("distinct_undirected").alias("distinct_undirected"),
        z("reciprocal_pairs").alias("reciprocal_pairs"), z("late_rows").alias("late_rows"),
    )
