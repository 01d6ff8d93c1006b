"""Streams fed in several batches, with copies, late rows and a restart."""

import datetime as dt
import os

import pytest
from trifold import jobs
from trifold.plans.report import triangle_report

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

# Made-up crawl rows: a 4-clique and a bow tie, with reciprocal, repeated,
# looped and null rows, copies of earlier records and late arrivals.
ROWS = [
    (1, "1", "2", 0), (2, "3", "1", 1), (3, "1", "4", 2), (4, "2", "3", 30),
    (5, "4", "2", 31), (6, "3", "4", 62), (7, "a", "b", 63), (8, "b", "c", 64),
    (9, "c", "a", 5), (10, "c", "d", 90), (11, "d", "e", 91), (12, "e", "c", 92),
    (13, "2", "1", 93), (14, "x", "x", 94), (15, None, "y", 95), (4, "2", "3", 30),
    (16, "1", "2", 3), (9, "c", "a", 5),
]


def crawl(spark, rows):
    data = [(c, s, d, T0 + dt.timedelta(hours=h)) for c, s, d, h in rows]
    return spark.createDataFrame(data, "crawl_id BIGINT, src STRING, dst STRING, crawled_at TIMESTAMP")


def feed(spark, folder, rows, name):
    crawl(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def forget_commit(checkpoint: str, batch: int) -> None:
    """Remove the stream's record that ``batch`` finished, with its checksum file."""
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)


def test_stream_reads_a_file_and_a_folder_alike(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{source}/edge_pairs.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/edge_pairs.parquet")
    one = jobs.streaming_edge_dedupe(spark, source).collect()
    many = jobs.streaming_edge_dedupe(spark, scratch).collect()
    assert len(one) > 0
    assert sorted(one) == sorted(many)


def test_missing_table_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.streaming_edge_dedupe(spark, scratch)
