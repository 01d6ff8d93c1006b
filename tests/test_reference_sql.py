"""Every job with reference SQL agrees with DuckDB on the smallest tables."""

import math
import os

import duckdb
import pytest

from trifold import jobs
from trifold.sql import names, reference_sql

TABLES = ["edge_pairs", "edge_lines", "adjacency_lines", "count_lines"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, 'sf0.001', t + '.parquet')}'")
    return con


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    got = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    want = duck.sql(reference_sql(name))
    assert got.columns == want.columns
    assert rows_of(got.collect()) == rows_of(want.fetchall())
