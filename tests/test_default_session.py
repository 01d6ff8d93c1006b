"""Triangle jobs in a session that leaves the number of shuffle partitions to Spark."""

from tests.helpers import raw_from_pairs
from trifold.plans.report import triangle_report


def test_report_without_a_shuffle_partition_setting(spark):
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        rows = triangle_report(raw_from_pairs(spark, [("a", "b"), ("b", "c"), ("c", "a")])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert sorted(tuple(r) for r in rows) == [("a", 1, 1), ("b", 0, 1)]
