"""Text files as ``(file, line_no, value)`` rows.

Spark's text reader splits large files into blocks read by different tasks
and does not number lines.  Lines are numbered here without moving any line:
each row keeps its position inside its block, a small table of per-block line
counts is turned into per-file offsets, and the offsets are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "file STRING, line_no BIGINT, value STRING"


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """``(file, line_no, value)`` for every line of the files at ``path``.

    ``path`` may be a file, a folder or a glob.  ``line_no`` is 0-based within
    each file; ``value`` is the line without its terminator.  Numbering costs
    one small aggregate and a join; with ``numbered=False`` (for files a job
    wrote itself) ``line_no`` is null and lines are read in one pass.
    """
    if not numbered:
        return spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"), "value"
        )
    scanned = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    blocks = scanned.groupBy("file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = scanned.join(offsets, ["file", "_block"])
    return numbered.select(
        "file",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint").alias("line_no"),
        "value",
    )
