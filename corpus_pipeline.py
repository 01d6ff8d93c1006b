"""Training-corpus pipeline: toxic documents, repeated lines, near copies and benchmark leaks go; the rest is packed.

``STAGES`` lists the stages in order.  Each is a function of ``(spark, docs,
tables_dir)`` over all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trifold.llm import stages
from trifold.session import reliable_checkpoint

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_copies", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read back for the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
