"""Stages of the training-corpus pipeline.

Each takes ``(spark, docs, tables_dir)`` and, but for packing, returns the
kept documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.llm import packing, toxicity
from trifold.llm.decontaminate import benchmark_overlaps
from trifold.llm.fuzzy_lines import without_repeated_lines
from trifold.llm.similar_sets import near_copy_groups


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``rejected``; documents without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that a model fitted on the ``labels`` table scores as toxic."""
    everything = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = toxicity.fit(everything, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the lines that repeat or nearly repeat an earlier one."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return _without(docs, near_copy_groups(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that repeat an item of the ``benchmark`` table."""
    return _without(docs, benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
