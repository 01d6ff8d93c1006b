"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels``) and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.llm import decontaminate, fill_in_middle, packing, section_tokens, toxicity, whitening
from trifold.llm import page_text as pages
from trifold.llm.exact_copies import exact_groups
from trifold.llm.fuzzy_lines import repeated_lines
from trifold.llm.repeated_bytes import without_repeats
from trifold.llm.sharding import byte_shards
from trifold.llm.similar_sets import near_copy_groups
from trifold.llm.vector_search import nearest_vectors as search_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_in_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal byte size."""
    placed = byte_shards(_table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document: four-word shingles, similarity 0.8 or more."""
    return near_copy_groups(_table(spark, tables_dir, "documents"), words=4, similarity=0.8)


def fuzzy_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents with the first line that it repeats."""
    return repeated_lines(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def section_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every line of every document, from one encoding of the whole text."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return section_tokens.section_token_counts(_table(spark, tables_dir, "documents"), ranks)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, tolerating replaced words."""
    return decontaminate.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return pages.page_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return search_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, toxicity.fit(docs, _table(spark, tables_dir, "labels")))
    flag = F.when(F.col("toxicity") >= toxicity.TOXIC, 1).otherwise(0)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"), flag.alias("predicted"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a checksum of the rest."""
    found = without_repeats(_table(spark, tables_dir, "documents"), 100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda sum, s: sum + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for the text of every document, white space aside.

    The half of the table with the smaller ids is taken as ingested earlier
    and indexed; the other half is looked up in that index.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    earlier = F.coalesce(F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2), F.lit(False))
    found = exact_groups(docs.where(~earlier), docs.where(earlier))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finite embedding on the 32 leading components of all of them, scaled to unit variance."""
    vectors = _table(spark, tables_dir, "embeddings")
    found = whitening.whiten(vectors.select("vec_id", whitening.on_grid(F.col("embedding")).alias("x")), 32)
    explained = F.array(*[F.lit(e) for e in found.explained]).cast("array<double>")
    rows = found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def middle_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with checksums of the new text and of the old one rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
