"""Readers and writers of the three text formats by path.

Readers take a file, a folder or a glob; writers publish a new committed
version of an output folder (see :mod:`trifold.sources.store`) and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trifold.sources.adjacency import adjacency_text, read_adjacency
from trifold.sources.counts import DEFAULT_SHARDS, read_vertex_counts, running_total_text, vertex_count_text
from trifold.sources.edge_list import read_edge_list
from trifold.sources.lines import read_text_lines
from trifold.sources.store import Version, publish_text


def read_edge_list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst)``: raw pairs of edge-list text, one per token pair."""
    return read_edge_list(read_text_lines(spark, path))


def read_adjacency_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, neighbors)``: one row per adjacency line, lists in written order."""
    return read_adjacency(read_text_lines(spark, path)).select("id", "neighbors")


def read_vertex_count_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, triangles)``: one row per pair of count text, repeats kept."""
    return read_vertex_counts(read_text_lines(spark, path)).select("id", "triangles")


def write_adjacency(adjacency: DataFrame, path: str) -> Version:
    """Publish ``id/[n1, n2]`` lines in id order, neighbours sorted."""
    return publish_text(adjacency_text(adjacency), path)


def write_vertex_counts(counts: DataFrame, path: str, shards: int = DEFAULT_SHARDS) -> Version:
    """Publish ``id<TAB>triangles`` lines as ``shards`` hash shards, each sorted by id."""
    return publish_text(vertex_count_text(counts, shards=shards), path)


def write_running_totals(totals: DataFrame, path: str) -> Version:
    """Publish ``id<TAB>running_total`` lines in id order; the last line is the total."""
    return publish_text(running_total_text(totals), path)
