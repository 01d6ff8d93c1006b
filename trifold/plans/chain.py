"""The three text jobs and the chain that runs them with files in between.

1. :func:`build_adjacency`: edge-list text to forward adjacency text.
2. :func:`count_from_adjacency`: adjacency text (any number of part files)
   to per-anchor triangle counts, written as hash shards sorted by id.
3. :func:`accumulate_counts`: count shards to the running-total report in
   id order, whose last line is the total of the graph.

Every stage publishes a new committed version of its output folder (see
:mod:`trifold.sources.store`) and returns its output read back from the
written files.  With ``resume=True`` a stage whose newest committed output
was made from the same input is reused instead of recomputed, so a chain
that was stopped part-way restarts where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.operators.edges import distinct_edges, forward_adjacency
from trifold.operators.totals import merge_vertex_counts, running_total
from trifold.operators.triangles import triangles_by_min_vertex
from trifold.session import reliable_checkpoint
from trifold.sources.adjacency import adjacency_edges, adjacency_text, read_adjacency
from trifold.sources.counts import read_vertex_counts, running_total_text, vertex_count_text
from trifold.sources.edge_list import read_edge_list
from trifold.sources.lines import read_text_lines
from trifold.sources.store import Version, fingerprint, latest, publish, publish_text


def _stage(
    spark: SparkSession, out_dir: str, input_key: str, make: Callable[[], DataFrame], resume: bool
) -> Version:
    if resume:
        done = latest(spark, out_dir)
        if done is not None and done.input == input_key:
            return done
    return publish_text(make(), out_dir, input_key)


def read_published_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(id, neighbors)`` from adjacency text written by this library."""
    return read_adjacency(read_text_lines(spark, path, numbered=False)).select("id", "neighbors")


def read_published_counts(spark: SparkSession, path: str, value: str = "triangles") -> DataFrame:
    """``(id, value)`` from ``id<TAB>number`` text, repeated ids summed."""
    pairs = read_vertex_counts(read_text_lines(spark, path, numbered=False))
    return merge_vertex_counts(pairs.select("id", F.col("triangles").alias(value)), value)


def _adjacency_lines(lines: DataFrame, max_list: int | None = None) -> DataFrame:
    return adjacency_text(forward_adjacency(distinct_edges(read_edge_list(lines)), max_list))


def _count_lines(adjacency_lines: DataFrame) -> DataFrame:
    edges = reliable_checkpoint(adjacency_edges(adjacency_lines))
    return vertex_count_text(triangles_by_min_vertex(edges))


def _report_lines(count_lines: DataFrame) -> DataFrame:
    merged = merge_vertex_counts(read_vertex_counts(count_lines).select("id", "triangles"))
    return running_total_text(running_total(merged))


def build_adjacency(
    lines: DataFrame, out_dir: str, resume: bool = False, max_list: int | None = None
) -> DataFrame:
    """Edge-list lines ``(file, line_no, value)`` to adjacency text in ``out_dir``.

    Returns ``(id, neighbors)``, one row per anchor with its larger
    neighbours sorted by bytes, as read back from the written text.  With
    ``max_list``, hubs get several lines (see
    :func:`trifold.operators.edges.forward_adjacency`).
    """
    spark = lines.sparkSession
    key = fingerprint(lines) if resume else ""
    v = _stage(spark, out_dir, key, lambda: _adjacency_lines(lines, max_list), resume)
    return read_published_adjacency(spark, v.path)


def edge_lines_to_adjacency_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Edge-list lines to adjacency text in ``out_dir``, returned as the written lines ``(file, line_no, value)``.

    The result has the form of the input of :func:`count_from_adjacency`, so
    later stages can start from it.  Ids ascend by file name and line number.
    """
    return read_text_lines(lines.sparkSession, publish_text(_adjacency_lines(lines), out_dir).path)


def count_from_adjacency(adjacency_lines: DataFrame, out_dir: str, resume: bool = False) -> DataFrame:
    """Adjacency lines from any number of part files to count shards in ``out_dir``.

    Returns ``(id, triangles)``: one row per anchor, triangles credited to
    their smallest id, zeros kept.
    """
    spark = adjacency_lines.sparkSession
    key = fingerprint(adjacency_lines) if resume else ""
    v = _stage(spark, out_dir, key, lambda: _count_lines(adjacency_lines), resume)
    return read_published_counts(spark, v.path)


def accumulate_counts(count_lines: DataFrame, out_dir: str, resume: bool = False) -> DataFrame:
    """Count shards of any number of runs to the running-total report in ``out_dir``.

    Returns ``(id, running_total)`` in the written id order.
    """
    spark = count_lines.sparkSession
    key = fingerprint(count_lines) if resume else ""
    v = _stage(spark, out_dir, key, lambda: _report_lines(count_lines), resume)
    return read_published_counts(spark, v.path, "running_total")


def text_triangle_report(lines: DataFrame, work_dir: str, resume: bool = False) -> DataFrame:
    """Run the three jobs on edge-list lines with text files between them.

    Outputs go to ``work_dir/adjacency``, ``work_dir/counts`` and
    ``work_dir/report``; each stage reads only what the previous one wrote,
    and a failing stage stops the chain.  Returns ``(id, triangles,
    running_total)`` read back from the count shards and the report.
    """
    spark = lines.sparkSession
    key = fingerprint(lines) if resume else ""
    adj = _stage(spark, f"{work_dir}/adjacency", key, lambda: _adjacency_lines(lines), resume)
    adj_lines = read_text_lines(spark, adj.path, numbered=False)
    cnt = _stage(spark, f"{work_dir}/counts", adj.name, lambda: _count_lines(adj_lines), resume)
    cnt_lines = read_text_lines(spark, cnt.path, numbered=False)
    rep = _stage(spark, f"{work_dir}/report", cnt.name, lambda: _report_lines(cnt_lines), resume)
    counts = read_published_counts(spark, cnt.path)
    totals = read_published_counts(spark, rep.path, "running_total")
    return totals.join(counts, "id").select("id", "triangles", "running_total")


def triangle_report_to_folder(raw: DataFrame, folder: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """The flagship report of a raw edge table, also written to ``folder``.

    Writes forward adjacency ``(id, neighbors)``, per-anchor counts and the
    running totals in ascending id order as Parquet under
    ``folder/adjacency``, ``folder/counts`` and ``folder/report``, which hold
    any id, and returns ``(id, triangles, running_total)`` read back from the
    report.  The clean edges and the counts are checkpointed because two
    outputs read each.
    """
    spark = raw.sparkSession
    edges = reliable_checkpoint(distinct_edges(raw, src, dst))
    publish(forward_adjacency(edges).orderBy("id"), f"{folder}/adjacency")
    counts = reliable_checkpoint(triangles_by_min_vertex(edges))
    publish(counts.orderBy("id"), f"{folder}/counts")
    report = running_total(counts, checkpointed=True).orderBy("id")
    return spark.read.parquet(publish(report, f"{folder}/report").path)


def normalize_adjacency(adjacency_lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge adjacency from several part files and runs into one clean adjacency.

    Returns ``(id, neighbors)``: one row per anchor, neighbours sorted and
    each once, as read back from the text written to ``out_dir``.
    """
    spark = adjacency_lines.sparkSession
    adjacency = forward_adjacency(adjacency_edges(adjacency_lines))
    v = publish_text(adjacency_text(adjacency), out_dir)
    return read_published_adjacency(spark, v.path)


def build_adjacency_files(spark: SparkSession, in_path: str, out_path: str, resume: bool = False) -> DataFrame:
    """The first job by path: edge-list text at ``in_path`` to adjacency text at ``out_path``."""
    return build_adjacency(read_text_lines(spark, in_path), out_path, resume)


def count_from_adjacency_files(spark: SparkSession, in_path: str, out_path: str, resume: bool = False) -> DataFrame:
    """The second job by path: adjacency text (every part file) to count shards."""
    return count_from_adjacency(read_text_lines(spark, in_path), out_path, resume)


def accumulate_counts_files(spark: SparkSession, in_path: str, out_path: str, resume: bool = False) -> DataFrame:
    """The third job by path: count shards of any runs to the running-total report."""
    return accumulate_counts(read_text_lines(spark, in_path), out_path, resume)


def text_triangle_report_files(spark: SparkSession, in_path: str, work_dir: str, resume: bool = False) -> DataFrame:
    """All three jobs by path, with text outputs under ``work_dir``."""
    return text_triangle_report(read_text_lines(spark, in_path), work_dir, resume)
