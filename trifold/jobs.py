"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``edge_pairs``, ``edge_lines``, ``adjacency_lines``, ``count_lines``) and
returns a DataFrame.  Jobs that write files publish them under the session's
shared folder (``spark.checkpoint.dir``), in ``trifold-jobs/<job name>``.

- ``edge_pairs(crawl_id, src, dst, crawled_at)``: raw follow edges of a crawl.
- ``edge_lines``, ``adjacency_lines``, ``count_lines`` ``(file, line_no,
  value)``: lines of edge-list, adjacency and count text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trifold.operators import approx as A
from trifold.operators import components as CO
from trifold.operators import edges as E
from trifold.operators import metrics as M
from trifold.operators import quality as Q
from trifold.operators import totals as T
from trifold.operators import triangles as TR
from trifold.operators import truss as TS
from trifold.operators.brokers import path_shares
from trifold.operators.campaign import widest_reach
from trifold.operators.chance import triangle_surplus as _triangle_surplus
from trifold.operators.communities import follow_communities as _follow_communities
from trifold.operators.cores import tightest_group as _tightest_group
from trifold.operators.influence import pagerank
from trifold.operators.motifs import four_vertex_motifs
from trifold.operators.reach import pairs_within_hops
from trifold.operators.rings import follow_rings as _follow_rings
from trifold.operators.suggestions import link_suggestions
from trifold.plans import chain
from trifold.plans import incremental as INC
from trifold.plans.report import triangle_report as _triangle_report
from trifold.session import jobs_dir, reliable_checkpoint
from trifold.sources import adjacency as SA
from trifold.sources import counts as SC
from trifold.sources import edge_list as SE
from trifold.sources.store import publish
from trifold.streaming import jobs as ST


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean undirected edges ``(lo, hi)`` of the crawl in ``edge_pairs``."""
    return E.distinct_edges(table(spark, tables_dir, "edge_pairs").select("src", "dst"))


def frozen_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean edges, checkpointed for jobs that read them in several branches.

    Without it each branch (degrees, orientation, anchors) would repeat the
    scan and the de-duplicating shuffle of the whole raw table.
    """
    return reliable_checkpoint(graph(spark, tables_dir))


def _published(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Publish ``df`` as the job's output table and return it read back."""
    v = publish(df, jobs_dir(spark, name))
    return spark.read.parquet(v.path)


# Raw crawl table.

def drop_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl rows whose two ends are present and differ, unchanged."""
    return E.drop_self_loops(table(spark, tables_dir, "edge_pairs")).select("crawl_id", "src", "dst")


def orient_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl rows with direction erased: the smaller id first, repeats kept."""
    return E.orient_edges(table(spark, tables_dir, "edge_pairs"), keep=("crawl_id",))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean edge table, written as a published Parquet version and read back."""
    return _published(graph(spark, tables_dir), spark, "distinct_edges")


def dedupe_edge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl without re-delivered copies, written and read back."""
    return _published(Q.dedupe_edge_pairs(table(spark, tables_dir, "edge_pairs")), spark, "dedupe_edge_pairs")


def edge_pairs_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the crawl: copies, null ends, loops, repeats, reciprocity, late rows."""
    return Q.edge_pairs_quality(table(spark, tables_dir, "edge_pairs"))


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: raw rows, null ends, loops, vertices, edges, top degree, anchors, triangles."""
    raw = table(spark, tables_dir, "edge_pairs").select("src", "dst")
    return M.graph_profile(raw, reliable_checkpoint(E.distinct_edges(raw)))


# Graph structure.

def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbours of every vertex of the clean graph."""
    return E.vertex_degrees(graph(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each degree."""
    return M.degree_distribution(graph(spark, tables_dir))


def anchor_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with a neighbour of larger id: the rows of the report."""
    return E.anchor_vertices(graph(spark, tables_dir))


def forward_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor's larger neighbours, sorted, one row per anchor."""
    return E.forward_adjacency(graph(spark, tables_dir))


def linked_anchor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose larger end is also an anchor."""
    return E.linked_anchor_pairs(frozen_graph(spark, tables_dir))


def top_degree_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest-degree vertices, ranked, ties by id."""
    return M.top_degree_vertices(graph(spark, tables_dir), 100)


# Triangles.

def triangle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: per-anchor triangles (credited to the smallest id) and their running total."""
    return _triangle_report(table(spark, tables_dir, "edge_pairs").select("src", "dst"))


def triangle_report_to_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report, also writing adjacency, counts and running totals to one folder."""
    raw = table(spark, tables_dir, "edge_pairs").select("src", "dst")
    return chain.triangle_report_to_folder(raw, jobs_dir(spark, "triangle_report_to_folder", tables_dir))


def triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of triangles of the clean graph, as one row."""
    return TR.triangle_total(frozen_graph(spark, tables_dir))


def triangles_by_min_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-anchor triangles credited to their smallest id, zeros kept."""
    return TR.triangles_by_min_vertex(frozen_graph(spark, tables_dir))


def common_forward_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of linked anchors, the forward neighbours they share."""
    return TR.common_forward_neighbors(frozen_graph(spark, tables_dir))


def triangles_per_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles containing each vertex, zeros kept."""
    return TR.triangles_per_vertex(frozen_graph(spark, tables_dir))


def triangle_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triangle once, corners ascending."""
    return TR.triangle_list(frozen_graph(spark, tables_dir))


def edge_triangle_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles on each edge, zeros kept."""
    return TR.edge_triangle_support(frozen_graph(spark, tables_dir))


def local_clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex's share of linked neighbour pairs."""
    return M.local_clustering_coefficient(frozen_graph(spark, tables_dir))


def global_clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitivity: three times the triangles over the connected triples."""
    return M.global_clustering_coefficient(frozen_graph(spark, tables_dir))


def average_clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean local coefficient over vertices of degree 2 or more."""
    return M.average_clustering_coefficient(frozen_graph(spark, tables_dir))


def clustering_by_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean local coefficient per degree: the clustering spectrum."""
    return M.clustering_by_degree(frozen_graph(spark, tables_dir))


def top_triangle_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 vertices on the most triangles, ranked, ties by id."""
    return M.top_triangle_vertices(frozen_graph(spark, tables_dir), 100)


def triangle_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices and edges of the graph, and how many lie on a triangle."""
    return M.triangle_participation(frozen_graph(spark, tables_dir))


# Edge-list text.

def read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw (src, dst) pairs of the edge-list text; odd lines fail the job."""
    return SE.read_edge_list(table(spark, tables_dir, "edge_lines"))


def edge_lines_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed edge table of the edge-list text, written and read back."""
    typed = SE.edge_lines_to_table(table(spark, tables_dir, "edge_lines"))
    return _published(typed, spark, "edge_lines_to_table")


def edge_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge-list lines with an odd token count."""
    return SE.edge_line_errors(table(spark, tables_dir, "edge_lines"))


def edge_lines_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of edge-list text: lines, blank lines, pairs, loop pairs, odd lines."""
    return SE.edge_lines_file_audit(table(spark, tables_dir, "edge_lines"))


def text_triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of triangles of the graph in the edge-list text."""
    raw = SE.read_edge_list(table(spark, tables_dir, "edge_lines"))
    return TR.triangle_total(reliable_checkpoint(E.distinct_edges(raw)))


def build_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first text job: edge-list text to adjacency text, one line per anchor."""
    return chain.build_adjacency(table(spark, tables_dir, "edge_lines"), jobs_dir(spark, "build_adjacency", tables_dir))


def edge_lines_to_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge-list text as lines of adjacency files, from which later stages can start."""
    home = jobs_dir(spark, "edge_lines_to_adjacency_lines", tables_dir)
    return chain.edge_lines_to_adjacency_lines(table(spark, tables_dir, "edge_lines"), home)


def text_triangle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three text jobs chained, files in between; returns the report read back."""
    lines = table(spark, tables_dir, "edge_lines")
    return chain.text_triangle_report(lines, jobs_dir(spark, "text_triangle_report", tables_dir))


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text chain in resume mode: finished stages of an earlier run are reused."""
    lines = table(spark, tables_dir, "edge_lines")
    return chain.text_triangle_report(lines, jobs_dir(spark, "rerun_after_stop", tables_dir), resume=True)


# Adjacency text.

def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per adjacency line: id and neighbours as written; malformed lines fail."""
    return SA.read_adjacency(table(spark, tables_dir, "adjacency_lines"))


def adjacency_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines that are not id/[list]."""
    return SA.adjacency_line_errors(table(spark, tables_dir, "adjacency_lines"))


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean undirected edges of adjacency text over all part files."""
    return SA.adjacency_edges(table(spark, tables_dir, "adjacency_lines"))


def adjacency_triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of triangles of the graph in the adjacency text."""
    return TR.triangle_total(reliable_checkpoint(SA.adjacency_edges(table(spark, tables_dir, "adjacency_lines"))))


def count_from_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second text job: adjacency text to six count shards."""
    lines = table(spark, tables_dir, "adjacency_lines")
    return chain.count_from_adjacency(lines, jobs_dir(spark, "count_from_adjacency", tables_dir))


def normalize_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency from several part files and runs merged into one clean adjacency text."""
    lines = table(spark, tables_dir, "adjacency_lines")
    return chain.normalize_adjacency(lines, jobs_dir(spark, "normalize_adjacency", tables_dir))


# Count text.

def read_vertex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (id, count) pair of the count text; bad lines fail."""
    return SC.read_vertex_counts(table(spark, tables_dir, "count_lines"))


def count_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines with an odd token count or a bad count."""
    return SC.count_line_errors(table(spark, tables_dir, "count_lines"))


def merge_vertex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of repeated ids added up."""
    pairs = SC.read_vertex_counts(table(spark, tables_dir, "count_lines"))
    return T.merge_vertex_counts(pairs.select("id", "triangles"))


def triangle_total_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all counts: the last line of the running-total report."""
    pairs = SC.read_vertex_counts(table(spark, tables_dir, "count_lines"))
    return T.total_of_counts(pairs)


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged counts with their running total in id order, without writing files."""
    pairs = SC.read_vertex_counts(table(spark, tables_dir, "count_lines"))
    return T.running_total(T.merge_vertex_counts(pairs.select("id", "triangles")))


def accumulate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third text job: count shards to the running-total report."""
    lines = table(spark, tables_dir, "count_lines")
    return chain.accumulate_counts(lines, jobs_dir(spark, "accumulate_counts", tables_dir))


# Estimates.

def approx_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of the numbers of vertices and edges."""
    return A.approx_graph_size(table(spark, tables_dir, "edge_pairs"))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree median, 90th and 99th percentiles by sketch, exact maximum."""
    return A.approx_degree_quantiles(graph(spark, tables_dir))


def approx_triangles_per_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles touching each vertex, as an estimate column."""
    return A.approx_triangles_per_vertex(frozen_graph(spark, tables_dir))


def approx_triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle total estimated from a sample of edges."""
    return A.approx_triangle_total(frozen_graph(spark, tables_dir))


# Growth over time.

def merge_edge_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge history built from rows before 2026-06-15 00:00 UTC, then the rest merged in."""
    raw = table(spark, tables_dir, "edge_pairs")
    return INC.merge_edge_batch(raw, "2026-06-15 00:00:00+00:00", jobs_dir(spark, "merge_edge_batch", tables_dir))


def incremental_triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges and triangles of the graph after each UTC day."""
    raw = table(spark, tables_dir, "edge_pairs")
    return INC.incremental_triangle_total(raw, jobs_dir(spark, "incremental_triangle_total", tables_dir))


# Streams.  The Parquet table is read as a file stream.

def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """One table as a file stream, whether it is a single file or a folder of part files.

    A plain path would have to be a folder; a pattern that matches just the
    table takes both.  A missing table fails as it does in a batch read.
    """
    table(spark, tables_dir, name)
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/{name}.parque[t]")


def edge_pairs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl table read as a file stream."""
    return _table_stream(spark, tables_dir, "edge_pairs", ST.EDGE_PAIRS_SCHEMA)


def count_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count-text table read as a file stream."""
    return _table_stream(spark, tables_dir, "count_lines", ST.LINES_SCHEMA)


def streaming_edge_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl as a stream, upserted into a clean edge table with first sightings."""
    home = jobs_dir(spark, "streaming_edge_dedupe", tables_dir)
    return ST.edge_dedupe_stream(edge_pairs_stream(spark, tables_dir), f"{home}/table", f"{home}/checkpoint")


def streaming_triangle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl as a stream, keeping the triangle report current."""
    home = jobs_dir(spark, "streaming_triangle_report", tables_dir)
    return ST.triangle_report_stream(
        edge_pairs_stream(spark, tables_dir), f"{home}/state", f"{home}/checkpoint", f"{home}/report"
    )


def streaming_accumulate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines as a stream, keeping merged counts and their running total current."""
    home = jobs_dir(spark, "streaming_accumulate_counts", tables_dir)
    return ST.accumulate_counts_stream(
        count_lines_stream(spark, tables_dir), f"{home}/state", f"{home}/checkpoint", f"{home}/report"
    )


def triangles_closed_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl as a stream: triangles closed per UTC hour, by event time."""
    home = jobs_dir(spark, "triangles_closed_per_hour", tables_dir)
    return ST.closed_per_hour_stream(edge_pairs_stream(spark, tables_dir), f"{home}/state", f"{home}/checkpoint")


# Truss decomposition.

def truss_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trussness of every edge."""
    return TS.truss_decomposition(frozen_graph(spark, tables_dir))


def max_truss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The densest non-empty truss: its order and size."""
    return TS.max_truss(TS.truss_decomposition(frozen_graph(spark, tables_dir)))


# Accounts and groups of the follow graph.

def directed_graph(spark: SparkSession, tables_dir: str, time: str | None = None) -> DataFrame:
    """Linked pairs of the crawl with their directions, checkpointed; see :func:`trifold.operators.edges.two_way_edges`."""
    return reliable_checkpoint(E.two_way_edges(table(spark, tables_dir, "edge_pairs"), time))


def follower_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every account: PageRank along follows, each score within 0.1% of the exact one."""
    return pagerank(directed_graph(spark, tables_dir))


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten accounts for every account to follow: those not linked to it whose link would close the most triangles."""
    return link_suggestions(frozen_graph(spark, tables_dir))


def mutual_follow_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that chains of mutual follows hold together."""
    return CO.mutual_groups(directed_graph(spark, tables_dir))


def follow_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of the follow graph: groups with far more links inside than chance would have it."""
    return _follow_communities(frozen_graph(spark, tables_dir))


def circular_follow_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts whose posts can all reach one another along follows."""
    return CO.strong_groups(directed_graph(spark, tables_dir))


def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of accounts are within each number of hops, estimated from a sample of accounts."""
    return pairs_within_hops(frozen_graph(spark, tables_dir))


def tightest_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A group of accounts with at least half as many links per member as any group has."""
    return _tightest_group(frozen_graph(spark, tables_dir))


def four_account_motifs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each connected pattern of four accounts occurs."""
    return four_vertex_motifs(frozen_graph(spark, tables_dir))


def follow_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of traded follows: three accounts that followed each other in a circle within a week."""
    return _follow_rings(directed_graph(spark, tables_dir, "crawled_at"))


def broker_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that hold the network together: the share of all shortest paths through each, estimated."""
    return path_shares(frozen_graph(spark, tables_dir))


def campaign_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 accounts to hire for a campaign, each picked for the followers that it adds to those before it."""
    return widest_reach(directed_graph(spark, tables_dir), 100)


def triangle_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of the crawl against the number expected by chance from the accounts' numbers of links."""
    return _triangle_surplus(frozen_graph(spark, tables_dir))
