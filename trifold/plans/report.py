"""The flagship report: per-anchor triangle counts and their running total."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trifold.operators.edges import distinct_edges
from trifold.operators.totals import running_total
from trifold.operators.triangles import triangles_by_min_vertex
from trifold.session import reliable_checkpoint

# Reference answer for a table `edge_pairs(src, dst)`, by a plain three-way
# join that shares no algorithm with the degree-ordered search.
TRIANGLE_REPORT_SQL = """
WITH ids AS (SELECT CAST(src AS VARCHAR) AS s, CAST(dst AS VARCHAR) AS d FROM {raw}),
edges AS (SELECT DISTINCT least(s, d) AS lo, greatest(s, d) AS hi FROM ids WHERE s <> d),
anchors AS (SELECT DISTINCT lo AS id FROM edges),
tri AS (
  SELECT x.lo AS a FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi),
counts AS (SELECT id, count(a) AS triangles FROM anchors LEFT JOIN tri ON a = id GROUP BY id)
SELECT id, CAST(triangles AS BIGINT) AS triangles,
       CAST(sum(triangles) OVER (ORDER BY id) AS BIGINT) AS running_total
FROM counts
"""


def triangle_report(
    raw: DataFrame, src: str = "src", dst: str = "dst", out_dir: str | None = None
) -> DataFrame:
    """``(id, triangles, running_total)`` for a table of raw directed edges.

    Direction, repeats, loops and null ends are ignored.  One row per anchor
    (a vertex with a larger neighbour); ``triangles`` are those whose smallest
    id is the anchor, and ``running_total`` adds them up in id order, so the
    largest id carries the total of the graph.  The clean edges are
    checkpointed once, because degrees, orientation and anchors all read them.
    With ``out_dir``, adjacency, counts and running totals are also written
    there (see :func:`trifold.plans.chain.triangle_report_to_folder`).
    """
    if out_dir is not None:
        from trifold.plans.chain import triangle_report_to_folder

        return triangle_report_to_folder(raw, out_dir, src, dst)
    edges = reliable_checkpoint(distinct_edges(raw, src, dst))
    return running_total(triangles_by_min_vertex(edges))
