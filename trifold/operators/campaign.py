"""Accounts that together have as many different followers as possible, picked one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.operators.spread import directed_arcs
from trifold.operators.triangles import number_graph
from trifold.session import reliable_checkpoint

CANDIDATES = 16  # accounts looked at in one round; their followers fall into fewer than 2 ** CANDIDATES kinds


def widest_reach(links: DataFrame, picks: int = 100) -> DataFrame:
    """``(rank, id, added, reached)``: ``picks`` vertices, each with the most followers that those before it lack.

    ``links`` comes from :func:`trifold.operators.edges.two_way_edges`.  Ties
    go to the smaller id, and the rows end early when nobody is left to reach.

    A vertex never gains followers while others are picked.  So a round takes
    the vertices with the most new followers, counts those followers by which
    of the vertices they follow, and picks from these counts alone, until
    the next best could be a vertex that it did not take.  What reaches
    Spark's driver is bounded by the number of such kinds.
    """
    graph = number_graph(links)
    arcs = reliable_checkpoint(directed_arcs(graph))
    rows: list[tuple[int, int, int, int]] = []
    reached = 0
    while len(rows) < picks:
        top = arcs.groupBy("v").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "v").limit(CANDIDATES + 1).collect()
        if not top:
            break
        taken = [r.v for r in top[:CANDIDATES]]
        kinds, counts = _kinds(arcs, taken)
        chosen: list[int] = []
        while len(rows) < picks:
            gains = [(-int(counts[kinds >> i & 1 == 1].sum()), v, i) for i, v in enumerate(taken)]
            lost, v, i = min(gains)
            if lost == 0 or (len(top) > CANDIDATES and (lost, v) > (-top[-1].n, top[-1].v)):
                break
            reached -= lost
            rows.append((len(rows) + 1, v, -lost, reached))
            chosen.append(v)
            others = kinds >> i & 1 == 0
            kinds, counts = kinds[others], counts[others]
        if len(rows) == picks:
            break
        found = arcs.where(F.col("v").isin(chosen)).select("u").distinct()
        arcs = reliable_checkpoint(arcs.join(found, "u", "left_anti").select("u", "v"))
    picked = links.sparkSession.createDataFrame(rows, "rank int, v long, added long, reached long")
    return graph.ids_of(picked, "v", "id").select("rank", "id", "added", "reached")


def _kinds(arcs: DataFrame, taken: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The sets of ``taken`` vertices that some follower follows, as bits, and the number of followers of each."""
    place = F.array_position(F.array(*map(F.lit, taken)), F.col("v")) - 1
    bit = F.pow(F.lit(2), place).cast("int")
    kinds = arcs.where(F.col("v").isin(taken)).groupBy("u").agg(F.bit_or(bit).alias("kind")).groupBy("kind").agg(F.count("*").alias("n")).toArrow()
    return kinds.column("kind").to_numpy(), kinds.column("n").to_numpy()
