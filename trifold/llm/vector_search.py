"""Approximate nearest neighbours by a navigable small-world graph for each shard.

Every shard of vectors is indexed in layers of flat neighbour arrays; each
query descends the layers of all shards, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 12
SHARD_ROWS = 400_000  # most vectors of a shard: 64 floats each and 32 neighbours make 150 MB
LINKS, BEAM = 16, 96


class SmallWorld:
    """Layered graph over the rows of ``vectors`` for the largest inner product.

    A further coordinate gives all vectors one length, so that the largest
    inner product is also the nearest neighbour.  Layer ``i`` holds the first
    ``counts[i]`` vectors, a sixteenth of the layer below; ``layers[i]`` is an
    array of their neighbours, -1 where there are none.  Vectors are added in
    growing batches that search the graph so far.
    """

    def __init__(self, vectors: np.ndarray, links: int = LINKS, beam: int = BEAM):
        n = len(vectors)
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        self.vectors = np.column_stack([vectors, np.sqrt(norms.max() - norms)]).astype(np.float32)
        self.beam, self.counts = beam, [n]
        while self.counts[-1] > 16 * links:
            self.counts.append(self.counts[-1] // 16)
        self.layers = [np.full((c, 2 * links), -1, np.int32) for c in self.counts]
        at = 1
        while at < n:
            batch = np.arange(at, min(n, at + max(1, min(at // 4, 512))))
            enter = np.zeros(len(batch), np.int64)
            for layer in range(len(self.counts) - 1, -1, -1):
                inside = batch < self.counts[layer]
                found, scores = self._search(self.vectors[batch], enter, layer, beam // 2)
                if inside.any():
                    self._link(layer, batch[inside], found[inside], scores[inside], links)
                enter = found[:, 0]
            at += len(batch)

    def _search(self, queries: np.ndarray, enter: np.ndarray, layer: int, width: int):
        """Beam search of all queries at once: ids and scores, best first; -1 where fewer were found."""
        graph, rows = self.layers[layer], np.arange(len(queries))
        ids = np.full((len(queries), width), -1, np.int64)
        scores = np.full(ids.shape, -np.inf, np.float32)
        done = np.ones(ids.shape, bool)
        ids[:, 0], done[:, 0] = enter, False
        scores[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[enter])
        seen = np.zeros((len(queries), len(graph) + 1), bool)  # the last column takes the missing neighbours
        seen[:, -1] = True
        seen[rows, enter] = True
        while len(active := np.flatnonzero(~done.all(1))):
            pick = np.argmin(done[active], 1)  # the first that is open is the best one
            done[active, pick] = True
            near = graph[ids[active, pick]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            points = self.vectors[near]
            value = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], points), -np.inf)
            all_scores = np.concatenate([scores[active], value], 1)
            order = np.argsort(-all_scores, 1, kind="stable")[:, :width]
            take = lambda old, new: np.take_along_axis(np.concatenate([old, new], 1), order, 1)
            scores[active] = np.take_along_axis(all_scores, order, 1)
            ids[active] = take(ids[active], np.where(fresh, near, -1))
            done[active] = take(done[active], ~fresh)
        return ids, scores

    def _spread(self, base: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
        """Of candidates sorted by nearness to ``base``, those nearer to it than to any chosen before; then the next nearest."""
        points = self.vectors[ids]
        to_base = np.where(ids >= 0, np.einsum("qd,qkd->qk", self.vectors[base], points), -np.inf)
        between = np.einsum("qid,qjd->qij", points, points)
        chosen = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            rival = np.where(chosen, between[:, j], -np.inf).max(1)
            chosen[:, j] = (ids[:, j] >= 0) & (to_base[:, j] > rival) & (chosen.sum(1) < keep)
        order = np.argsort(~chosen * 2 + (ids < 0), 1, kind="stable")[:, :keep]
        return np.take_along_axis(ids, order, 1)

    def _link(self, layer: int, batch: np.ndarray, found: np.ndarray, scores: np.ndarray, links: int) -> None:
        graph = self.layers[layer]
        out = self._spread(batch, found[:, : 3 * links], links)
        graph[batch, : out.shape[1]] = out
        source, target = np.repeat(batch, out.shape[1])[out.ravel() >= 0], out.ravel()[out.ravel() >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        for a in range(0, len(nodes), 1024):
            part, n = nodes[a : a + 1024], counts[a : a + 1024]
            back = np.full((len(part), n.max()), -1, np.int64)
            place = np.repeat(np.arange(len(part)), n)
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            back[place, inner] = source[first[a] : first[a] + n.sum()]
            every = np.concatenate([graph[part].astype(np.int64), back], 1)
            near = np.where(every >= 0, np.einsum("qd,qkd->qk", self.vectors[part], self.vectors[every]), -np.inf)
            every = np.take_along_axis(every, np.argsort(-near, 1, kind="stable"), 1)
            full = (every >= 0).sum(1) > graph.shape[1]
            graph[part[~full]] = every[~full, : graph.shape[1]]
            if full.any():
                graph[part[full]] = self._spread(part[full], every[full], graph.shape[1])

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Positions of up to ``beam`` vectors near each query, -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        enter = np.zeros(len(queries), np.int64)
        for layer in range(len(self.counts) - 1, 0, -1):
            enter = self._search(queries, enter, layer, 4)[0][:, 0]
        return self._search(queries, enter, 0, self.beam)[0]


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows of ``(vec_id, embedding)`` whose vector is neither null nor zero and has only finite components."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Nearness is the inner product in
    double precision, ties go to the smaller ``vec_id``, and a row with the
    query's own ``vec_id`` is no result.  Vectors that are null, zero or hold
    null or non-finite components take no part; vectors meet only vectors of
    their own length.  A query has fewer than ``k`` results when there are no
    more vectors.

    Equal vectors are one point of the index with their ``k + 1`` smallest
    ids, which is all that any result can need, so a vector that very many
    rows share costs no more than another.
    """
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        usable_vectors(vectors)
        .withColumn("nth", F.row_number().over(equal))
        .where(F.col("nth") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list(F.col("vec_id").cast("long"))).alias("ids"))
    )
    shards = max(SHARDS, -(-vectors.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards))
    indexed = points.select(F.struct(F.size("embedding").alias("d"), shard.alias("s")).alias("at"), F.lit(0).alias("ask"), "ids", "embedding")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asked = usable_vectors(queries).select("vec_id", "embedding", every.alias("s"))
    asked = asked.select(F.struct(F.size("embedding").alias("d"), "s").alias("at"), F.lit(1).alias("ask"), F.array(F.col("vec_id").cast("long")).alias("ids"), "embedding")
    both = indexed.union(asked).select((F.col("at.d") * shards + F.col("at.s")).alias("shard"), "ask", "ids", "embedding")

    def run(batches):
        shard, index, held, width = None, None, [], 0
        for batch in batches:
            keys, asks = batch.column("shard").to_numpy(), batch.column("ask").to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                matrix = rows.column("embedding").flatten().to_numpy().reshape(b - a, -1)
                ids = rows.column("ids").to_pylist()
                if keys[a] != shard:
                    shard, index, held = keys[a], None, []
                if not asks[a]:
                    held.append((matrix, ids))
                    continue
                if index is None and held:
                    index = SmallWorld(np.concatenate([m for m, _ in held]))
                    known, names = np.concatenate([m for m, _ in held]).astype(np.float64), [i for _, part in held for i in part]
                if index is None:
                    continue
                step = max(1, min(512, (1 << 26) // len(known)))
                for at in range(0, len(ids), step):
                    yield _answers(index, known, names, matrix[at : at + step], ids[at : at + step], k)

    schema = "query_id long, vec_id long, score double"
    found = both.repartition(shards, "shard").sortWithinPartitions("shard", "ask").mapInArrow(run, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(index: SmallWorld, known: np.ndarray, names: list, matrix: np.ndarray, asked: list, k: int) -> pa.RecordBatch:
    """The best ``k`` ids of a shard for each query, with exact scores."""
    rows = []
    for query, (own,), near in zip(matrix.astype(np.float64), asked, index.search(matrix)):
        near = near[near >= 0]
        scores = [float(s) for s in (known[near] * query).sum(1)]
        hits = sorted((-s, i) for s, p in zip(scores, near) for i in names[p] if i != own)[:k]
        rows += [(own, i, -s) for s, i in hits]
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])
