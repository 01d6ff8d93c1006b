"""Set similarity join of documents by chosen paths, and the near-copy groups it links.

Every document is the set of its word shingles.  Independent trees branch the
documents by selected minwise tokens: two similar sets agree on a minwise
token with a probability equal to their similarity, so similar documents keep
meeting in the same nodes while unrelated ones part at once.  Small nodes are
compared exhaustively on the full sets; large ones branch on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays
from trifold.llm.sieve import passes, sieve
from trifold.operators.components import connected_components
from trifold.session import reliable_checkpoint

TREES = 12  # a pair at similarity 0.8 misses all first branches with probability 0.2 ** 12
TOKENS = 24  # minwise tokens of a set, from which every tree chooses its own path
LEVELS = 3  # tokens on which the sets of a node agree at most
DENSE = 0.7  # average agreement with its smallest set that makes a large node a cluster of near copies
HUB_TREES = 4  # trees in which clusters are linked through their hubs, before the rest of every cluster is compared
LEAF = 256  # documents that are compared exhaustively together

_ORDERS = np.random.default_rng(11).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_shingles(k: int) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Shingler for texts: the distinct hashed runs of ``k`` lower-cased words of each text."""

    def of(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in arrays.text_slices(column):
            _, _, hashes, first = arrays.words(data, offsets)
            for a, b in zip(first[:-1], first[1:]):
                yield arrays.distinct(arrays.shingles(hashes[a:b], k))

    return of


def minwise(values: np.ndarray, n: int) -> list[int]:
    """``n`` minwise tokens of a set, as signed 64-bit integers.

    The values are hashes already, so a product with an odd number orders them anew.
    """
    return [int((values * odd).min().view(np.int64)) for odd in _ORDERS[:n]]


def set_prints(items: DataFrame, shingler, tokens: int = TOKENS) -> DataFrame:
    """``(id, copy, n_shingles, set_id, tokens)`` of ``items (id, copy, text)``.

    ``set_id`` is equal for equal sets; it and ``tokens`` are null for an empty set.
    """

    def run(batches):
        for batch in batches:
            sizes, prints, mins = [], [], []
            for values in shingler(batch.column("text")):
                sizes.append(len(values))
                full = len(values) > 0
                prints.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if full else None)
                mins.append(minwise(values, tokens) if full else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(mins, pa.list_(pa.int64()))],
                ["id", "copy", "n_shingles", "set_id", "tokens"],
            )

    return items.select("id", "copy", "text").mapInArrow(run, "id long, copy long, n_shingles long, set_id binary, tokens array<long>")


def candidate_groups(sets: DataFrame, leaf: int = LEAF, trees: int = TREES) -> tuple[DataFrame, list[DataFrame]]:
    """``(members)``: distinct lists of about ``leaf`` sets at most that met in a node; and the clusters.

    ``sets`` has ``id``, ``copy`` and ``tokens``.  Each tree parts the sets by
    one token after another, on a path of its own through the tokens, so a
    level never has more rows than the one before.  A large node whose sets
    agree on average on ``DENSE`` of all tokens with its smallest set, the
    hub, is a cluster of near copies that no further token would part.  Other
    large nodes branch on, and those of the last level are clusters as well.
    Clusters of ``HUB_TREES`` trees are dealt into groups that each hold the
    hub and ``leaf / 2`` others, which links most of their sets.  The clusters
    of all trees are returned too, as ``(node, member)`` with one node for all
    sets that agree on ``LEVELS`` tokens; ``groups_of_the_rest`` completes
    them, so sets that meet in any such node are fully compared.
    """
    sets = sets.select(F.struct("id", "copy").alias("member"), "tokens")

    def token(level: int):
        size = F.size("tokens")
        return F.element_at("tokens", (F.pmod(F.col("tree") + level * (F.floor(size / 2) + 1), size) + 1).cast("int"))

    trees_of = sets.select("member", "tokens", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    nodes = trees_of.select("member", "tree", F.xxhash64("tree", token(0)).alias("node"))
    found, clusters = [], []
    for level in range(LEVELS):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        sized = reliable_checkpoint(nodes.join(sizes, "node"))
        small = sized.where(F.col("n") <= leaf)
        found.append(reliable_checkpoint(small.groupBy("node").agg(F.sort_array(F.collect_set("member")).alias("members")).select("members").distinct()))
        large = reliable_checkpoint(sized.where(F.col("n") > leaf).join(sets, "member"))
        if large.isEmpty():
            break
        hubs = large.groupBy("node").agg(F.min_by(F.struct("member", "tokens"), "member").alias("hub"))
        alike = F.size(F.array_intersect("tokens", "hub.tokens")) / F.size("tokens")
        density = large.join(hubs, "node").groupBy("node").agg(F.avg(alike).alias("alike"), F.first("hub.member").alias("hub"))
        judged = large.join(reliable_checkpoint(density), "node")
        last = F.lit(level == LEVELS - 1)
        dense = judged.where(last | (F.col("alike") >= DENSE))
        agreed = F.col("node")
        for deeper in range(level + 1, LEVELS):
            agreed = F.xxhash64(agreed, token(deeper))
        clusters.append(reliable_checkpoint(dense.select(agreed.alias("node"), "member")))
        cluster = reliable_checkpoint(_different(dense.where(F.col("tree") < HUB_TREES).drop("tokens")))
        part = F.pmod(F.xxhash64("member", "node"), F.ceil(F.col("n") / (leaf // 2)))
        dealt = cluster.groupBy("node", part.alias("part"))
        found.append(reliable_checkpoint(dealt.agg(F.array_sort(F.array_union(F.collect_set("member"), F.array(F.min("hub")))).alias("members")).select("members")))
        nodes = judged.where(F.col("alike") < DENSE).select("member", "tree", F.xxhash64("node", token(level + 1)).alias("node"))
    return reduce(DataFrame.union, found).where(F.size("members") > 1).distinct(), clusters


def _different(cluster: DataFrame) -> DataFrame:
    """``cluster`` without the nodes that hold the same members as another; the one of the lowest tree stays."""
    total = F.sum(F.xxhash64("member").cast("decimal(38,0)"))
    nodes = cluster.groupBy("node").agg(F.min("tree").alias("tree"), F.count("*").alias("size"), total.alias("total"))
    return cluster.join(nodes.groupBy("size", "total").agg(F.min_by("node", F.struct("tree", "node")).alias("node")).select("node"), "node")


def groups_of_the_rest(cluster: DataFrame, reach: DataFrame, leaf: int = LEAF) -> DataFrame:
    """``(members)``: groups in which every set of a cluster outside its largest component meets all others.

    ``cluster`` has ``node`` and ``member``, and ``reach (id, component)``
    holds what is linked so far.  The sets outside and all sets of a cluster
    are cut into blocks, and each pair of blocks is a group; where few sets
    stay outside, the groups are about as many as the blocks of the cluster.
    """
    rows = cluster.select("node", "member", F.col("member.id").alias("id")).join(reach, "id", "left")
    rows = reliable_checkpoint(rows.select("node", "member", F.coalesce("component", "id").alias("component")))
    common = rows.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("common"))
    rows = rows.join(common, "node").select("node", "member", (F.col("component") != F.col("common")).alias("apart"))
    blocks = lambda n: F.ceil(n / (leaf // 2)).cast("int")
    sizes = rows.groupBy("node").agg(blocks(F.count_if("apart")).alias("rest"), blocks(F.count("*")).alias("all")).where("rest > 0")
    rows = rows.join(sizes, "node")
    one = lambda n: F.array(F.pmod(F.xxhash64("member"), n).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rest = rows.where("apart").select("node", "member", one(F.col("rest")).alias("i"), every("all").alias("j"))
    full = rows.select("node", "member", every("rest").alias("i"), one(F.col("all")).alias("j"))
    met = rest.union(full).select("node", "member", F.explode("i").alias("i"), "j").select("node", "member", "i", F.explode("j").alias("j"))
    return met.groupBy("node", "i", "j").agg(F.sort_array(F.collect_set("member")).alias("members")).select("members").distinct()


def similar_pairs(sets: list[np.ndarray], share: float) -> np.ndarray:
    """Matrix of which sets have a Jaccard similarity of at least ``share``, from exact intersection sizes."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[token]
    owner, column = owner[keep], column[token[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n, n))
    width = min(8192, max(1, int(shared.sum())))
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        both += has @ has.T
    union = sizes[:, None] + sizes[None, :] - both
    return (both * 100 >= round(share * 100) * union) & (sizes > 0)[:, None] & (sizes > 0)[None, :]


def stars(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected component."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        low = np.where(linked, label[None, :], len(label)).min(1)
        if (low == label).all():
            return label
        label = low


def verified_links(lists: DataFrame, items: DataFrame, shingler, share: float, repeated: bool = False) -> DataFrame:
    """``(a, b)``: links that join the similar members of each group, confirmed on their full sets.

    Rows of ``items`` that are equal in ``id`` and ``copy`` are one member.
    Where there are many, ``repeated`` drops them before texts are sent to groups.
    """
    members = lists.select(F.xxhash64("members").alias("grp"), F.explode("members").alias("m")).select(
        "grp", F.col("m.id").alias("id"), F.col("m.copy").alias("copy")
    )
    wanted = sieve(members.select("id"))

    def sift(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, batch.column("id").fill_null(0).to_numpy())))

    texts = items.select("id", "copy", "text").mapInArrow(sift, "id long, copy long, text string")
    if repeated:
        texts = texts.dropDuplicates(["id", "copy"])

    def run(batches):
        held, last, ids, sets = None, None, [], []
        for batch in batches:
            found = []
            names = zip(batch.column("id").to_pylist(), batch.column("copy").to_pylist())
            for key, name, values in zip(batch.column("grp").to_pylist(), names, shingler(batch.column("text"))):
                if key != held:
                    found += _group_links(ids, sets, share)
                    held, last, ids, sets = key, None, [], []
                if name != last:
                    ids.append(name[0])
                    sets.append(values)
                    last = name
            yield _link_batch(found)
        yield _link_batch(_group_links(ids, sets, share))

    sent = members.join(texts, ["id", "copy"]).select("grp", "id", "copy", "text").repartition("grp")
    return sent.sortWithinPartitions("grp", "id", "copy").mapInArrow(run, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _group_links(ids: list[int], sets: list[np.ndarray], share: float) -> list[tuple[int, int]]:
    """Links from each member of a group to the first that it reaches inside."""
    if len(ids) < 2:
        return []
    if len(ids) == 2:
        both = np.sort(np.concatenate(sets), kind="stable")
        equal = int((both[1:] == both[:-1]).sum())
        return [(ids[1], ids[0])] if 0 < equal * 100 >= round(share * 100) * (len(both) - equal) else []
    return [(ids[i], ids[j]) for i, j in enumerate(stars(similar_pairs(sets, share)).tolist()) if i != j]


def link_similar(items: DataFrame, shingler, share: float = 0.8) -> DataFrame:
    """``(id, copy, n_shingles, component)``: sets linked directly or through others at ``share`` or more.

    ``items`` has an integer ``id``, a ``copy`` number that tells rows of one
    id apart, and ``text``.  ``component`` is the smallest id reachable.
    """
    prints = reliable_checkpoint(set_prints(items, shingler))
    full = prints.where("set_id is not null and id is not null")
    sets = reliable_checkpoint(full.groupBy("set_id").agg(F.min_by(F.struct("id", "copy", "tokens"), F.struct("id", "copy")).alias("s")).select("set_id", "s.*"))
    groups, clusters = candidate_groups(sets.select("id", "copy", "tokens"))
    links = verified_links(groups, items, shingler, share)
    reach = connected_components(links.union(_repeated_ids(full, sets)))
    if clusters:
        rest = groups_of_the_rest(reduce(DataFrame.union, clusters), reach)
        more = verified_links(rest, items, shingler, share)
        reach = connected_components(reach.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    of_set = sets.join(reach, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return prints.join(of_set, "set_id", "left").select("id", "copy", "n_shingles", F.coalesce("component", "id").alias("component"))


def _repeated_ids(full: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the sets of rows that share an id, through their smallest ids."""
    several = full.groupBy("id").agg(F.count_distinct("set_id").alias("n")).where("n > 1").select("id")
    return full.join(several, "id").select(F.col("id").alias("a"), "set_id").join(sets.select("set_id", F.col("id").alias("b")), "set_id").select("a", "b")


def near_copy_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row for each row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    shingles (lower-cased A-Z, split at ASCII white space) is at least
    ``similarity``; a document of fewer words is one shingle.  ``component_id``
    is the smallest ``doc_id`` reachable over links, and the document of that
    id is ``kept``.  Null, empty and blank texts have no shingles and link with
    nothing.  Rows that share a ``doc_id`` are one document with several
    texts.  Rows without a ``doc_id`` link with nothing and are kept.  Other
    columns are ignored; an empty table gives an empty result.
    """
    items = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("copy"), "text")
    found = link_similar(items, word_shingles(words), similarity)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )
