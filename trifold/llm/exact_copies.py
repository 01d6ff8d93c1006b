"""Exact deduplication against a minimal perfect hash of the texts seen before.

Texts are compared by the SHA-256 of their characters without white space.
The distinct digests of a corpus are dealt into buckets by their first bytes,
and each bucket becomes one row of an index: a minimal perfect hash that sends
its ``n`` digests to the slots ``0`` to ``n - 1``, the full digest in every
slot, and where the best copy of that text lies.  An arriving digest is looked
up in one slot and counts as a repeat only if all bytes there agree; the
others form groups of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays
from trifold.session import reliable_checkpoint

BUCKET = 1 << 12  # digests in a bucket, about; an index row is some 250 KB
HOT_GROUPS = 1000  # groups above one part in so many of all rows are joined by broadcast; there are fewer than that
NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, so it loses every tie

GROUPS = "digest binary, n_chars long, keep_id long, group_size long"


def text_prints(docs: DataFrame, *keep: Column) -> DataFrame:
    """``(doc_id, digest, n_chars)`` of every row: the text without white space, hashed, and the length of the text.

    A null text is an empty one.  ``keep`` adds columns.
    """
    text = F.coalesce("text", F.lit(""))
    solid = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    digest = F.unhex(F.sha2(solid.cast("binary"), 256)).alias("digest")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest, F.char_length(text).cast("long").alias("n_chars"), *keep)


def digest_groups(prints: DataFrame) -> DataFrame:
    """``(digest, n_chars, keep_id, group_size)``: the longest text of every digest, ties to the smallest ``doc_id``.

    A minimum and a count, both combined before the shuffle, so a text with
    very many copies costs one row per task.
    """
    best = F.min(F.struct((-F.col("n_chars")).alias("less"), F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"))).alias("best")
    found = prints.groupBy("digest").agg(best, F.count("*").alias("group_size"))
    return found.select("digest", (-F.col("best.less")).alias("n_chars"), F.nullif(F.col("best.id"), F.lit(int(NO_ID))).alias("keep_id"), "group_size")


def _bucket(buckets: int) -> Column:
    """Bucket of a digest, from its first four bytes."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def _words(digests: pa.Array) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    h = np.zeros(len(words), np.uint64)
    for column in words.T:
        h = arrays.mix(h ^ column, level)
    return (h % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Levels of bits that give each of the distinct ``words`` a slot of its own.

    Every key hashes to one bit of a level; bits that only one key meets are
    set, and the other keys go on to the next level.  The slot of a key is the
    number of set bits before its own.
    """
    levels = []
    while len(words):
        size = 2 * len(words)
        at = _places(words, len(levels), size)
        met = np.bincount(at, minlength=size)
        levels.append(met == 1)
        words = words[met[at] != 1]
    return levels


def slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each key; -1, or the slot of another key, for those that are no members."""
    found = np.full(len(words), -1)
    left, before = np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _places(words[left], level, len(bits))
        hit = bits[at]
        ranks = np.cumsum(bits)
        found[left[hit]] = before + ranks[at[hit]] - 1
        left, before = left[~hit], before + int(ranks[-1])
    return found


def build_index(groups: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """One row per bucket of ``groups`` (as of :func:`digest_groups`), to be kept as a table.

    ``sizes`` and ``bits`` hold the levels of the perfect hash; ``digests``,
    ``n_chars``, ``keep_ids`` and ``group_sizes`` are in slot order.
    """
    groups = reliable_checkpoint(groups)
    buckets = max(1, math.ceil(groups.count() / bucket))

    def build(table: pa.Table) -> pa.Table:
        words = _words(table.column("digest"))
        levels = perfect_hash(words)
        order = pa.array(np.argsort(slots(words, levels)))
        table = table.take(order)
        row = {
            "bucket": table.column("bucket")[0].as_py(),
            "buckets": buckets,
            "sizes": [len(bits) for bits in levels],
            "bits": np.packbits(np.concatenate(levels)).tobytes(),
            "digests": b"".join(table.column("digest").to_pylist()),
            "n_chars": table.column("n_chars").to_pylist(),
            "keep_ids": table.column("keep_id").to_pylist(),
            "group_sizes": table.column("group_size").to_pylist(),
        }
        return pa.Table.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema({
        "bucket": pa.int32(), "buckets": pa.int32(), "sizes": pa.list_(pa.int32()), "bits": pa.binary(), "digests": pa.binary(),
        "n_chars": longs, "keep_ids": longs, "group_sizes": longs,
    })
    types = "bucket int, buckets int, sizes array<int>, bits binary, digests binary, n_chars array<long>, keep_ids array<long>, group_sizes array<long>"
    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, types)


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(int(NO_ID)).to_numpy()


def merge_bucket(index: pa.Table, arrived: pa.Table, first: bool = True) -> pa.Table:
    """Groups of one bucket: those of the index joined by their repeats in ``arrived``, then the new ones.

    With ``first`` unset, groups of the index without a repeat are left out.
    """
    columns = {name: arrived.column(name) for name in ("digest", "n_chars", "keep_id", "group_size")}
    fresh = pa.table(columns)
    if not index.num_rows:
        return fresh
    row = index.to_pylist()[0]
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
    levels = np.split(bits[: sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
    held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    words = _words(arrived.column("digest"))
    at = slots(words, levels)
    known = (at >= 0) & (held[at] == words).all(1)
    at = at[known]

    chars, sizes = np.array(row["n_chars"]), np.array(row["group_sizes"])
    ids = _ids(pa.chunked_array([pa.array(row["keep_ids"], pa.int64())])).copy()
    new_chars, new_ids = arrived.column("n_chars").to_numpy()[known], _ids(arrived.column("keep_id"))[known]
    better = (new_chars > chars[at]) | (new_chars == chars[at]) & (new_ids < ids[at])
    chars[at[better]], ids[at[better]] = new_chars[better], new_ids[better]
    sizes[at] += arrived.column("group_size").to_numpy()[known]

    shown = np.arange(len(held)) if first else at
    digests = pa.array([row["digests"][32 * i : 32 * i + 32] for i in shown.tolist()], pa.binary())
    old = pa.table([digests, pa.array(chars[shown]), pa.array(ids[shown], mask=ids[shown] == NO_ID), pa.array(sizes[shown])], list(columns))
    return pa.concat_tables([old, fresh.filter(pa.array(~known)).cast(old.schema)])


def merge_groups(index: DataFrame, arrived: DataFrame, bucket: int = BUCKET, touched: bool = False) -> DataFrame:
    """``(digest, n_chars, keep_id, group_size)`` of all texts in ``index`` or ``arrived``.

    ``index`` comes from :func:`build_index`, ``arrived`` from
    :func:`digest_groups`.  Each bucket of the index meets the digests that
    belong to it; a batch larger than the index is split further and meets
    copies of the index row, so no task holds more than about ``bucket``
    digests of each.  ``touched`` leaves out the groups without new copies.
    The result is what the next index is built from.
    """
    buckets = index.agg(F.max("buckets")).first()[0] or 1
    arrived = reliable_checkpoint(arrived)
    parts = max(1, math.ceil(arrived.count() / buckets / bucket))
    spread = arrived.withColumns({"bucket": _bucket(buckets), "part": F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")})
    if parts == 1:
        return _met(index.withColumn("part", F.lit(0)), spread, not touched)
    copied = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    new = reliable_checkpoint(_met(copied, spread, False))
    if touched:
        return new
    return new.union(index_groups(index).join(new.select("digest"), "digest", "left_anti").select(new.columns))


def _met(index: DataFrame, arrived: DataFrame, first: bool) -> DataFrame:
    both = index.groupBy("bucket", "part").cogroup(arrived.groupBy("bucket", "part"))
    return both.applyInArrow(lambda a, b: merge_bucket(a, b, first), GROUPS)


def index_groups(index: DataFrame) -> DataFrame:
    """``(digest, n_chars, keep_id, group_size)`` of every slot of an index."""
    rows = index.select("digests", F.posexplode(F.arrays_zip("n_chars", "keep_ids", "group_sizes")).alias("slot", "of"))
    return rows.select(
        F.expr("substring(digests, 32 * slot + 1, 32)").alias("digest"), "of.n_chars", F.col("of.keep_ids").alias("keep_id"), F.col("of.group_sizes").alias("group_size")
    )


def exact_groups(docs: DataFrame, earlier: DataFrame | None = None, bucket: int = BUCKET) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest, n_chars)``, one row for each row of ``docs`` and of ``earlier``.

    ``earlier`` holds the documents that were ingested before (columns
    ``doc_id`` and ``text``, like ``docs``); their digests make the index in
    which ``docs`` are looked up.  Texts are equal when the same characters
    are left without white space.  Of equal texts the one with the most
    characters, white space included, stays, then the smallest ``doc_id``.
    Null texts are empty ones, and all empty or blank texts are equal.  Rows
    without a ``doc_id`` stay only if no copy has one.  Rows that share a
    ``doc_id`` and a text are one document.  Other columns are ignored; empty
    tables give an empty result.
    """
    arrived = reliable_checkpoint(text_prints(docs))
    seen = reliable_checkpoint(text_prints(earlier)) if earlier is not None else arrived.limit(0)
    index = reliable_checkpoint(build_index(digest_groups(seen), bucket))
    groups = reliable_checkpoint(merge_groups(index, digest_groups(arrived), bucket))
    return _with_groups(seen.union(arrived), groups)


def _with_groups(prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Join every row with its group; the few groups with very many rows travel to the rows instead."""
    rows = groups.agg(F.sum("group_size")).first()[0] or 0
    hot = F.col("group_size") * HOT_GROUPS > rows
    chosen = groups.select("digest", F.col("n_chars").alias("most"), "keep_id", "group_size")
    few = F.broadcast(chosen.where(hot))
    found = prints.join(few, "digest").union(prints.join(few.select("digest"), "digest", "left_anti").join(chosen.where(~hot), "digest"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("most"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", "n_chars")


def without_copies(docs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose text another row of ``docs`` or ``earlier`` holds; see :func:`exact_groups`.

    Rows that are equal in ``doc_id`` and text stay once.
    """
    best = exact_groups(docs, earlier).where("kept").select(F.col("doc_id").alias("best_id"), "digest", F.col("n_chars").alias("most")).distinct()
    rows = text_prints(docs, F.struct("*").alias("row")).join(best, "digest")
    kept = rows.where(F.col("doc_id").eqNullSafe(F.col("best_id")) & (F.col("n_chars") == F.col("most")))
    return kept.dropDuplicates(["digest"]).select("row.*")
