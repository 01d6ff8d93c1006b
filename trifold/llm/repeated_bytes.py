"""Exact removal of long repeated substrings, across and within documents.

Every window of ``length`` bytes is keyed by its minimizer, so equal windows
meet under one key.  The distinct stretches of text under the keys that occur
more than once are indexed together: a breadth-first backward extension on
their Burrows-Wheeler transform derives the common prefixes of neighbouring
suffixes by increasing value and stops at ``length``.  Neighbours that are
still unparted share a window, and all but its earliest place are repeats.
Where a key has very many distinct stretches, as a common phrase in changing
surroundings does, its windows meet by a hash of all their bytes instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays
from trifold.llm.sieve import passes, sieve
from trifold.session import reliable_checkpoint

LENGTH = 100
GRAM = 24  # bytes of a minimizer
FIRST = 7  # symbols of 9 bits that fit one integer, by which suffixes are sorted first
CROWDED = 2_000  # distinct stretches of one key that are indexed together at most
INDEX_BYTES = 1 << 18  # text that is indexed at once, unless one key has more; small indexes stay in the cache


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, first start, last start)`` of the runs of windows that share a minimizer; windows stay within a text."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - GRAM + 1)
    grams = arrays.spans_hash(data, at, at + GRAM)
    bits = np.uint64(int(len(data)).bit_length())
    low = (grams >> bits << bits) | at.astype(np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[width - span : width - span + n])
    place = (low & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    valid = np.zeros(n + 1, np.int64)
    whole = np.diff(offsets) >= length
    np.add.at(valid, offsets[:-1][whole], 1)
    np.add.at(valid, np.minimum(offsets[1:][whole] - length + 1, n), -1)
    valid = np.cumsum(valid)[:n] > 0
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(new & valid)
    ends = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    return grams[place[starts]], starts, ends


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by ``length`` symbols or more, and whether each differs from the one before in its first ``FIRST``.

    Symbols are bytes plus 1.  Every piece of ``text`` ends with a 0, which is
    smaller than any byte and differs from all other ends.  Each round doubles
    the compared width and only moves suffixes that are still tied.
    """
    n = len(text)
    padded = np.append(text, np.zeros(FIRST, text.dtype)).astype(np.uint64)
    key, open_ = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(FIRST):
        open_ &= padded[i : i + n] != 0
        key = key << np.uint64(9) | np.where(open_, padded[i : i + n], 0).astype(np.uint64)
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | ~open_[order][1:]
    first, width = new.copy(), FIRST
    rank = np.zeros(n + 1, np.int64)
    while width < length:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        rank[order] = np.cumsum(new)
        moved = order[tied]
        both = rank[moved] * (n + 1) + rank[np.minimum(moved + width, n)]
        by = np.argsort(both)
        order[tied], both = moved[by], both[by]
        new[tied[1:]] |= both[1:] != both[:-1]
        width *= 2
    return order, first


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and whether each shares less than ``length`` bytes with the one before.

    Intervals of suffixes that start with one string are extended backward by
    each byte before them.  The strings grow by one byte a round, so a border
    that appears in a round parts suffixes that share just as many bytes as
    that round's strings less one.  Only intervals with a new border go on.
    """
    order, parted = suffix_order(text, length)
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = place[order - 1]  # where the suffix that is one byte longer lies; each piece's end precedes the next piece
    byte = text[order - 1]
    parted = np.append(parted, True)
    low = np.flatnonzero(parted[:-1])
    high = np.append(low[1:], n)
    for _ in range(FIRST, length):
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[owner]
        real = byte[at] != 0
        at, owner = at[real], owner[real]
        to = before[at]
        by = np.argsort(to)
        to, owner, last = to[by], owner[by], byte[at[by]]
        first = np.ones(len(to), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (last[1:] != last[:-1])
        cut = np.flatnonzero(first)
        low, high = to[cut], to[np.append(cut[1:], len(to)) - 1] + 1 if len(cut) else cut
        fresh = ~parted[high]
        low, high = low[fresh], high[fresh]
        parted[high] = True
        if not len(low):
            break
    return order, parted[:-1]


def later_windows(pieces: list[bytes], places: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its windows also start at an earlier place in another piece.

    ``places`` has a row of integers for the first byte of each piece; the last one counts bytes.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes) - 1
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + 1
    text[ends] = 0
    order, parted = shared_prefixes(text, length)
    group = np.cumsum(parted) - 1
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inner = np.arange(len(text)) - np.repeat(ends + 1 - sizes, sizes)
    window = inner + length < sizes[piece]
    at, group = order[window[order]], group[window[order]]
    keys = [places[piece[at], i] for i in range(places.shape[1])]
    keys[-1] = keys[-1] + inner[at]
    by = np.lexsort([*keys[::-1], group])
    later = np.zeros(len(text), bool)
    later[at[by][1:]] = group[by][1:] == group[by][:-1]
    return [later[e + 1 - s : e + 1 - length] for e, s in zip(ends, sizes)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """``(start, end)`` of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2)


def _cuts(items: DataFrame, known, length: int) -> DataFrame:
    """The stretches of ``items`` whose keys pass the sieve ``known``, with their text and its checksum."""

    def cut(batches):
        for batch in batches:
            for row, data, offsets in arrays.text_slices(batch.column("text")):
                keys, first, last = stretches(data, offsets, length)
                hit = passes(known.value, keys)
                keys, first, last = keys[hit], first[hit], last[hit]
                text, whole = np.searchsorted(offsets, first, "right") - 1, data.tobytes()
                pieces = [whole[a : b + length] for a, b in zip(first, last)]
                prints = [hashlib.blake2b(p, digest_size=16).digest() for p in pieces]
                rows, at = pa.array(row + text), offsets[text]
                columns = [batch.column("id").take(rows), batch.column("copy").take(rows), first - at, last + length - at, keys.view(np.int64)]
                columns += [pa.array(prints, pa.binary()), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "copy", "start", "end", "key", "print", "piece"])

    return items.select("id", "copy", "text").mapInArrow(cut, "id long, copy long, start long, end long, key long, print binary, piece binary")


def _windows(items: DataFrame, known, length: int) -> DataFrame:
    """``(id, copy, start, print)``: every window of ``items`` whose key passes the sieve ``known``, with its checksum."""

    def cut(batches):
        for batch in batches:
            for row, data, offsets in arrays.text_slices(batch.column("text")):
                keys, first, last = stretches(data, offsets, length)
                hit = passes(known.value, keys)
                first, size, whole = first[hit], (last - first + 1)[hit], data.tobytes()
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                text = np.searchsorted(offsets, at, "right") - 1
                prints = [hashlib.blake2b(whole[a : a + length], digest_size=16).digest() for a in at.tolist()]
                rows = pa.array(row + text)
                columns = [batch.column("id").take(rows), batch.column("copy").take(rows), pa.array(at - offsets[text]), pa.array(prints, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "start", "print"])

    return items.select("id", "copy", "text").mapInArrow(cut, "id long, copy long, start long, print binary")


def _sifted(rows: DataFrame, known, key: str, inside: bool = True) -> DataFrame:
    """The ``rows`` whose integer column ``key`` passes the sieve ``known``, or the others."""

    def sift(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(known.value, batch.column(key).to_numpy()) == inside))

    return rows.mapInArrow(sift, rows.schema)


def repeated_spans(items: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(id, copy, start, end)``: bytes of ``items (id, copy, text)`` that repeat an earlier place; spans may overlap."""

    def count_keys(batches):
        for batch in batches:
            for _, data, offsets in arrays.text_slices(batch.column("text")):
                keys, counts = np.unique(stretches(data, offsets, length)[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    again = items.select("text").mapInArrow(count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    cuts = reliable_checkpoint(_cuts(items, sieve(again.select("key")), length).drop("piece"))
    place = F.struct("id", "copy", "start")
    distinct = reliable_checkpoint(cuts.groupBy("key", "print").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    unlike = distinct.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowded = reliable_checkpoint(unlike.where(F.col("n") > CROWDED).select("key"))
    many = not crowded.isEmpty()
    pieces = _cuts(items, sieve(unlike.where(F.col("n") <= CROWDED).select("key")), length)
    if many:
        pieces = pieces.join(crowded, "key", "left_anti")
    pieces = pieces.groupBy("key", "print").agg(F.min(place).alias("first"), F.first("piece").alias("piece"))

    def compare(batches):
        held, size = [], 0
        for group in arrays.groups(batches, "key"):
            if group.num_rows < 2:
                continue
            held.append(group)
            size += group.column("piece").nbytes
            if size >= INDEX_BYTES:
                yield from solve(pa.concat_tables(held))
                held, size = [], 0
        if held:
            yield from solve(pa.concat_tables(held))

    def solve(table):
        places = np.stack([table.column(c).to_numpy() for c in ("id", "copy", "start")], 1)
        spans = [(i, a, b + length - 1) for i, flags in enumerate(later_windows(table.column("piece").to_pylist(), places, length)) for a, b in _runs(flags)]
        if spans:
            row, a, b = np.array(spans).T
            columns = [places[row, 0], places[row, 1], places[row, 2] + a, places[row, 2] + b]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "copy", "start", "end"])

    by_key = pieces.select("key", "first.*", "piece").repartition("key").sortWithinPartitions("key")
    between = by_key.mapInArrow(compare, "id long, copy long, start long, end long")
    mark = F.xxhash64("print").alias("mark")
    several = distinct.where("n > 1")
    copies = _sifted(cuts.select("id", "copy", "start", "end", "print", mark), sieve(several.select(mark)), "mark")
    copies = copies.drop("mark").join(several.select("print", "first"), "print")
    repeats = between.union(copies.where(place != F.col("first")).select("id", "copy", "start", "end"))
    if many:
        windows = reliable_checkpoint(_windows(items, sieve(crowded), length))
        firsts = windows.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("print", "first")
        later = windows.join(firsts, "print").where(place != F.col("first"))
        repeats = repeats.union(later.select("id", "copy", "start", (F.col("start") + length).alias("end")))
    return repeats


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: every text without the bytes that repeat earlier ones.

    A byte goes when a string of ``length`` bytes that covers it also starts
    earlier: in a smaller ``doc_id``, or before in the same text.  Strings are
    judged on the input and never cross texts.  ``spans`` are the removed
    runs ``(start, end)`` in bytes, ``kept`` the remaining bytes, which need
    not be valid UTF-8.  Null texts are empty.  Different texts of one
    ``doc_id`` follow each other in the order of a hash, equal ones are one
    document, and rows without a ``doc_id`` come first.  Other columns are
    ignored.
    """
    items = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("copy"), F.coalesce("text", F.lit("")).alias("text"), "doc_id"
    )
    spans = repeated_spans(items, length).groupBy("id", "copy").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    spans = reliable_checkpoint(spans)
    touched = sieve(spans.select("id"))  # the texts of other documents stay where they are

    def apply(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = text.as_py().encode()
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    np.add.at(edges, found.values.field("start").to_numpy(), 1)
                    np.add.at(edges, found.values.field("end").to_numpy(), -1)
                runs = _runs(np.cumsum(edges)[:-1] > 0)
                cuts = [0, *runs.ravel().tolist(), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = _sifted(items, touched, "id").join(spans, ["id", "copy"], "left").select("doc_id", "text", "found")
    whole = _sifted(items, touched, "id", inside=False).select("doc_id", "text", F.lit(None).cast(spans.schema["found"].dataType).alias("found"))
    return joined.union(whole).mapInArrow(apply, f"doc_id {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
