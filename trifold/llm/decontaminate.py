"""Benchmark decontamination by spaced seeds.

A spaced seed hashes the words of a window at fixed positions only, so a seed
still matches where a word at an ignored position was replaced.  Seeds that a
text shares with a benchmark item are joined, and each hit is verified by
laying the item over the text at the hit and counting equal words around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays

# Word positions that each seed looks at; no two of them ignore the same places.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 6, 9), (0, 1, 4, 6, 8, 9), (0, 3, 5, 6, 7, 10))
MIN_WORDS = 13
BLOCK_WORDS = 1_000_000  # benchmark words that are broadcast at once, about 60 MB with their seeds


def _seeds(hashes: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    """The seed of every window start; empty when there are fewer words than the mask spans."""
    n = max(0, len(hashes) - mask[-1])
    out = np.full(n, number + 1, np.uint64)
    for i in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        out ^= out >> np.uint64(29)
    return out


class SeedIndex:
    """Seeds of a block of benchmark items, and the word hashes to verify hits with."""

    def __init__(self, ids: list, texts: list[str]):
        hashes, first = [], [0]
        for _, data, offsets in arrays.text_slices(pa.array(texts, pa.string())):
            _, _, h, f = arrays.words(data, offsets)
            first += (f[1:] + first[-1]).tolist()
            hashes.append(h)
        self.ids, self.words, self.first = ids, np.concatenate(hashes), np.array(first)
        item = np.repeat(np.arange(len(ids)), np.diff(self.first))
        self.masks = []
        for number, mask in enumerate(MASKS):
            seeds = _seeds(self.words, mask, number)
            inside = item[: len(seeds)] == item[mask[-1] :][: len(seeds)]
            at = np.flatnonzero(inside)
            at = at[np.argsort(seeds[at], kind="stable")]
            table = np.zeros(1 << 20, bool)
            table[seeds[at] & np.uint64(0xFFFFF)] = True
            self.masks.append((seeds[at], at, item[at], table))

    def diagonals(self, hashes: np.ndarray, first: np.ndarray):
        """Distinct ``(text, item, start)``: the word of the slice at which the item would start."""
        found = [np.zeros((0, 2), np.int64)]
        for number, (known, at, item, table) in enumerate(self.masks):
            seeds = _seeds(hashes, MASKS[number], number)
            near = np.flatnonzero(table[seeds & np.uint64(0xFFFFF)])
            lo, hi = np.searchsorted(known, seeds[near], "left"), np.searchsorted(known, seeds[near], "right")
            n = hi - lo
            pick = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            word = np.repeat(near, n)
            text = np.searchsorted(first, word, "right") - 1
            inside = word + MASKS[number][-1] < first[text + 1]
            start = word - (at[pick] - self.first[item[pick]])
            found.append(np.stack([text * len(self.ids) + item[pick], start], 1)[inside])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0] // len(self.ids), pairs[:, 0] % len(self.ids), pairs[:, 1]


def best_run(equal: np.ndarray, share: float) -> tuple[int, int]:
    """The longest run that starts and ends on equal words, of which at least ``share`` are equal."""
    where = np.flatnonzero(equal)
    # From match i to match j, j - i + 1 >= share * (where[j] - where[i] + 1), so the slack of j must exceed that of i enough.
    slack = np.arange(len(where)) - share * where
    highest = np.maximum.accumulate(slack[::-1])[::-1]  # falls from left to right, so the furthest j is found by bisection
    last = len(where) - 1 - np.searchsorted(highest[::-1], slack + share - 1 - 1e-9)
    a = int((where[last] - where).argmax())
    b = int(last[a])
    return int(where[a]), int(where[b]) + 1


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, end, words, matched)``: where texts of ``docs`` repeat benchmark items.

    ``start`` and ``end`` are byte positions in the UTF-8 text.  An overlap is
    a run of at least ``min_words`` words (or the whole item, if shorter),
    word for word in the item's place, of which at least ``similarity`` are
    equal (A-Z like a-z).  Items of fewer words than the shortest seed spans,
    and null or empty texts on either side, overlap with nothing.  Repeated
    rows give repeated results; other columns are ignored.

    The benchmark is broadcast in blocks of ``BLOCK_WORDS`` words, one pass
    over ``docs`` for each, so what an executor holds is bounded whatever the
    benchmark's size.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, start long, end long, words int, matched int"
    out = spark.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark):
        index = spark.sparkContext.broadcast(SeedIndex(ids, texts))
        out = out.union(docs.select("doc_id", "text").mapInArrow(_search(index, docs, benchmark, min_words, similarity), schema))
    return out


def _blocks(benchmark: DataFrame):
    ids, texts, held = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text.split())
        if held >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _search(index, docs, benchmark, min_words, similarity):
    from pyspark.sql.pandas.types import to_arrow_type

    doc_type, item_type = (to_arrow_type(t.schema[c].dataType) for t, c in ((docs, "doc_id"), (benchmark, "item_id")))

    def run(batches):
        known = index.value
        for batch in batches:
            rows = []
            ids = batch.column("doc_id")
            for row, data, offsets in arrays.text_slices(batch.column("text")):
                starts, ends, hashes, first = arrays.words(data, offsets)
                best = {}
                for text, item, start in zip(*known.diagonals(hashes, first)):
                    words = known.words[known.first[item] : known.first[item + 1]]
                    a, b = max(start, first[text]), min(start + len(words), first[text + 1])
                    lo, hi = best_run(hashes[a:b] == words[a - start : b - start], similarity)
                    if hi - lo < min(min_words, len(words)):
                        continue
                    equal = int((hashes[a + lo : a + hi] == words[a - start + lo : a - start + hi]).sum())
                    span = (int(starts[a + lo] - offsets[text]), int(ends[a + hi - 1] - offsets[text]), hi - lo, equal)
                    place = (row + text, item, a + lo)
                    best[place] = max(best.get(place, span), span, key=lambda s: s[2:])
                rows += [(ids[int(text)].as_py(), known.ids[item], *span) for (text, item, _), span in best.items()]
            columns = list(zip(*rows)) or [[]] * 6
            types = [doc_type, item_type, pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "start", "end", "words", "matched"])

    return run
