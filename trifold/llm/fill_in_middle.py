"""Fill-in-the-middle training texts, cut where remembered chunk counts say.

A text is split in three at random characters and its parts are put in another
order, so that a model learns to write what belongs between two given ends.
Cuts are drawn in characters, but texts are bytes: to find the byte of a cut,
a text is chunked where a rolling hash of its content says so, and the number
of characters of each chunk is remembered by the chunk's bytes.  Text that
comes again, in copies or passages that documents share, is not counted again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays

WINDOW = 16  # bytes that decide whether a chunk ends behind them
MEAN, LEAST, MOST = 1024, 128, 8192  # bytes in a chunk
CACHE_BYTES = 64 << 20  # chunks remembered in a task
BATCH_BYTES = 4 << 20

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def chunk_marks(data: np.ndarray) -> list[int]:
    """Places behind windows whose hash calls for the end of a chunk."""
    if len(data) < WINDOW:
        return []
    starts = np.arange(len(data) - WINDOW + 1)
    return (np.flatnonzero(arrays.spans_hash(data, starts, starts + WINDOW) % np.uint64(MEAN) == 0) + WINDOW).tolist()


def chunk_ends(start: int, end: int, marks: list[int]) -> list[int]:
    """Ends of the chunks of one text: the first mark ``LEAST`` to ``MOST`` bytes on, or else the furthest of these."""
    ends = []
    while start < end:
        next_mark = bisect_left(marks, start + LEAST)
        limit = min(start + MOST, end)
        start = marks[next_mark] if next_mark < len(marks) and marks[next_mark] < limit else limit
        ends.append(start)
    return ends


class ChunkCounts:
    """``(characters, holds a marker)`` of byte chunks, remembered by content.

    A dictionary finds a chunk by hash and compares its bytes, so chunks that
    merely share a hash are never confused.  A full cache starts afresh.
    """

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit, self.used, self.known = limit, 0, {}

    def of(self, chunk: bytes) -> tuple[int, bool]:
        found = self.known.get(chunk)
        if found is None:
            heads = (np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80
            found = int(heads.sum()), has_marker(chunk)
            self.used += len(chunk)
            if self.used > self.limit:
                self.known, self.used = {}, len(chunk)
            self.known[chunk] = found
        return found


def has_marker(text: bytes) -> bool:
    return PREFIX in text or SUFFIX in text or MIDDLE in text


class Cutter:
    """Byte positions of characters in one text, from the counts of its chunks."""

    def __init__(self, text: bytes, ends: list[int], counts: ChunkCounts):
        """``ends`` are the ends of the chunks of ``text``; all but the last hold ``LEAST`` bytes or more."""
        self.text, self.starts = text, [0, *ends[:-1]]
        found = [counts.of(text[a:b]) for a, b in zip(self.starts, ends)]
        self.before = [0, *accumulate(n for n, _ in found)]
        self.size = self.before[-1]
        # A marker may also lie across the border of two chunks.
        self.marked = any(marked for _, marked in found) or any(has_marker(text[a - 2 : a + 2]) for a in self.starts[1:])

    def byte_of(self, char: int) -> int:
        """Where the character number ``char`` starts; the length of the text for the one behind the last."""
        if char == self.size:
            return len(self.text)
        chunk = bisect_right(self.before, char) - 1
        start = self.starts[chunk]
        end = self.starts[chunk + 1] if chunk + 1 < len(self.starts) else len(self.text)
        heads = np.flatnonzero((np.frombuffer(self.text, np.uint8, end - start, start) & 0xC0) != 0x80)
        return start + int(heads[char - self.before[chunk]])


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four random 32-bit numbers of a document, the same on every run."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(doc_id: int | None, cutter: Cutter, seed: int, plain: int, suffix_first: int) -> tuple:
    """``(characters, form, prefix characters, middle characters, new text)`` of one document."""
    a, b, form, order = draws(doc_id, seed)
    n, text = cutter.size, cutter.text
    if n == 0 or cutter.marked or form % 100 >= 100 - plain:
        return n, PLAIN, None, None, text
    first, second = sorted((a % (n + 1), b % (n + 1)))
    i, j = cutter.byte_of(first), cutter.byte_of(second)
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if order % 100 < suffix_first:
        return n, SPM, first, second - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, PSM, first, second - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row for each row of ``docs``.

    ``n`` counts the characters (code points) of the text.  ``plain`` percent
    of the documents keep their text, as do empty ones and those that hold a
    marker themselves; for them ``prefix_chars`` and ``middle_chars`` are
    null.  Of the others, ``suffix_first`` percent take the form ``spm``
    (suffix, prefix, middle), the rest ``psm``, each part behind its marker.
    What happens to a document depends on ``seed``, its ``doc_id`` and its
    text alone, so retries and repeated rows agree.  A null text is empty, and
    documents without a ``doc_id`` share one draw.  Other columns are ignored.
    """

    def run(batches):
        counts = ChunkCounts()
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows, held = [], 0
            for row, data, offsets in arrays.text_slices(batch.column("text")):
                whole, marks = data.tobytes(), chunk_marks(data)
                for doc_id, start, end in zip(ids[row:], offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = [m - start for m in marks[bisect_left(marks, start + WINDOW) : bisect_right(marks, end)]]
                    cutter = Cutter(whole[start:end], chunk_ends(0, end - start, own), counts)
                    rows.append((doc_id, *rearrange(doc_id, cutter, seed, plain, suffix_first)))
                held += len(whole)
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, sizes, forms, prefixes, middles, texts = zip(*rows) if rows else ((),) * 6
    longs = [pa.array(c, pa.int64()) for c in (ids, sizes, prefixes, middles)]
    text = pa.array(texts, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [longs[0], longs[1], pa.array(forms, pa.string()), longs[2], longs[3], text], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    )


def restored(output: str, form: str) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its columns ``output`` and ``form`` alone."""
    marker = "|".join(m.decode() for m in (PREFIX, SUFFIX, MIDDLE))
    parts = F.split(F.col(output), marker, -1)
    joined = F.transform(
        F.array(F.struct(parts.alias("p"))),
        lambda s: F.when(F.col(form) == SPM, F.concat(s["p"][2], s["p"][3], s["p"][1])).otherwise(F.concat(s["p"][1], s["p"][3], s["p"][2])),
    )
    return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(joined[0])
