"""Array kernels over Arrow text columns, shared by the corpus operators.

The kernels look at the UTF-8 bytes of many texts at once.  They work through
a batch in slices of about ``SLICE_BYTES``, so memory follows the slice (or
the longest single text), never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 15  # the arrays of a slice fit a core's cache and are reused rather than mapped anew

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A fixed 64-bit value for each byte, and an odd multiplier with its inverse modulo 2**64.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, differently for each ``seed``."""
    h = h ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different ``values`` in order; much faster than ``np.unique`` for the short arrays of a line."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of successive runs of rows; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_UNBASE, len(data) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, ...]:
    """``(starts, ends, hashes, first word of each text)`` of the words between ASCII white space.

    With ``lower``, A-Z hash like a-z.
    """
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads] = solid[heads]
    last[tails] = solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = spans_hash(_LOWER[data] if lower else data, starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` neighbouring words; all words as one when there are fewer, none without words."""
    n = len(hashes)
    k = min(n, k)
    if n == 0:
        return hashes
    out = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i : n - k + 1 + i]
        out ^= out >> np.uint64(29)
    return mix(out)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one ``key``, across batch borders; rows must arrive grouped by ``key``."""
    held: list[pa.Table] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != held_key:
                yield pa.concat_tables(held)
                held = []
            held_key = keys[a]
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def char_shingles(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first shingle of each text)`` of every run of ``k`` characters.

    A shorter text is one shingle; an empty one has none.
    """
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(heads, offsets)
    edges = np.append(heads, len(data))
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    starts_at = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(first[:-1] - starts_at[:-1], n) + np.arange(starts_at[-1])
    last = np.minimum(at + k, np.repeat(first[1:], n))
    return spans_hash(data, edges[at], edges[last]), starts_at
