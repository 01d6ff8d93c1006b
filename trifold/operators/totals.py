"""Merged counts, grand totals and running aggregates in key order.

A running total is cumulative over all keys in ascending order, which a
plain ``Window.orderBy`` would compute in a single task.  Here the keys are
cut into ranges at sampled boundaries, each range is scanned on its own, and
the small table of per-range results is turned into offsets and broadcast
back.  Any boundaries give the exact answer; they only decide how evenly the
work spreads.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trifold.session import reliable_checkpoint

# Ranges are sized for this many rows each, and there are never more than
# MAX_RANGES of them, so the broadcast table of offsets has a fixed bound.
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 1024
SAMPLES_PER_RANGE = 32


def merge_vertex_counts(pairs: DataFrame, value: str = "triangles") -> DataFrame:
    """``(id, value)`` with the counts of repeated ids added up, zeros kept."""
    return pairs.groupBy("id").agg(F.sum(value).cast("bigint").alias(value))


def total_of_counts(counts: DataFrame, value: str = "triangles") -> DataFrame:
    """``(total)``: the sum of all counts, 0 when there are none."""
    return counts.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total"))


def order_by_vertex(df: DataFrame) -> DataFrame:
    """Sort ascending by ``id`` bytes with Spark's distributed range sort."""
    return df.orderBy("id")


def _order_key(v):
    return v.encode("utf-8", "surrogatepass") if isinstance(v, str) else v


def range_bounds(keys: DataFrame, rows: int, ranges: int) -> list:
    """At most ``ranges - 1`` ascending boundaries from a bounded sample of ``keys``.

    ``keys`` has one column; strings are ordered by their UTF-8 bytes, as
    Spark orders them.
    """
    if ranges <= 1 or rows == 0:
        return []
    wanted = SAMPLES_PER_RANGE * ranges
    fraction = min(1.0, 2.0 * wanted / rows)
    sample = keys.where(F.col(keys.columns[0]).isNotNull()).sample(False, fraction, seed=17)
    picked = sorted({r[0] for r in sample.collect()}, key=_order_key)
    bounds: list = []
    for i in range(1, ranges):
        if len(picked) < 2:
            break
        b = picked[i * len(picked) // ranges]
        if not bounds or _order_key(b) > _order_key(bounds[-1]):
            bounds.append(b)
    return bounds


def range_index(key: Column, bounds: list) -> Column:
    """Index of the range holding ``key``: range ``i`` is ``[bounds[i-1], bounds[i])``.

    A balanced tree of comparisons, ``log2(len(bounds))`` deep.
    """

    def pick(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        mid = (first + last + 1) // 2
        return F.when(key < F.lit(bounds[mid - 1]), pick(first, mid - 1)).otherwise(pick(mid, last))

    return pick(0, len(bounds))


def running_aggregate(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    agg: Callable[[Column], Column] = F.sum,
    inclusive: bool = True,
    checkpointed: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over all rows with a smaller ``key``.

    ``inclusive`` also takes in the row itself.  ``agg`` is ``F.sum`` or
    ``F.max``.  ``key`` must be unique.  The input is checkpointed first
    (unless ``checkpointed``), so that the count, the sample and the passes
    below read stored rows instead of recomputing whatever produced them.
    ``rows``, when the caller knows it, saves counting them again.
    """
    frozen = df if checkpointed else reliable_checkpoint(df)
    if rows is None:
        rows = frozen.count()
    ranges = max(1, min(MAX_RANGES, math.ceil(rows / ROWS_PER_RANGE)))
    bounds = range_bounds(frozen.select(key), rows, ranges)
    keyed = frozen.withColumn("_range", range_index(F.col(key), bounds))
    last = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, last)
    local = keyed.withColumn("_local", agg(F.col(value)).over(within))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("_range")
        .agg(agg(F.col(value)).alias("_part"))
        .select("_range", agg(F.col("_part")).over(before).alias("_offset"))
    )
    joined = local.join(F.broadcast(offsets), "_range")
    if agg is F.sum:
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
    else:
        combined = F.greatest(F.col("_local"), F.col("_offset"))
    return joined.select(*[c for c in df.columns], combined.alias(out))


def running_total(
    counts: DataFrame, value: str = "triangles", out: str = "running_total", checkpointed: bool = False
) -> DataFrame:
    """``(id, value, out)``: the inclusive running total of ``value`` in id order.

    ``counts`` must hold each id once; the largest id carries the grand total.
    """
    base = counts.select("id", F.col(value).cast("bigint").alias(value))
    totals = running_aggregate(base, "id", value, out, F.sum, True, checkpointed)
    return totals.select("id", value, F.col(out).cast("bigint").alias(out))
