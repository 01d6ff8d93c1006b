"""Contiguous shards of nearly equal byte size from global prefix sums."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trifold.operators.totals import MAX_RANGES, range_bounds, range_index
from trifold.session import reliable_checkpoint

ROWS_PER_RANGE = 20_000


def byte_shards(docs: DataFrame, shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``, one row for each row of ``docs``.

    ``size`` is the UTF-8 length of the text (a null text has none) plus
    ``row_bytes``.  Rows are taken in the order of ``doc_id`` (nulls first,
    then by checksum and size) and cut into ``shards`` contiguous runs at equal
    byte targets, so shards differ by about one document.  ``slot`` counts
    from 0 within a shard.

    The order is global without a global sort in one task: rows fall into key
    ranges, each range is summed on its own, and the table of range totals,
    at most ``MAX_RANGES`` rows, turns the local sums into prefix sums.  Only
    ids, sizes and checksums are shuffled, never texts.  An empty table gives
    an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    rows = reliable_checkpoint(rows)
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    bounds = range_bounds(rows.select("doc_id"), count, min(MAX_RANGES, math.ceil(count / ROWS_PER_RANGE)))
    ranged = rows.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(range_index(F.col("doc_id"), bounds)))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")
    )
    inside = Window.partitionBy("range").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({"upto": F.sum("size").over(inside), "nth": F.row_number().over(inside)})
    placed = summed.join(F.broadcast(offsets), "range")
    middle = 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size")
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(2 * max(total or 1, 1)))).cast("int")
    numbered = reliable_checkpoint(
        placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("nth") - 1).alias("place"))
    )
    starts = numbered.groupBy("shard").agg(F.min("place").alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
