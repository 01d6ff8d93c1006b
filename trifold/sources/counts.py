"""Per-vertex count text: ``id<TAB>count`` lines, often in several shards.

Readers split a line into tokens like the edge-list reader and take
consecutive tokens as ``(id, count)`` pairs, so a space instead of a tab or
two pairs on one line read as well.  An odd token count or a count that is
not a decimal integer fitting a BIGINT fails the job, naming the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.functions.text import is_decimal_count, line_ref, token_pairs, tokens

# Spark's hash differs from other engines', so shard membership may differ
# from files written elsewhere; each shard is still sorted by id.
DEFAULT_SHARDS = 6


def read_vertex_counts(lines: DataFrame) -> DataFrame:
    """``(file, line_no, pair_no, id, triangles)``: one row per pair, repeats kept."""
    toks = tokens(F.col("value"))
    where = line_ref(F.col("file"), F.col("line_no"), F.col("value"))
    pairs = lines.select("file", "line_no", F.inline(token_pairs(toks, "count text", where)), where.alias("_where"))
    count = F.when(is_decimal_count(F.col("second")), F.col("second").try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("count text: bad count at "), F.col("_where")))
    )
    return pairs.select(
        "file",
        "line_no",
        F.col("pair_no").cast("int").alias("pair_no"),
        F.col("first").alias("id"),
        count.alias("triangles"),
    )


def count_line_errors(lines: DataFrame) -> DataFrame:
    """``(file, line_no, value, reason)`` for lines no count reader accepts.

    ``reason`` is ``odd_tokens`` or ``bad_count`` (a count outside
    0 .. 9223372036854775807 or not decimal); an odd count wins.
    """
    toks = tokens(F.col("value"))
    counts = F.filter(toks, lambda _t, i: i % 2 == 1)
    bad_count = F.exists(counts, lambda c: ~is_decimal_count(c, signed=False))
    reason = F.when(F.size(toks) % 2 == 1, F.lit("odd_tokens")).when(bad_count, F.lit("bad_count"))
    flagged = lines.select("file", "line_no", "value", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def _checked_id(id_col: str = "id"):
    bad = F.col(id_col).isNull() | (F.col(id_col) == "") | F.col(id_col).rlike(r"[ \t\n\r\f]")
    message = F.concat(F.lit("count text cannot hold the id "), F.coalesce(F.col(id_col), F.lit("NULL")))
    return F.when(bad, F.raise_error(message)).otherwise(F.col(id_col))


def vertex_count_text(counts: DataFrame, value: str = "triangles", shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``(value)`` lines ``id<TAB>count``, hash-sharded by id and sorted within each shard."""
    line = F.concat_ws("\t", _checked_id(), F.col(value).cast("string"))
    return counts.repartition(shards, "id").sortWithinPartitions("id").select(line.alias("value"))


def running_total_text(totals: DataFrame, value: str = "running_total") -> DataFrame:
    """``(value)`` lines ``id<TAB>running_total`` in ascending id order."""
    line = F.concat_ws("\t", _checked_id(), F.col(value).cast("string"))
    return totals.orderBy("id").select(line.alias("value"))
