"""Edge-list text: any number of ``src dst`` id pairs per line.

Tokens are separated by runs of space, tab, CR, LF or form feed; a pair never
spans lines and a blank line holds none.  A line with an odd token count
cannot be read as pairs and fails the job, naming the file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.functions.text import line_ref, token_pairs, tokens


def edge_lines_to_table(lines: DataFrame) -> DataFrame:
    """``(file, line_no, pair_no, src, dst)``: one row per id pair, loops and repeats kept."""
    toks = tokens(F.col("value"))
    where = line_ref(F.col("file"), F.col("line_no"), F.col("value"))
    pairs = lines.select("file", "line_no", F.inline(token_pairs(toks, "edge list", where)))
    return pairs.select(
        "file",
        "line_no",
        F.col("pair_no").cast("int").alias("pair_no"),
        F.col("first").alias("src"),
        F.col("second").alias("dst"),
    )


def read_edge_list(lines: DataFrame) -> DataFrame:
    """``(src, dst)``: raw directed pairs in line order, loops and repeats kept."""
    return edge_lines_to_table(lines).select("src", "dst")


def edge_line_errors(lines: DataFrame) -> DataFrame:
    """``(file, line_no, value, tokens)`` for every line with an odd token count."""
    counted = lines.select("file", "line_no", "value", F.size(tokens(F.col("value"))).alias("tokens"))
    return counted.where(F.col("tokens") % 2 == 1)


def edge_lines_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, complete pairs, loop pairs and odd lines."""
    toks = tokens(F.col("value"))
    firsts = F.filter(toks, lambda _t, i: i % 2 == 0)
    loops = F.filter(
        F.transform(firsts, lambda t, i: F.coalesce(t == F.get(toks, 2 * i + 1), F.lit(False))),
        lambda same: same,
    )
    per_line = lines.select(
        "file",
        F.size(toks).alias("n"),
        F.size(loops).alias("loops"),
    )
    return per_line.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("n") == 0).cast("bigint")).alias("blank_lines"),
        F.sum(F.floor(F.col("n") / 2)).cast("bigint").alias("pairs"),
        F.sum(F.col("loops")).cast("bigint").alias("loop_pairs"),
        F.sum((F.col("n") % 2 == 1).cast("bigint")).alias("odd_lines"),
    )
