"""Forward adjacency text: one ``id/[n1, n2, ...]`` line per anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.functions.text import (
    ADJACENCY_ID,
    adjacency_id,
    adjacency_is_valid,
    adjacency_neighbors,
    line_ref,
)
from trifold.operators.edges import adjacency_to_edges


def read_adjacency(lines: DataFrame) -> DataFrame:
    """``(file, line_no, id, neighbors)``: one row per line, lists in written order.

    A line that is not ``id/[list]`` fails the job, naming the line.
    """
    where = line_ref(F.col("file"), F.col("line_no"), F.col("value"))
    return lines.select(
        "file",
        "line_no",
        adjacency_id(F.col("value")).alias("id"),
        adjacency_neighbors(F.col("value"), where).alias("neighbors"),
    )


def adjacency_line_errors(lines: DataFrame) -> DataFrame:
    """``(file, line_no, value)`` for every line that is not valid adjacency text."""
    return lines.where(~adjacency_is_valid(F.col("value"))).select("file", "line_no", "value")


def adjacency_edges(lines: DataFrame) -> DataFrame:
    """Clean undirected edges of adjacency text spread over any number of files.

    Repeated lines, one id on several lines and ids listed more than once
    all collapse into the simple graph.
    """
    return adjacency_to_edges(read_adjacency(lines).select("id", "neighbors"))


def adjacency_text(adjacency: DataFrame) -> DataFrame:
    """``(value)`` lines ``id/[n1, n2, ...]`` with neighbours sorted, in id order.

    An id the format cannot carry (empty, or holding whitespace, '/', ',', '['
    or ']') fails the job rather than corrupt the text.
    """
    bad = F.exists(
        F.concat(F.array("id"), F.col("neighbors")), lambda x: ~x.rlike("^" + ADJACENCY_ID + r"\z")
    )
    line = F.concat(F.col("id"), F.lit("/["), F.array_join(F.array_sort("neighbors"), ", "), F.lit("]"))
    message = F.concat(F.lit("adjacency text cannot hold an id in the row of "), F.col("id"))
    checked = F.when(bad, F.raise_error(message)).otherwise(line)
    return adjacency.orderBy("id", F.get(F.col("neighbors"), 0)).select(checked.alias("value"))
