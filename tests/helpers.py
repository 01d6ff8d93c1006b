"""Small graphs and brute-force answers for the tests."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession


def raw_from_text(spark: SparkSession, text: str) -> DataFrame:
    """Raw ``(src, dst)`` pairs of an edge-list text, read the simple way."""
    toks = text.split()
    pairs = [(toks[i], toks[i + 1]) for i in range(0, len(toks) - 1, 2)]
    return spark.createDataFrame(pairs, "src STRING, dst STRING")


def raw_from_pairs(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "src STRING, dst STRING")


def lines_of(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``(file, line_no, value)`` rows of in-memory text files."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")


def key(s: str) -> bytes:
    return s.encode("utf-8", "surrogatepass")


def simple_graph(pairs) -> set[tuple[str, str]]:
    out = set()
    for s, d in pairs:
        if s is None or d is None or s == d:
            continue
        a, b = sorted((s, d), key=key)
        out.add((a, b))
    return out


def brute_triangles(edges: set[tuple[str, str]]) -> set[tuple[str, str, str]]:
    vs = sorted({v for e in edges for v in e}, key=key)
    tri = set()
    for a, b, c in itertools.combinations(vs, 3):
        if (a, b) in edges and (a, c) in edges and (b, c) in edges:
            tri.add((a, b, c))
    return tri


def brute_report(edges: set[tuple[str, str]]) -> list[tuple[str, int, int]]:
    tri = brute_triangles(edges)
    anchors = sorted({a for a, _ in edges}, key=key)
    rows, total = [], 0
    for v in anchors:
        n = sum(1 for t in tri if t[0] == v)
        total += n
        rows.append((v, n, total))
    return rows


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [key(x) if isinstance(x, str) else x for x in r])
