"""Line formats: parsing, validation, failures and file round trips."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import lines_of, sorted_rows
from trifold.operators.totals import merge_vertex_counts, running_total
from trifold.sources.adjacency import adjacency_edges, adjacency_line_errors, adjacency_text, read_adjacency
from trifold.sources.counts import count_line_errors, read_vertex_counts, running_total_text, vertex_count_text
from trifold.sources.edge_list import edge_line_errors, edge_lines_file_audit, edge_lines_to_table, read_edge_list
from trifold.sources.lines import read_text_lines
from trifold.sources.store import current_path, latest, publish_text


def test_edge_list_tokens_and_pairs(spark):
    lines = lines_of(spark, {"f": "a b\n  b\tc   c a\r\n\n\x0cx  y z w"})
    got = sorted_rows(edge_lines_to_table(lines))
    assert got == [("f", 0, 0, "a", "b"), ("f", 1, 0, "b", "c"), ("f", 1, 1, "c", "a"),
                   ("f", 3, 0, "x", "y"), ("f", 3, 1, "z", "w")]
    assert edge_line_errors(lines).count() == 0


@pytest.mark.parametrize("text", ["a b c\n", "a\n"])
def test_odd_token_count_fails_naming_the_line(spark, text):
    lines = lines_of(spark, {"edges/part-1": "x y\n" + text})
    with pytest.raises(PySparkException, match="edges/part-1:1"):
        read_edge_list(lines).collect()
    errors = edge_line_errors(lines).collect()
    assert [(r["file"], r["line_no"]) for r in errors] == [("edges/part-1", 1)]


def test_file_audit(spark):
    lines = lines_of(spark, {"f": "a a b c\n\n d e f", "g": "x y"})
    got = sorted_rows(edge_lines_file_audit(lines))
    assert got == [("f", 3, 1, 3, 1, 1), ("g", 1, 0, 1, 0, 0)]


def test_counts_parse_merge_and_total(spark):
    lines = lines_of(spark, {"c1": "b 2\na 1", "c2": "b 3 c 0\n"})
    pairs = read_vertex_counts(lines).select("id", "triangles")
    report = sorted_rows(running_total(merge_vertex_counts(pairs)))
    assert report == [("a", 1, 1), ("b", 5, 6), ("c", 0, 6)]


def test_counts_do_not_wrap_at_32_bits(spark):
    lines = lines_of(spark, {"c": "a 2147483647\nb 1"})
    pairs = read_vertex_counts(lines).select("id", "triangles")
    assert sorted_rows(running_total(merge_vertex_counts(pairs)))[-1][2] == 2147483648


@pytest.mark.parametrize("text,reason", [("a x", "bad_count"), ("a 1 b", "odd_tokens"), ("a -1", "bad_count"),
                                         ("a 99999999999999999999", "bad_count")])
def test_bad_count_lines(spark, text, reason):
    lines = lines_of(spark, {"c": "ok 1\n" + text})
    assert [(r["line_no"], r["reason"]) for r in count_line_errors(lines).collect()] == [(1, reason)]
    if reason != "bad_count" or text != "a -1":
        with pytest.raises(PySparkException, match="c:1"):
            read_vertex_counts(lines).collect()


def test_adjacency_parse_and_validate(spark):
    good = "a/[c, b]\nb/[c]\nb/[a,d]"
    bad = "a/[]\n/[b]\na/b, c\na/[b,, c]\na/[ b]\na/[b]x"
    lines = lines_of(spark, {"good": good, "bad": bad})
    assert adjacency_line_errors(lines).where(F.col("file") == "good").count() == 0
    assert adjacency_line_errors(lines).where(F.col("file") == "bad").count() == 6
    good_lines = lines.where(F.col("file") == "good")
    parsed = sorted_rows(read_adjacency(good_lines).select("id", "neighbors"))
    assert parsed == [("a", ["c", "b"]), ("b", ["a", "d"]), ("b", ["c"])]
    assert sorted_rows(adjacency_edges(good_lines)) == [("a", "b"), ("a", "c"), ("b", "c"), ("b", "d")]
    with pytest.raises(PySparkException, match="malformed"):
        read_adjacency(lines).collect()


def test_adjacency_sink_rejects_ids_it_cannot_hold(spark):
    adj = spark.createDataFrame([("a/b", ["c"])], "id STRING, neighbors ARRAY<STRING>")
    with pytest.raises(PySparkException, match="cannot hold"):
        adjacency_text(adj).collect()
    ok = spark.createDataFrame([("a", ["c", "b"])], "id STRING, neighbors ARRAY<STRING>")
    assert [r["value"] for r in adjacency_text(ok).collect()] == ["a/[b, c]"]


def test_text_round_trip_and_line_numbers(spark, scratch):
    # Small splits make Spark read one file in many blocks.
    path = os.path.join(scratch, "edges")
    os.makedirs(path)
    lines = [f"{i} {i + 1}" if i % 7 else "" for i in range(3000)]
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(path, "part-1.txt"), "w") as f:
        f.write("x y\n\ny z\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = read_text_lines(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in read:
        by_file.setdefault(os.path.basename(r["file"]), {})[r["line_no"]] = r["value"]
    assert by_file["part-0.txt"] == dict(enumerate(lines))
    assert by_file["part-1.txt"] == {0: "x y", 1: "", 2: "y z"}


def test_published_versions_replace_for_readers(spark, scratch):
    out = os.path.join(scratch, "out")
    assert latest(spark, out) is None
    first = publish_text(spark.createDataFrame([("one",)], "value STRING"), out)
    second = publish_text(spark.createDataFrame([("two",)], "value STRING"), out)
    assert first.path != second.path
    assert [r["value"] for r in spark.read.text(current_path(spark, out)).collect()] == ["two"]


def test_count_and_report_text(spark, scratch):
    counts = spark.createDataFrame([("b", 2), ("a", 1), ("c", 0)], "id STRING, triangles BIGINT")
    shards = publish_text(vertex_count_text(counts, shards=2), os.path.join(scratch, "counts"))
    back = read_vertex_counts(read_text_lines(spark, shards.path)).select("id", "triangles")
    assert sorted_rows(back) == [("a", 1), ("b", 2), ("c", 0)]
    report = publish_text(running_total_text(running_total(counts)), os.path.join(scratch, "report"))
    files = sorted(p for p in os.listdir(report.path.replace("file:", "")) if p.startswith("part-"))
    text = "".join(open(os.path.join(report.path.replace("file:", ""), p)).read() for p in files)
    assert text == "a\t1\nb\t3\nc\t3\n"


def test_file_readers_and_writers_round_trip(spark, scratch):
    from trifold.sources import files

    adj = spark.createDataFrame([("a", ["c", "b"]), ("b", ["c"])], "id STRING, neighbors ARRAY<STRING>")
    v = files.write_adjacency(adj, os.path.join(scratch, "adj"))
    assert sorted_rows(files.read_adjacency_files(spark, v.path)) == [("a", ["b", "c"]), ("b", ["c"])]
    counts = spark.createDataFrame([("a", 1), ("b", 0), ("c", 5)], "id STRING, triangles BIGINT")
    v = files.write_vertex_counts(counts, os.path.join(scratch, "counts"), shards=3)
    assert sorted_rows(files.read_vertex_count_files(spark, v.path)) == [("a", 1), ("b", 0), ("c", 5)]
    v = files.write_running_totals(running_total(counts), os.path.join(scratch, "totals"))
    assert sorted_rows(files.read_vertex_count_files(spark, v.path)) == [("a", 1), ("b", 1), ("c", 6)]
    edges_dir = os.path.join(scratch, "edges")
    os.makedirs(edges_dir)
    with open(os.path.join(edges_dir, "part-0"), "w") as f:
        f.write("1 2 2 3\n\n3\t1\n")
    assert sorted_rows(files.read_edge_list_files(spark, edges_dir)) == [("1", "2"), ("2", "3"), ("3", "1")]
