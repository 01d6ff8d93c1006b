"""The three text jobs chained through files, and the report written to a folder."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_of, raw_from_text, sorted_rows
from trifold.plans import chain
from trifold.plans.report import triangle_report
from trifold.sources.lines import read_text_lines
from trifold.sources.store import latest

EDGES = "1 2\n1 3\n1 4\n2 3\n2 4\n3 4\na b\nb c\nc a\nc d\nd e\ne c\n10 9\n9 2\n2 10\n"


def test_chain_equals_direct_report(spark, scratch):
    lines = lines_of(spark, {"e/part-0": EDGES[:40], "e/part-1": EDGES[40:]})
    direct = sorted_rows(triangle_report(raw_from_text(spark, EDGES)))
    got = sorted_rows(chain.text_triangle_report(lines, scratch))
    assert got == direct
    adj = sorted_rows(chain.build_adjacency(lines, os.path.join(scratch, "adj")))
    assert ("1", ["2", "3", "4"]) in adj and ("10", ["2", "9"]) in adj


def test_adjacency_over_several_files(spark, scratch):
    # The k4 graph split over three part files, with one list repeated and reordered.
    files = {"p/part-0": "1/[3, 2]", "p/part-1": "2/[4, 3]\n1/[4]", "p/part-2": "3/[4]\n1/[2, 3]"}
    counts = sorted_rows(chain.count_from_adjacency(lines_of(spark, files), os.path.join(scratch, "c")))
    assert counts == [("1", 3), ("2", 1), ("3", 0)]
    norm = sorted_rows(chain.normalize_adjacency(lines_of(spark, files), os.path.join(scratch, "n")))
    assert norm == [("1", ["2", "3", "4"]), ("2", ["3", "4"]), ("3", ["4"])]


def test_accumulate_counts_writes_ordered_report(spark, scratch):
    files = {"r0/part-0": "b 2\na 1", "r1/part-3": "b 3 c 0\n\n"}
    got = sorted_rows(chain.accumulate_counts(lines_of(spark, files), scratch))
    assert got == [("a", 1), ("b", 6), ("c", 6)]
    written = read_text_lines(spark, latest(spark, scratch).path).orderBy("file", "line_no")
    assert [r["value"] for r in written.collect()] == ["a\t1", "b\t6", "c\t6"]


def test_rerun_after_stop_reuses_finished_stages(spark, scratch):
    lines = lines_of(spark, {"e/part-0": EDGES})
    work = os.path.join(scratch, "work")
    # A run stopped after its first stage: only the adjacency output exists.
    chain.build_adjacency(lines, os.path.join(work, "adjacency"), resume=True)
    first = latest(spark, os.path.join(work, "adjacency"))
    got = sorted_rows(chain.text_triangle_report(lines, work, resume=True))
    assert got == sorted_rows(triangle_report(raw_from_text(spark, EDGES)))
    assert latest(spark, os.path.join(work, "adjacency")).name == first.name
    report = latest(spark, os.path.join(work, "report"))
    again = sorted_rows(chain.text_triangle_report(lines, work, resume=True))
    assert again == got and latest(spark, os.path.join(work, "report")).name == report.name


def test_report_to_folder(spark, scratch):
    raw = raw_from_text(spark, EDGES)
    got = sorted_rows(chain.triangle_report_to_folder(raw, scratch))
    assert got == sorted_rows(triangle_report(raw))
    adj = spark.read.parquet(latest(spark, os.path.join(scratch, "adjacency")).path)
    assert adj.where(F.col("id") == "1").collect()[0]["neighbors"] == ["2", "3", "4"]
    counts = spark.read.parquet(latest(spark, os.path.join(scratch, "counts")).path)
    assert sorted_rows(counts) == [(r[0], r[1]) for r in got]


def test_jobs_by_path(spark, scratch):
    edges = os.path.join(scratch, "edges")
    os.makedirs(edges)
    with open(os.path.join(edges, "part-0"), "w") as f:
        f.write(EDGES)
    adj = chain.build_adjacency_files(spark, edges, os.path.join(scratch, "adj"))
    counts = chain.count_from_adjacency_files(spark, latest(spark, os.path.join(scratch, "adj")).path,
                                              os.path.join(scratch, "counts"))
    report = chain.accumulate_counts_files(spark, latest(spark, os.path.join(scratch, "counts")).path,
                                           os.path.join(scratch, "report"))
    direct = sorted_rows(triangle_report(raw_from_text(spark, EDGES)))
    assert sorted_rows(report) == [(r[0], r[2]) for r in direct]
    assert sorted_rows(counts) == [(r[0], r[1]) for r in direct]
    assert adj.count() == len(direct)
    folder = sorted_rows(triangle_report(raw_from_text(spark, EDGES), out_dir=os.path.join(scratch, "folder")))
    assert folder == direct


def test_partial_output_of_a_stopped_run_is_never_read(spark, scratch):
    lines = lines_of(spark, {"e/part-0": EDGES})
    work = os.path.join(scratch, "work")
    chain.text_triangle_report(lines, work)
    done = latest(spark, os.path.join(work, "report"))
    # A stopped writer leaves a version folder with data but no commit marker.
    partial = os.path.join(work, "report", "v99999999999999999999-stopped")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.txt"), "w") as f:
        f.write("zzz\t999\n")
    assert latest(spark, os.path.join(work, "report")).name == done.name
    got = sorted_rows(chain.text_triangle_report(lines, work, resume=True))
    assert got == sorted_rows(triangle_report(raw_from_text(spark, EDGES)))


def test_bounded_adjacency_rows_for_hubs(spark, scratch):
    # One vertex linked to 300 others, plus a ring among them.
    hub = "\n".join(f"0 {i}\n{i} {i % 300 + 1}" for i in range(1, 301))
    lines = lines_of(spark, {"e/part-0": hub})
    whole = chain.build_adjacency(lines, os.path.join(scratch, "whole"))
    split = chain.build_adjacency(lines, os.path.join(scratch, "split"), max_list=50)
    sizes = [len(r["neighbors"]) for r in split.where(F.col("id") == "0").collect()]
    assert len(sizes) == 6 and sum(sizes) == 300 and max(sizes) < 100
    merged = {}
    for r in split.collect():
        merged.setdefault(r["id"], []).extend(r["neighbors"])
    assert {k: sorted(v) for k, v in merged.items()} == {r["id"]: r["neighbors"] for r in whole.collect()}
    adj_lines = read_text_lines(spark, latest(spark, os.path.join(scratch, "split")).path)
    counts = chain.count_from_adjacency(adj_lines, os.path.join(scratch, "counts"))
    assert sorted_rows(counts) == sorted_rows(triangle_report(raw_from_text(spark, hub)).select("id", "triangles"))


def test_edge_lines_become_ordered_adjacency_lines(spark, scratch):
    lines = lines_of(spark, {"a": "9 10\t9 7  \n\n7 7", "b": "10 9\r\n007 7 10 7"})
    rows = chain.edge_lines_to_adjacency_lines(lines, os.path.join(scratch, "adj")).orderBy("file", "line_no").collect()
    assert [r.value for r in rows] == ["007/[7]", "10/[7, 9]", "7/[9]"]
    files = [r.file for r in rows]
    assert [r.line_no for r in rows] == [files[:i].count(f) for i, f in enumerate(files)]

    with pytest.raises(Exception, match="1 2 3"):
        chain.edge_lines_to_adjacency_lines(lines_of(spark, {"c": "1 2 3"}), os.path.join(scratch, "odd")).collect()
    with pytest.raises(Exception, match="cannot hold"):
        chain.edge_lines_to_adjacency_lines(lines_of(spark, {"c": "1 2/3"}), os.path.join(scratch, "slash")).collect()
