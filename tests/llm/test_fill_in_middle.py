"""Rearranged texts against a plain version, and back again.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from trifold.llm.fill_in_middle import MOST, ChunkCounts, Cutter, chunk_ends, chunk_marks, fill_in_middle, restored

SCHEMA = "doc_id long, text string, n int, form string, output int"


def texts():
    draw = random.Random(5)
    letters = "abc déé  \n漢字😀<>PSM"
    long = "".join(draw.choice(letters) for _ in range(60_000)).replace("<P>", "").replace("<S>", "").replace("<M>", "")
    out = [None, "", " ", "a", "é", "😀" * 3000, "a" * 50_000, long, long[:30_000], long[777:], "has <S> inside", "x" * 2000 + "<M>" + "y" * 2000, "<", "<P", "P>", "<P <S"]
    return [*enumerate(out * 12), (None, "no id at all, but a text to cut"), (7, "same id"), (7, "same id")]


def plain_version(doc_id, text):
    text = text or ""
    n, h = len(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    return (doc_id, n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if d % 100 < 20 else (doc_id, n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_texts_are_cut_at_characters_and_can_be_restored(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], SCHEMA).repartition(4)
    made = fill_in_middle(docs)
    got = made.withColumn("back", restored("output", "form")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted((plain_version(*r) for r in rows), key=repr)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shares_of_the_forms_are_parameters(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id long, text string")
    forms = lambda **k: {r.form for r in fill_in_middle(docs, **k).select("form").distinct().collect()}
    assert forms(plain=100) == {"plain"}
    assert forms(plain=0, suffix_first=100) == {"spm"}
    assert forms(plain=0, suffix_first=0, seed=9) == {"psm"}


def test_chunks_follow_content_and_are_counted_once():
    draw = random.Random(2)
    body = bytes(draw.randrange(97, 123) for _ in range(40_000))

    def cut(text):
        ends = chunk_ends(0, len(text), chunk_marks(np.frombuffer(text, np.uint8)))
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    first, moved = cut(body), cut(b"new words before " + body)
    assert b"".join(moved) == b"new words before " + body and max(map(len, first)) <= MOST
    assert len(set(first) & set(moved)) >= len(first) - 2
    counts = ChunkCounts(limit=20_000)
    ends = chunk_ends(0, len(body), chunk_marks(np.frombuffer(body, np.uint8)))
    for _ in range(2):  # a full cache starts afresh and still counts right
        cutter = Cutter(body, ends, counts)
        assert cutter.size == len(body) and all(cutter.byte_of(i) == i for i in (0, 1, 20_000, 39_999, 40_000))
    assert counts.used <= 20_000
