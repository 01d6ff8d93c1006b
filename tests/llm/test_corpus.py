"""Corpus operators against brute force on small tables, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from trifold.llm import arrays, repeated_bytes, toxicity
from trifold.llm.decontaminate import benchmark_overlaps
from trifold.llm.fuzzy_lines import line_bands, repeated_lines, without_repeated_lines
from trifold.llm.packing import pack
from trifold.llm.page_text import merge, outline, page_text, parse
from trifold.llm.repeated_bytes import later_windows, without_repeats
from trifold.llm.section_tokens import byte_encoder, section_token_counts, tokens_by_section
from trifold.llm.sharding import byte_shards
from trifold.llm.similar_sets import candidate_groups, groups_of_the_rest, near_copy_groups
from trifold.llm.vector_search import nearest_vectors

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sy", "té") for b in ("dan", "fer", "gol", "hix", "pum", "vot")]
SCHEMA = "doc_id long, text string, _drop int, grp string, id int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    base = prose(1, 120)
    edited = base.replace(base.split()[60], "changed")
    out = {0: base, 1: prose(2, 80), 2: base, 3: edited, 4: None, 5: "", 6: "  \n ", 7: "one", 8: "One", 9: prose(3, 30) + "\n" + base[:400]}
    out[10] = prose(4, 6000)  # longer than a packed sequence
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_contiguous_and_even(docs, texts, empty):
    rows = sorted(byte_shards(docs, 3).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    assert byte_shards(empty).count() == 0


def test_near_copies_equal_brute_force(docs, texts, empty):
    def shingle_set(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingle_set(t) for i, t in texts.items()}
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    reach[b] = min(reach[a], reach[b])
    rows = near_copy_groups(docs, 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == reach
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_copy_groups(empty).count() == 0


def test_large_cluster_of_near_copies_is_one_group(spark):
    words = prose(5, 200).split()
    rows = [(i, " ".join([*words[: i % 190], f"edit{i}", *words[i % 190 + 1 :]])) for i in range(700)]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("component_id").distinct().collect()
    assert [r.component_id for r in found] == [0]


@pytest.mark.parametrize("own", [4, 1])
def test_sets_that_meet_only_in_large_nodes_are_all_compared(spark, own):
    """The first ``own`` tokens differ; by the others all sets meet, in sparse or in dense nodes."""
    rows = [(i, 0, [1000 * i + t if t < own or t < 4 and i % 2 else t for t in range(12)]) for i in range(600)]
    groups, clusters = candidate_groups(spark.createDataFrame(rows, "id long, copy long, tokens array<long>"))
    linked = spark.createDataFrame([], "id long, component long")
    met = np.eye(600, dtype=bool)
    for found in [groups, *(groups_of_the_rest(c, linked) for c in clusters)]:
        for r in found.collect():
            ids = [m.id for m in r.members]
            met[np.ix_(ids, ids)] = True
    assert met.all()


def test_fuzzy_lines_keep_the_first(spark, empty):
    line = prose(6, 40)
    rows = [(1, f"{line}\nfirst"), (2, f"second\n{line[:-1]}!\n\nfirst"), (3, None), (4, "")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _drop int")
    dropped = {(r.doc_id, r.line_no) for r in repeated_lines(table).where("not kept").collect()}
    assert dropped == {(2, 1), (2, 3)}
    left = without_repeated_lines(table)
    assert left.columns == table.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: "second\n", 3: None, 4: ""}
    assert repeated_lines(empty).count() == 0


def test_fuzzy_lines_link_changes_in_the_middle(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank"
    long = f"{line} while seven grey geese cross the wide meadow and settle by the water mill"
    rows = [(1, line), (2, line.replace("lazy", "lady")), (3, long.upper()), (4, long.upper().replace("GREY", "WHITE"))]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_equal_lines_are_hashed_once(spark):
    rows = [(i % 3, prose(i % 3, 9)) for i in range(300)]
    prints = line_bands(spark.createDataFrame(rows, "id long, text string").coalesce(1), 5, 11, 4)
    assert sorted(r.id for r in prints.collect()) == [0, 1, 2]


def test_very_many_lines_of_one_band_are_linked(spark):
    """More lines than are compared at once share their bands and still form one group."""
    line = prose(8, 60)
    rows = [(i, f"{line} {i}") for i in range(700)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.first_doc_id for r in found.collect()} == {0}


def removed(texts: dict, length: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = True
            seen.add(data[p : p + length])
        out[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def test_repeated_bytes_equal_brute_force(spark, docs, texts, empty):
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()} == removed(texts, 100)
    odd = {0: "a" * 350, 1: "ab\0" * 90, 2: "b\0a" * 50 + "a" * 120, 3: "é" * 99}
    table = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(table).collect()} == removed(odd, 100)
    assert without_repeats(empty).count() == 0


def test_common_phrase_never_fills_one_index(spark, monkeypatch):
    """Pieces under one key are few, however many texts hold a phrase in different surroundings."""

    def bounded(pieces, places, length):
        assert len(pieces) < 2500
        return later_windows(pieces, places, length)

    monkeypatch.setattr(repeated_bytes, "later_windows", bounded)
    phrase = prose(11, 14)[:90]
    odd = {i: f"{prose(i + 5000, 8)} {phrase} {prose(i % 2900 + 9000, 8)}" for i in range(3000)}
    table = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(table).collect()} == removed(odd, 100)


def test_later_windows_equal_brute_force():
    draw = random.Random(3)
    pieces = list({bytes(draw.choices(b"ab\0", k=draw.randrange(20, 60))) for _ in range(60)})
    places = np.array([(i, 0) for i in range(len(pieces))])
    seen: dict[bytes, tuple] = {}
    for i, p in enumerate(pieces):
        for j in range(len(p) - 11):
            seen.setdefault(p[j : j + 12], (i, j))
    for i, flags in enumerate(later_windows(pieces, places, 12)):
        assert flags.tolist() == [seen[pieces[i][j : j + 12]] != (i, j) for j in range(len(pieces[i]) - 11)]


def test_overlaps_tolerate_replaced_words(spark, empty):
    item = prose(8, 40)
    words = item.split()
    words[12] = words[25] = "other"
    rows = [(1, prose(9, 50) + "\n" + " ".join(words) + " end"), (2, prose(10, 90)), (3, None), (4, ""), (5, item.upper())]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlaps(table, items).collect()}
    assert set(found) == {1} or set(found) == {1, 5}
    assert (found[1].item_id, found[1].words, found[1].matched) == (7, 40, 38)
    assert rows[0][1].encode()[found[1].start : found[1].end].decode() == " ".join(words)
    assert benchmark_overlaps(empty, items).count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = pack(docs, path, slots=2).collect()
    for i, text in texts.items():
        parts = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p for _, p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [s for s, _ in parts] == np.cumsum([0, *[len(p) // 4 for _, p in parts[:-1]]]).tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))
        assert min(pieces)[0] == 0 and sum(n for _, n in pieces) <= 4096
    assert sum(sum(n for _, n in p) < 4096 for p in sequences.values()) <= 1
    assert pack(empty, path).count() == 0


def test_section_tokens_add_up(docs, texts, empty):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    encoder, _ = byte_encoder(ranks)
    rows = section_token_counts(docs, ranks).collect()
    for i, text in texts.items():
        mine = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in mine) == len(encoder.encode_ordinary(text or ""))
        assert sum(r.n_bytes for r in mine) == len((text or "").encode())
    assert section_token_counts(empty, ranks).count() == 0
    # Tokens of 2, 4 and 2 bytes over sections from 0, 3 and 5: the second has two of its bytes in the middle section.
    assert tokens_by_section(np.array([2, 6, 8]), np.array([0, 3, 5]), 8).tolist() == [1, 1, 1]


def test_page_text_leaves_out_the_template(spark):
    page = "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>We &amp; you</div><div id=story><h1>Title {0}</h1><p>First&nbsp;{0} <b>bold</b>\n text<p>Second {0} &lt;x&gt;</div><div class=comments><p>Nice {0}</div><footer>c</footer>"
    rows = [(i, "http://a.example.com/x", page.format(prose(i, 5))) for i in range(5)] + [(9, None, None), (10, "http://a.example.com/", "")]
    found = {r.page_id: r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title {0}\nFirst {0} bold text\nSecond {0} <x>".format(prose(1, 5))
    assert found[9] == found[10] == ""


def test_page_text_keeps_the_lead_beside_the_body(spark):
    page = "<body><div id=content><h1>Title {0}</h1><p>Lead {0}</p><div class=text><p>{1}</p></div></div></body>"
    rows = [(i, "http://b.example.com/x", page.format(prose(i, 3), prose(i + 50, 200))) for i in range(6)]
    found = {r.page_id: r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title {0}\nLead {0}\n{1}".format(prose(2, 3), prose(52, 200))


def test_pages_with_ids_of_their_own_share_a_template(spark):
    page = "<body class='postid-{0}'><div>Beside</div><div class='wrap-{0}'><article id=post-{0} class='post-{0} topic{0}'><p>{1}</p></article></div></body>"
    pages = [page.format(i, prose(i, 20)) for i in range(6)]
    template = outline([parse(pages[0])])
    for p in pages[1:]:
        template = merge(template, outline([parse(p)]))
    count = lambda t: 1 + sum(count(k) for k in t["k"])
    assert count(template) == count(outline([parse(pages[0])]))
    rows = [(i, "http://c.example.com/x", p) for i, p in enumerate(pages)]
    found = {r.page_id: r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: prose(i, 20) for i in range(6)}


def test_page_text_leaves_out_unnamed_notices(spark):
    page = "<body><article><h1>{0}</h1><p>{1}</p><p>Read us on paper, too.</p><div>Call now!<p>{2}</p></div></article></body>"
    rows = [(i, "http://d.example.com/x", page.format(prose(i, 3), prose(i + 50, 20), prose(i + 90, 9))) for i in range(6)]
    rows += [(i, "http://e.example.com/x", page.format("one", "page", "again")) for i in range(10, 16)]
    found = {r.page_id: r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "\n".join([prose(2, 3), prose(52, 20), prose(92, 9)])
    assert found[12] == "one\npage\nRead us on paper, too.\nCall now!\nagain"


def test_nearest_vectors_reach_brute_force(spark):
    draw = np.random.default_rng(1)
    table = {i: draw.standard_normal(16).astype(np.float32).tolist() for i in range(1500)}
    for i in range(300, 400):
        table[i] = table[300]  # a hundred equal vectors
    rows = [*table.items(), (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, matrix, hits = np.array(list(table)), np.array(list(table.values())), 0
    assert set(found) == set(range(0, 1500, 50))
    for query, near in found.items():
        scores = (matrix * matrix[query]).sum(1)
        best = [int(i) for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        hits += len(set(best) & set(near))
    assert hits >= 0.95 * 20 * len(found)
    assert found[300][:19] == list(range(301, 320))


def test_toxicity_learns_words_and_their_forms(spark):
    draw = random.Random(2)
    made = []
    for i in range(240):
        words, toxic = prose(i + 100, draw.randrange(10, 150)).split(), i % 3 == 0
        if toxic:
            words[draw.randrange(len(words))] = "zorgle" + draw.choice(["", "x", "ing", "um", "at"])  # an invented insult
        made.append((" ".join(words), int(toxic)))
    model = toxicity.train([t for t, _ in made[:180]], np.array([y for _, y in made[:180]]), steps=300)
    rows = [(i, t) for i, (t, _) in enumerate(made[180:])] + [(900, None), (901, ""), (902, " ")]
    scored = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    right = [(scored[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(made[180:])]
    assert np.mean(right) >= 0.9
    assert scored[900] == scored[901] == scored[902] == 0


def test_gradients_match_differences():
    network = toxicity.Network(3, 4)
    x, start, size = np.random.default_rng(0).standard_normal((40, 3)).astype(np.float32), np.array([0, 5]), np.array([32, 20])
    _, kept = network.run(x, start, size, keep=True)
    found = network.gradients(np.ones(2, np.float32), kept)
    for name, value in network.p.items():
        at = tuple(0 for _ in value.shape)
        value[at] += 0.01
        up = network.run(x, start, size).sum()
        value[at] -= 0.02
        down = network.run(x, start, size).sum()
        value[at] += 0.01
        assert abs((up - down) / 0.02 - found[name][at]) < 0.02


def test_word_hashes_ignore_case_and_position():
    column = pa.array(["Ab  cd", None, "xx ab\tCD"])
    ((_, data, offsets),) = arrays.text_slices(column)
    _, _, hashes, first = arrays.words(data, offsets)
    assert first.tolist() == [0, 2, 2, 5]
    assert hashes[:2].tolist() == hashes[3:].tolist()
