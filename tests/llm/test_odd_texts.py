"""Texts that once broke an operator: rare letters, long white space, matches without end.  All are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np

from trifold.llm import toxicity
from trifold.llm.decontaminate import best_run
from trifold.llm.packing import WordEncoder
from trifold.llm.section_tokens import byte_encoder, encode, section_token_counts


def test_texts_encoded_together_have_the_ids_of_each():
    encoder = WordEncoder(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    texts = ["One, two.", "", "ONE two,\nthree.", " . ,", "One, two.", "e\u0301. \u0130."]
    assert encoder.encode_all(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_packed_ids_are_those_of_the_tokenizer():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoder = WordEncoder(path)
    draw = random.Random(3)
    letters = "aBzİıßΣςée\u0301ñǅ한ᄒ漢字أ٣½²ⅷ'’-_.,!<|>\u200d\u00a0\u3000\t\r 0"
    texts = ["".join(draw.choices(letters, k=draw.randrange(1, 40))) for _ in range(1500)]
    texts += ["BELEDİYESİ.", "İ.", "x<|endoftext|>y <|ENDOFTEXT|>. <|startoftext|>,", "it's IT'S don't.", "", " ", "a\n\nb", "ΟΔΟΣ. ΟΔΟΣ,"]
    for text in texts:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == want, ascii(text)


def test_long_white_space_is_counted(spark):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    encoder, lengths = byte_encoder(ranks)
    for text in ["a" + " " * 20_000 + "b c", " " * 15_000, "x" + " \n" * 9_000 + "\ty" + "\n" * 12_000]:
        assert encode(encoder, text).tolist() == encoder.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    (row,) = section_token_counts(docs, ranks).collect()
    assert row.n_bytes == 2_000_002 and row.n_tokens > 2


def test_best_run_equals_a_search_of_all_runs():
    draw = np.random.default_rng(4)
    for share in (0.5, 0.8, 1.0):
        for _ in range(200):
            equal = draw.random(draw.integers(1, 40)) < 0.7
            equal[draw.integers(len(equal))] = True
            runs = [(a - b, a, b) for a in np.flatnonzero(equal) for b in np.flatnonzero(equal) + 1 if b > a and equal[a:b].sum() >= share * (b - a) - 1e-9]
            assert best_run(equal, share) == min(runs)[1:]
    assert best_run(np.ones(300_000, bool), 0.8) == (0, 300_000)


def test_a_label_without_words_gives_no_model(spark):
    docs = spark.createDataFrame([(i, "\n\t" if i % 2 else f"plain words {i}") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model is None
    assert {r.toxicity for r in toxicity.toxicity_scores(docs, model).collect()} == {0.0}
