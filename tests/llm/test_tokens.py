"""Piece encoding and unigram counts against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
from dataclasses import replace

import numpy as np
import pytest

from rankflow.llm import merge_encoding, token_counts
from rankflow.llm.vocabulary import Vocabulary, default_model

ODD = [
    "", None, " ", "   ", "a", " a", "  a  b ", "a" * 3000, "a " * 2000, "\n\t\x00b", "▁x ▁▁ y", "é😀ａ<s></s> <unk>", "<0x41>", "ñandú über ça",
    "日本語のテキスト", "é", "​﻿", "don't  stop!!! 12,345.67", "=" * 77, "\r\n\r\n  indented\n    more", "the the the", "�",
]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_model()


def made_up_texts(count: int) -> list[str]:
    rng = random.Random(11)
    letters = "abcdeéñ ▁  \nЖ中😀ing the of"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(count)]


def test_encoding_and_decoding_equal_the_library(spark, model):
    rows = list(enumerate(ODD + made_up_texts(800)))
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")
    assert merge_encoding.disagreements(docs, model).collect() == []
    got = merge_encoding.decoded(merge_encoding.encoded(docs, model), model).collect()
    assert len(got) == len(rows) + 1
    assert sorted(merge_encoding.encoded_and_decoded(docs, model).collect(), key=repr) == sorted(got, key=repr)
    assert {r["id"]: r["text"] for r in got if r["id"] is not None} == {i: (t or "").replace("▁", " ") for i, t in rows}
    assert merge_encoding.encoded(docs.limit(0), model).count() == 0


def test_other_ids_or_texts_than_those_of_the_library_end_the_job(spark, model, monkeypatch):
    docs = spark.createDataFrame([(1, "some ordinary words")], "doc_id long, text string")
    ids = merge_encoding.encoded(docs, model)
    right = Vocabulary.read(model)
    monkeypatch.setattr(Vocabulary, "read", lambda _: replace(right, scores=[-s for s in right.scores], pieces=[p.upper() for p in right.pieces]))
    with pytest.raises(Exception, match="sentencepiece decodes another text for document 1"):
        merge_encoding.decoded(ids, model).collect()
    with pytest.raises(Exception, match="sentencepiece has other ids for document 1"):
        merge_encoding.encoded(docs, model).collect()


def test_encoding_of_corpus_texts_equals_the_library(spark, model, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert merge_encoding.disagreements(docs, model).collect() == []


def test_counts_equal_the_unigram_library(spark, model):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = Vocabulary.read(model)
    pairs = list(zip(vocabulary.pieces, vocabulary.scores, strict=True))
    library = Tokenizer(models.Unigram(pairs, 0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    texts = [t for t in ODD + made_up_texts(500) if not t or "<" not in t]  # the library reads "<0x41>" as a byte piece
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: r["n_tokens"] for r in token_counts.token_counts(docs, model).collect()}
    want = {i: len(library.encode(("▁" + t.replace(" ", "▁")) if t else "").ids) for i, t in enumerate(texts)}
    assert got == want


def test_ties_keep_the_longest_last_piece():
    vocabulary = Vocabulary(["?", "▁", "a", "b", "ab", "▁a", "<0x63>"], [0.0, -1.0, -1.0, -1.0, -2.0, -2.0, 0.0], frozenset({0}), {6: 0x63})
    counter = token_counts.UnigramCounter(vocabulary)
    assert counter.count("ab") == 2  # "▁ ab" and "▁a b" and "▁ a b" all score -3
    assert counter.count("c") == 2
    assert counter.count("") == 0


def test_caches_that_start_afresh_change_nothing(model, monkeypatch):
    vocabulary = Vocabulary.read(model)
    texts = [t for t in made_up_texts(60)]
    whole = merge_encoding.MergeEncoder(vocabulary)
    monkeypatch.setattr(merge_encoding, "KEPT_RUNS", 5)
    small = merge_encoding.MergeEncoder(vocabulary)
    assert [whole.encode(t) for t in texts] == [small.encode(t) for t in texts]
    assert np.frombuffer(whole.encode("the"), np.int32).dtype == np.int32


def test_short_and_long_runs_are_merged_alike(model, monkeypatch):
    encoder = merge_encoding.MergeEncoder(Vocabulary.read(model))
    texts = [run for text in made_up_texts(200) for run in text.split()]
    short = [encoder.merge(run) for run in texts]
    monkeypatch.setattr(merge_encoding, "SHORT", 0)
    assert short == [encoder.merge(run) for run in texts]
