"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rankflow.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield len(d), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), bytes(b for b, g in zip(d, gone, strict=True) if not g)


@pytest.mark.parametrize("length", [200, 30])
def test_removal_equals_all_windows(spark, length, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 1500)  # so that long texts are cut
    rng = random.Random(length)
    say = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [say(n) for n in (length - 1, length, length + 1, 2 * length, 5 * length, length // 2, 900)]
    texts = [None, "", "short", "ab" * 400, "x" * length, "y" * (length + 1), say(6000)]
    for _ in range(60):
        parts = [say(rng.randrange(300)) for _ in range(3)] + rng.sample(passages, 2)
        rng.shuffle(parts)
        texts.append("".join(parts))
    for _ in range(15):
        copy = list(texts[rng.randrange(6, 60)])
        copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    texts += [texts[9]] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.without_repeats(docs, length=length).collect()}
    assert got == dict(enumerate(plain(texts, length)))


def test_many_equal_rows_share_their_spans(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh") for _ in range(1500))
    docs = spark.createDataFrame([(7, passage)] * 400 + [(8, "x" + passage[:900])], "doc_id long, text string")
    got = Counter((r["id"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.without_repeats(docs).collect())
    assert got == {(7, 1500, 1, b""): 400, (8, 900, 1, b"x"): 1}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "z"), (None, None)], "doc_id long, text string")
    got = sorted((str(r["id"]), r["n_removed"], bytes(r["kept"])) for r in repeats.without_repeats(docs).collect())
    assert got == [("1", len(text), b""), ("1", len(text), b""), ("None", 0, b""), ("None", 0, b"z")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
