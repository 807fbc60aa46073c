"""SimHash groups against all-pairs comparison, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rankflow.llm import simhash
from rankflow.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lower = lower.replace(blank, " ")
    words = [w for w in lower.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes: dict[int, int], most_bits: int) -> dict[int, int]:
    root = {i: i for i in codes}
    for _ in codes:
        moved = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= most_bits and root[b] < root[a]:
                    root[a], moved = root[b], True
        if not moved:
            return root
    return root


@pytest.mark.parametrize("text", ["", "  \t ", "One", "one TWO", "a b c", "É é a b b b b", "x\xa0y z \x85 w", "w " * 70_000])
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, "  ", "solo", "SOLO", "solo"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(150)]
        for edits in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)] + [(1, "", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["id"]: (r["fingerprint"] & (2**64 - 1), r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    codes = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = plain_groups(codes, 3)
    assert got == {i: (codes[i], want[i]) for i in codes}
    assert len(set(want.values())) < len(want) - 10
    assert simhash.near_duplicate_groups(docs).count() == len(rows)


@pytest.mark.parametrize("most_bits", [1, 3])
def test_index_finds_all_links_of_a_dense_group(most_bits):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 5)).astype(np.uint64)
    codes = np.unique(centres[rng.integers(0, 12, 400)] ^ np.bitwise_xor.reduce(flips * (rng.random((400, 5)) < 0.4), axis=1))
    ids = np.arange(len(codes))  # the codes are sorted
    a, b = simhash._bucket_links(np.zeros(len(codes), np.int64), codes, most_bits)
    groups = simhash._Groups(len(codes))
    groups.link(np.searchsorted(codes, a), np.searchsorted(codes, b))
    want = plain_groups(dict(enumerate(map(int, codes))), most_bits)
    assert [want[i] for i in ids] == [min(np.flatnonzero(groups.root == r)) for r in groups.root]
    assert len(a) < len(codes)


def test_masks_hide_any_three_differences():
    masks = simhash.block_masks(3)
    rng = random.Random(1)
    for _ in range(500):
        flipped = sum({1 << rng.randrange(64) for _ in range(3)})
        assert any(not flipped & mask for mask in masks)


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "quite another text")], "doc_id long, text string")
    assert sorted(str(r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()) == ["7", "7", "None"]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    extra = spark.createDataFrame([(100, 100), (90, 80), (80, 90), (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(chain.union(extra)).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {90: 80}


def test_columns_named_as_those_used_inside_stay(spark):
    docs = spark.createDataFrame([(1, "one two three four", "k"), (2, "one two three four", "k")], "doc_id long, text string, key string")
    assert [tuple(r) for r in simhash.one_of_each_group(docs).collect()] == [(1, "one two three four", "k")]
