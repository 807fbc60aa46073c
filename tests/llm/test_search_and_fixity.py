"""Nearest codes against all distances; fixity audits of made-up damage."""

from __future__ import annotations

import hashlib
import random

import pytest

from rankflow.llm import code_search, fixity


def signed(code):
    return code - (1 << 64) if code >> 63 else code


def test_nearest_codes_equal_all_distances(spark):
    rng = random.Random(6)
    codes = [rng.getrandbits(64) for _ in range(300)]
    codes += [codes[0]] * 30 + [codes[i % 20] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(200)]
    table = spark.createDataFrame([(i, signed(c)) for i, c in enumerate(codes)], "id long, code long")
    queries = table.where("id % 60 = 0").union(spark.createDataFrame([(-1, 0), (-2, 0)], "id long, code long"))
    got = code_search.nearest_codes(table, queries, 7).collect()
    asked = {i: codes[i] for i in range(0, len(codes), 60)} | {-1: 0, -2: 0}
    want = {(q, p + 1, i, d) for q, c in asked.items() for p, (d, i) in enumerate(sorted(((c ^ x).bit_count(), i) for i, x in enumerate(codes))[:7])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_fewer_codes_than_wanted_and_odd_vectors(spark):
    rows = [(1, [1.0, -1.0, 2.0]), (2, [1.0, 1.0]), (3, None), (None, [1.0]), (4, []), (4, [])]
    codes = code_search.sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert {tuple(r) for r in codes.collect()} == {(1, 5), (2, 3), (4, 0)}
    got = code_search.nearest_codes(codes, codes.where("id = 1"), 10).orderBy("place").collect()
    assert [(r["id"], r["distance"]) for r in got] == [(1, 0), (2, 2), (4, 2)]
    assert code_search.nearest_codes(codes.limit(0), codes, 3).count() == 0


def test_wide_vectors_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 64), (2, [1.0] * 65), (3, None)], "id long, v array<float>")
    assert code_search.sign_codes(vectors.where("id <> 2"), "id", "v").collect() == [(1, -1)]
    with pytest.raises(Exception, match="more than 64 components"):
        code_search.sign_codes(vectors, "id", "v").collect()


def test_audit_sees_every_record_of_a_place(spark):
    def side(*places):
        rows = [("a", offset, content) for offset, contents in enumerate(places) for content in contents]
        return fixity.record_hashes(spark.createDataFrame(rows, "file string, offset long, content string"))

    contents = sorted("pqr", key=lambda c: hashlib.sha256(c.encode()).hexdigest())
    low, middle, high = contents
    ours, theirs = side([low, low, high], [low, middle, high, high], [low, high, middle]), side([low, high, high], [low, middle, middle, high], [middle, low, high])
    assert sorted((r["offset"], r["state"]) for r in fixity.audit(ours, theirs).collect()) == [(0, "changed"), (1, "changed")]


def test_audit_finds_every_damaged_record(spark):
    rng = random.Random(1)
    ours, theirs, want = [], [], set()
    for file in ("a", "b", "c"):
        offset = 0
        for i in range(600):
            content = f"record {i} " * rng.randrange(1, 300)
            ours.append((file, offset, content))
            change = rng.randrange(150) if file != "c" else 9
            if change == 0:
                want.add((file, offset, "missing"))
            elif change == 1:
                theirs.append((file, offset, content[:-1] + "#"))
                want.add((file, offset, "changed"))
            else:
                theirs.append((file, offset, content))
            offset += len(content)
        theirs.append((file, offset, "tail"))
        want.add((file, offset, "added"))
    ours += [("d", 0, ""), ("d", 5, None), (None, 1, "x"), ("e", None, "y"), ("f", 1, "twice"), ("f", 1, "twice")]
    theirs += [("d", 0, None), ("d", 5, None), ("f", 1, "twice")]
    want |= {("d", 0, "changed"), ("f", 1, "changed")}
    left, right = (fixity.record_hashes(spark.createDataFrame(side, "file string, offset long, content string")) for side in (ours, theirs))
    got = [(r["file"], r["offset"], r["state"]) for r in fixity.audit(left, right).collect()]
    assert sorted(got) == sorted(want) and len(want) > 10
    assert fixity.audit(left, left).count() == 0
    assert fixity.audit(left.limit(0), left.limit(0)).count() == 0
