"""Contained benchmark items against comparing every item with every document."""

from __future__ import annotations

import random
import re

from rankflow.llm import decontamination


def plain_shingles(text, length):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else set()


def test_contained_items_equal_all_pairs(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "ri") for b in range(40)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([3, 6, 12, 30, 80])))) for i in range(40)] + [(90, None), (91, ""), (92, "...")]
    docs = [(0, None), (1, ""), (2, "? !")]
    for d in range(3, 60):
        text = say(rng.choice([5, 50, 4000]))
        for _ in range(2):
            part = (items[rng.randrange(40)][1] or "").split()
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = part
        docs.append((d, ", ".join(text).upper() if d % 2 else " ".join(text)))
    docs.append(docs[-1])
    want = []
    for d, text in docs:
        for i, item in items:
            length = min(5, len(plain_shingles(item, 1) and re.findall(r"[0-9a-z\x80-\U0010ffff]+", item.lower())))
            own = plain_shingles(item, length) if length else set()
            if own and len(own & plain_shingles(text, length)) >= 0.8 * len(own):
                want.append((d, i, len(own), len(own & plain_shingles(text, length))))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r)[:4] for r in decontamination.contained_items(table, bench).collect()]
    assert sorted(got) == sorted(want) and len(want) > 50
    hit = {d for d, *_ in want}
    kept = decontamination.without_items(table, bench)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(d for d, _ in docs if d not in hit)


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four five six seven"), (2, "nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"one two three four {w}") for i, w in enumerate(["five", "six", "five"])], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert sorted(r["item_id"] for r in decontamination.contained_items(docs, items).collect()) == [0, 2]
    assert [r["doc_id"] for r in decontamination.without_items(docs, items).collect()] == [2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert decontamination.contained_items(none, items).count() == 0
    assert decontamination.without_items(docs, items).count() == 1


def test_items_in_any_capitals_are_found_in_themselves(spark):
    texts = ["ΟΔΥΣΣΕΥΣ ΚΑΙ ΟΙ ΣΥΝΤΡΟΦΟΙ ΤΟΥ ΣΤΗΝ ΙΘΑΚΗ", "İSTANBUL VE İZMİR İÇİN BİR YAZI DAHA", "STRASSE ÜBER ÖLSPUR ẞ UND NOCH EIN WORT"]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r["id"], r["item_id"], r["containment"]) for r in decontamination.contained_items(docs, bench).collect()) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]
