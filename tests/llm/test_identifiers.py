"""Identifiers against plain regular expressions, and by made-up contexts.  All personal data here is made up."""

from __future__ import annotations

import random
import re

from rankflow.llm import identifiers

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, said):
    digits = re.sub("[^0-9]", "", said)
    luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in said.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain(text):
    found = [(m.start(), k, m.end()) for k, form in enumerate(FORMS.values()) for m in re.finditer(form, text or "") if holds(list(FORMS)[k], m[0])]
    return sorted(found)


def test_known_forms_equal_plain_expressions(spark):
    rng = random.Random(8)
    parts = ["a@b.c", "x_", ".", "@", "+", "1.2.3.4", "999.1.1.1", "007.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567", " ", "é", "😀", "-", "12", "(", ")", "\n", "d.e"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "a" * 4_000 + "@", "1" * 4_000, "x@" + "a." * 3_000 + "b", "1.2.3.4 " * 3_000, "+1" + " " * 9_000, "a@b.c_x@d.e"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "q@w.e", 2)], "doc_id long, text string, known int")
    rows = identifiers.identifiers(docs).collect()
    assert len(rows) == len(texts) + 2
    assert [r["id"] for r in rows if r["id"] is not None and [tuple(s) for s in r["known"]] != plain(texts[r["id"]])] == []


def test_contexts_discover_unseen_identifiers(spark):
    texts = [f"word{'' if i % 2 else ' more'} my contact: person{i}@mail.example thanks" for i in range(12)]
    texts += ["hello my contact: AB-99-XY, thanks", "see the page 12345 there", "see the page 23456 there", "my contact: nobody"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in identifiers.identifiers(docs).collect()}
    extra = {i: [texts[i][s["start"] : s["end"]] for s in r["spans"] if identifiers.KINDS[s["kind"]] == "other"] for i, r in found.items()}
    assert {i: e for i, e in extra.items() if e} == {12: ["AB-99-XY"]}
    assert all(set(r["known"]) <= set(r["spans"]) for r in found.values())


def test_common_word_pairs_are_not_trusted(spark):
    texts = [f"we sent it to person{i}@mail.example" for i in range(8)] + [f"we sent it to {w} again" for w in ("them", "her", "Rome")]
    texts += ["we sent it to 4111111111111112 again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["text"] for r in identifiers.masked(docs).collect()} == {"we sent it to <email>", *texts[8:]}


def test_identifiers_of_several_words_or_with_a_port_count_once(spark):
    said = ["4111 1111 1111 1111", "5500 0000 0000 0004", "+1 (555) 123-4567", "10.0.0.1:8080", "(10.0.0.2)", "a@b.example"]
    texts = [f"this is my contact: {s} thanks" for s in said] + ["this is my contact: AB-99-XY, thanks"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert "this is my contact: <other>, thanks" in {r["text"] for r in identifiers.masked(docs).collect()}


def test_quoted_and_long_codes_are_discovered(spark):
    key = "0123456789abcdef" * 8  # made up for the test
    texts = [f"this is my contact: person{i}@mail.example" for i in range(12)] + [f'this is my contact: "{key}", thanks', "this is my contact: (AB-99-XY)"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["text"] for r in identifiers.masked(docs).collect()} == {"this is my contact: <email>", 'this is my contact: "<other>", thanks', "this is my contact: (<other>)"}


def test_masking_keeps_rows_and_other_text(spark):
    rows = [(1, "é a@b.c and 10.0.0.1.", "en"), (1, "é a@b.c and 10.0.0.1.", "en"), (2, None, None), (3, "plain", "fr"), (4, "7 dwarfs", "de"), (5, "+4111 1111 1111 1111", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((tuple(r) for r in identifiers.masked(docs).collect()), key=str)
    texts = {1: "é <email> and <ip>.", 5: "+<card>"}
    assert got == sorted(((i, texts.get(i, t), s) for i, t, s in rows), key=str)
    assert identifiers.masked(docs.limit(0)).count() == 0


def test_contexts_are_whole_words_however_long(spark):
    link = "https://" + "y" * 90
    texts = [f"at {link} see person{i}@mail.example now" for i in range(6)] + [f"at {link} see QX-{7000 + i} now" for i in range(2)]
    texts += [f"at {link[30:]} see {w} now" for w in ("5550001", "5550002")]  # ends like the link
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: [texts[r["id"]][s["start"] : s["end"]] for s in r["spans"]] for r in identifiers.identifiers(docs, least_share=0.7).collect()}
    assert [found[i] for i in (6, 7, 8, 9)] == [["QX-7000"], ["QX-7001"], [], []]


def test_words_after_frequent_pairs_rule_them_out_early(spark, monkeypatch):
    monkeypatch.setattr(identifiers, "PART", 2)
    test_contexts_discover_unseen_identifiers(spark)
    test_common_word_pairs_are_not_trusted(spark)


def test_columns_named_as_those_used_inside_stay(spark):
    docs = spark.createDataFrame([(1, "to a@b.example", "k", "s", "t"), (2, "plain 77", "k", "s", None)], "doc_id long, text string, key string, spans string, key_ string")
    assert sorted(tuple(r) for r in identifiers.masked(docs).collect()) == [(1, "to <email>", "k", "s", "t"), (2, "plain 77", "k", "s", None)]
