"""Licence scans against comparing every template at every place."""

from __future__ import annotations

import random
import re

import pytest

from rankflow.llm import licenses, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return WORD.findall(lower)


def places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


TEXTS = [
    None, "", "  \n", "MIT License", "mit\tLICENSE. The MIT-License; mit licenses", "mit mit license license", "GNU General Public License", "general public",
    "under the Apache License, Version 2.0.", "MİT License and the MIT License", "MIT LicenseK and the mit license", "éMIT license", "日本 mit license 日本",
    "permission is hereby granted, free of charge, to nobody", "license mit license mit license",
]


def made_up_texts(count):
    rng = random.Random(4)
    words = ["mit", "MIT", "license", "License", "apache", "general", "public", "gnu", "the", "a", "é", "3", "version", "2", "0"]
    return [rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(count)]


def test_names_are_found_at_every_place(spark, tmp_path):
    texts = TEXTS + made_up_texts(300) + ["mit license " * 40_000]
    rows = [*enumerate(texts), (3, "MIT License"), (3, "MIT License")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((r.asDict() for r in queries.license_scan(spark, str(tmp_path)).collect()), key=lambda r: r["doc_id"])
    assert len(got) == len(rows)
    for (key, text), row in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        words = plain_words(text)
        found = {t.label: places(words, t.wording.split()) for t in licenses.NAMES}
        starts = sorted(i for at in found.values() for i in at)
        assert (row["doc_id"], row["n_words"], row["n_base"]) == (key, len(words), len(starts)), text
        assert (row["first_word"], row["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted(label for label, at in found.items() if at))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == (row["labels"] != "")


def test_changed_wording_counts_while_key_phrases_stand(spark):
    grant = next(t.wording for t in licenses.WORDINGS if t.label == "mit-grant")
    texts = [grant, grant.replace("software", "program"), grant.replace("hereby", "thus"), grant.split(" to ")[0], "x " + grant + " " + grant]
    docs = spark.createDataFrame([(t, 1, "kept") for t in texts], "text string, n_words int, licenses_ string")
    rows = {r["text"]: r for r in licenses.with_licenses(docs).collect()}
    found = [[(p["start"], p["label"], round(p["share"], 2)) for p in rows[t]["licenses"]] for t in texts]
    size = len(grant.split())
    assert found == [
        [(0, "mit-grant", 1.0)], [(0, "mit-grant", round(1 - 1 / size, 2))], [], [(0, "mit-grant", round(7 / size, 2))],
        [(1, "mit-grant", 1.0), (1 + size, "mit-grant", 1.0)],
    ]
    assert rows[grant]["n_words"] == size and rows[grant]["licenses_"] == "kept"
    assert licenses.with_licenses(docs.limit(0)).collect() == []


def test_a_key_phrase_must_be_in_its_wording():
    with pytest.raises(ValueError):
        licenses.Template("x", "some words", ("other words",)).keys()
