"""Finds licence wording in texts by its rarest words and where they stand.

Each known wording is a template: its words in order, with key phrases that must be there word for word.
Counted over all texts, the rarest words of these phrases make an index of (word, place in the template).  Where
two of them stand in a text as far apart as in the template, the wording may begin; the
places found for one word are intersected with those of the other.  Then the key phrases are compared, and
the rest of the wording tells how complete it is.

Everything is worked out within a row, so no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A piece of licence wording; without key phrases, all of it must be there."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()

    def words(self) -> list[str]:
        return words_of(self.wording)

    def keys(self) -> list[tuple[int, list[str]]]:
        """Each key phrase with its place in the wording."""
        words, found = self.words(), []
        for phrase in map(words_of, self.key_phrases or (self.wording,)):
            places = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            if not phrase or not places:
                raise ValueError(f"a key phrase of {self.label} is not in its wording")
            found.append((places[0], phrase))
        return found


def words_of(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


#: Names by which texts refer to licences.
NAMES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
#: Wording that stands in licence headers and texts.
WORDINGS = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use in source and binary forms",)),
    Template("cc-by", "licensed under a creative commons attribution license", ("creative commons attribution",)),
    Template("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Template("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("permission is hereby granted free of charge",)),
    Template("mpl", "subject to the terms of the mozilla public license", ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def words_in(text: Column) -> Column:
    """The words of a text in order: runs of digits, letters and anything beyond ASCII, in lower case."""
    # Two letters beyond ASCII have an ASCII letter in their lower case; they stay as they are.
    strange = F.contains(text, F.lit("İ")) | F.contains(text, F.lit("K"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.when(strange, F.translate(text, capitals, capitals.lower())).otherwise(F.lower(text))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def rarity(texts: DataFrame, words: str, vocabulary: Iterable[str]) -> dict[str, float]:
    """The inverse document frequency of each word of the vocabulary, over all texts."""
    known = F.array(*map(F.lit, sorted(set(vocabulary))))
    held = texts.select(F.array_intersect(words, known).alias("held"))
    counts = held.select(F.explode_outer("held").alias("word")).groupBy("word").count()
    total = texts.count()
    seen = {row["word"]: row["count"] for row in counts.collect()}
    return {word: math.log((1 + total) / (1 + seen.get(word, 0))) for word in vocabulary}


def _rarest(template: Template, weights: dict[str, float]) -> list[int]:
    """Places of the two rarest words of the key phrases, which no find can lack."""
    words = template.words()
    places = {at + i for at, phrase in template.keys() for i in range(len(phrase))}
    return sorted(places, key=lambda i: (-weights[words[i]], i))[:2]


def _places(template: Template, rarest: list[int], words: Column, hits: Column) -> Column:
    """Where the wording of a template stands, with the number and the share of its words that are in place."""
    wording = template.words()

    def starts(place: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == wording[place]), lambda h: h["at"] - place)

    def holds(start: Column) -> Column:
        found = F.lit(True)
        for at, phrase in template.keys():
            there = F.slice(words, start + at + 1, F.lit(len(phrase))) == F.array(*map(F.lit, phrase))
            found = found & F.when(start + at >= 0, there).otherwise(False)
        return found

    def described(start: Column) -> Column:
        in_place = F.transform(F.array(*map(F.lit, wording)), lambda word, i: F.get(words, start + i) == word)
        matched = F.size(F.filter(in_place, lambda same: same))
        return F.struct(start.cast("long").alias("start"), F.lit(template.label).alias("label"), matched.alias("matched"), (matched / len(wording)).alias("share"))

    return F.transform(F.filter(F.array_intersect(starts(rarest[0]), starts(rarest[-1])), holds), described)


def with_licenses(docs: DataFrame, text_column: str = "text", templates: Iterable[Template] = NAMES + WORDINGS) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses`` (columns of these names are replaced).

    ``licenses`` lists every place of every template, from the first, as ``start`` (in words, from 0), ``label``,
    ``matched`` (words of the wording that are in place) and ``share`` (of all its words).  ``start`` is
    negative if a text begins within the wording.  Null and empty texts have no words; an empty table stays
    empty.  ``docs`` is read twice.
    """
    templates = list(templates)
    vocabulary = {word for template in templates for word in template.words()}
    weights = rarity(docs.select(words_in(F.col(text_column)).alias("words")), "words", vocabulary)
    others = [c for c in docs.columns if c not in ("n_words", "licenses")]
    rows = docs.select(*others, words_in(F.col(text_column)).alias("licenses"))
    rarest = [_rarest(template, weights) for template in templates]
    indexed = sorted({template.words()[i] for template, places in zip(templates, rarest, strict=True) for i in places})
    hits = F.filter(F.transform("licenses", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(indexed))
    rows = rows.select(*others, F.struct(F.col("licenses").alias("words"), hits.alias("hits")).alias("licenses"))
    words, hits = F.col("licenses.words"), F.col("licenses.hits")
    found = F.flatten(F.array(*[_places(t, places, words, hits) for t, places in zip(templates, rarest, strict=True)]))
    return rows.select(*others, F.size(words).cast("long").alias("n_words"), F.array_sort(found).alias("licenses"))
