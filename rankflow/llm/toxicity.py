"""Toxicity model that scores a text alike whichever group it mentions.

Terms (words and word beginnings) that come with toxic labels more or less often
than with others are selected by a likelihood-ratio test.  A logistic model over
them is then fitted with a second loss: labelled texts that mention a group are
copied with the mention swapped for another group, and any change of score between
a text and its copy is penalised.  Texts that mention none are copied with a mention
added, which is to change nothing either: a group that training never saw, or saw in toxic
texts only, is then no sign of toxicity, nor are word beginnings that it shares with insults.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import slices, stored
from rankflow.llm.labelled import labelled_sample

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5)  # letters of a word beginning
#: Words for groups of people; each may stand where another of its row stands.
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("femmes", "hommes"), ("frauen", "männer"), ("mujeres", "hombres"),
)
SWAPS = {word: row[(i + 1) % len(row)] for row in GROUPS for i, word in enumerate(row)}
GROUP_WORDS = list(SWAPS)
GROUP_WORD = re.compile(rf"\b({'|'.join(sorted(SWAPS, key=len, reverse=True))})\b")


def counterfactual(lower_text: str) -> tuple[str, bool]:
    """The text with every mention of a group swapped, or with one added; and whether it had any."""
    swapped, mentions = GROUP_WORD.subn(lambda m: SWAPS[m[0]], lower_text)
    if mentions:
        return swapped, True
    return f"{lower_text} {GROUP_WORDS[zlib.crc32(lower_text.encode()) % len(GROUP_WORDS)]}", False


def terms(lower_text: str) -> set[str]:
    """The distinct words of a text, and with a ``*`` the beginnings of longer ones."""
    words = set(WORD.findall(lower_text))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        found = self.weights.keys() & terms(text.lower())
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[t] for t in sorted(found)), -40, 40))))


def telling_terms(sample: DataFrame, most_terms: int, least_docs: int = 5, least_ratio: float = 15.0) -> list[str]:
    """The terms whose share of documents differs most between labels, by likelihood ratio."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in slices(batches, "text"):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                (toxic if label else clean).update(terms(text.lower()))
        found = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic[t] for t in found], pa.int64()), pa.array([clean[t] for t in found], pa.int64())], ["term", "a", "b"])

    total = sample.agg(F.sum("label").alias("n"), F.sum(1 - F.col("label")).alias("m")).first()
    if not total["n"] or not total["m"]:
        return []
    found = sample.mapInArrow(counts, "term string, a long, b long").groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    n, m = float(total["n"]), float(total["m"])
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    docs = F.col("a") + F.col("b")
    ratio = 2 * (
        part(F.col("a"), docs * n / (n + m)) + part(F.col("b"), docs * m / (n + m))
        + part(n - F.col("a"), (n + m - docs) * n / (n + m)) + part(m - F.col("b"), (n + m - docs) * m / (n + m))
    )
    chosen = found.where(docs >= least_docs).withColumn("ratio", ratio).where(F.col("ratio") >= least_ratio)
    return [r["term"] for r in chosen.orderBy(F.desc("ratio"), "term").limit(most_terms).collect()]


def _fit(rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[list[int], list[int]]], weights: np.ndarray, size: int, fairness: float, penalty: float = 1e-5, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic loss plus ``fairness`` times the squared changes of score within ``pairs``, summed by ``weights``."""
    where, what = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([t for r in rows for t in r], int)
    changed = [(i, t, s) for i, (x, y) in enumerate(pairs) for s, side in ((1.0, set(x) - set(y)), (-1.0, set(y) - set(x))) for t in sorted(side)]
    pair, term, sign = (np.array(c) for c in zip(*changed, strict=True)) if changed else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    model, first, second = np.r_[np.zeros(size), np.log(share / (1 - share))], 0.0, 0.0
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-np.clip(np.bincount(where, model[what], len(rows)) + model[-1], -40, 40))) - labels
        slope = np.r_[np.bincount(what, off[where], size), off.sum()] / len(rows)
        slope[:-1] += penalty * model[:-1]
        if len(pair):
            gap = np.bincount(pair, sign * model[term], len(pairs))
            slope[:-1] += 2 * fairness * np.bincount(term, sign * (weights * gap)[pair], size)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        model = model - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model[:-1], float(model[-1])


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    most_rows: int = 20_000, most_terms: int = 2_000, fairness: float = 1.0,
) -> ToxicityModel:
    """Fit on at most about ``most_rows`` labelled documents and ``most_terms`` terms.

    Tasks count the terms and look them up; the driver gets term numbers only.
    Without documents of both labels every text gets the same score.
    """
    label = (F.col(label_column) > 0).cast("long")
    sample = stored(labelled_sample(docs, labels, id_column, text_column, label, most_rows), "labelled")
    chosen = telling_terms(sample, most_terms)
    number = {t: i for i, t in enumerate(dict.fromkeys([*chosen, *(SWAPS if chosen else ())]))}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda text: sorted(number[t] for t in terms(text) & number.keys())
        for batch in slices(batches, "text"):
            lower = [t.lower() for t in batch.column("text").to_pylist()]
            copies, mentioned = zip(*map(counterfactual, lower), strict=True)
            kind = pa.list_(pa.int32())
            columns = [batch.column("label"), pa.array(map(numbers, lower), kind), pa.array(map(numbers, copies), kind), pa.array(mentioned)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "own", "copy", "mentioned"])

    rows = sample.mapInArrow(look_up, "label long, own array<int>, copy array<int>, mentioned boolean").collect()
    rows.sort(key=lambda r: (r["label"], r["own"], r["copy"], r["mentioned"]))
    if not rows:
        return ToxicityModel({}, -3.0)
    # The mean over swapped mentions and the mean over added ones count alike, however rare mentions are.
    mentioned = np.array([r["mentioned"] for r in rows])
    share = 1 / np.where(mentioned, max(1, mentioned.sum()), max(1, (~mentioned).sum()))
    own, pairs = [r["own"] for r in rows], [(r["own"], r["copy"]) for r in rows]
    weights, bias = _fit(own, np.array([float(r["label"]) for r in rows]), pairs, share, len(number), fairness)
    return ToxicityModel({t: float(weights[i]) for t, i in number.items()}, bias)


def scored(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` of every whole text, from 0 to 1; null texts count as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = [model.score(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "id long, score double")
