"""Ordinal quality model: graded ratings explained by hashed text features.

One weight vector serves all grades; ordered thresholds cut its score into them:
``P(grade <= k) = sigmoid(threshold[k] - score)``.  A document gets its expected
grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import slices, utf8_texts
from rankflow.llm.labelled import labelled_sample

HASHED = 512
EXTRA = 4  # repeated neighbours, repeated words, mean word length, length
#: Bytes by shape: lower case, upper case, digits, blanks, line ends, other letters; marks keep a code of their own.
SHAPES = np.array([(b * 7) % 26 + 6 for b in range(256)], np.uint32)
SHAPES[97:123], SHAPES[65:91], SHAPES[48:58], SHAPES[[32, 9]], SHAPES[[10, 13]], SHAPES[128:] = 0, 1, 2, 3, 4, 5


def features(text: bytes) -> np.ndarray:
    """How often each hashed run of four byte shapes occurs, and how repetitive the words are."""
    found = np.zeros(HASHED + EXTRA, np.float32)
    if not text:
        return found
    shapes = SHAPES[np.frombuffer(text, np.uint8)]
    runs = ((shapes[:-3] * 32 + shapes[1:-2]) * 32 + shapes[2:-1]) * 32 + shapes[3:]
    counts = np.bincount((runs * np.uint32(2654435761)) >> np.uint32(23), minlength=HASHED) if len(runs) else np.zeros(HASHED)
    found[:HASHED] = np.sqrt(counts / max(1, len(runs)))
    words = text.split()
    if words:
        again = sum(a == b for a, b in zip(words, words[1:], strict=False))
        found[HASHED:] = again / len(words), 1 - len(set(words)) / len(words), min(1.0, len(text) / len(words) / 20), min(1.0, np.log1p(len(words)) / 10)
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    grades: list[int]  # from worst to best
    weights: np.ndarray
    thresholds: np.ndarray  # one fewer than grades, rising

    def at_most(self, rows: np.ndarray) -> np.ndarray:
        """``P(grade <= k)`` for each row and each grade but the best."""
        return _sigmoid(self.thresholds[None, :] - (rows @ self.weights)[:, None])


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.3, penalty: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by full-batch gradient steps with momentum; the same rows give the same model."""
    known = sorted(set(grades.tolist()))
    if len(known) < 2:  # nothing to tell apart: every text gets the one grade
        return OrdinalModel(known or [0], np.zeros(rows.shape[1]), np.zeros(0))
    place = np.searchsorted(known, grades)
    share = np.cumsum(np.bincount(place))[:-1] / len(place)
    thresholds = np.log(share / (1 - share))
    weights, first, second = np.zeros(rows.shape[1]), 0.0, 0.0
    limits = np.r_[-np.inf, thresholds, np.inf]
    for step in range(1, steps + 1):
        score = rows @ weights
        low, high = _sigmoid(limits[place] - score), _sigmoid(limits[place + 1] - score)
        chance = np.maximum(high - low, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = slope_high - slope_low
        of_limits = np.bincount(place, slope_low, len(known)) [1:] - np.bincount(place, slope_high, len(known))[:-1]
        slope = np.r_[rows.T @ by_score / len(rows) + penalty * weights, of_limits / len(rows)]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights = weights - move[: len(weights)]
        limits[1:-1] = np.sort(limits[1:-1] - move[len(weights) :])
    return OrdinalModel(known, weights, limits[1:-1].copy())


def train(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "quality", most_rows: int = 10_000) -> OrdinalModel:
    """Fit on at most about ``most_rows`` rated documents.  Tasks make their features; only these reach the driver."""
    sample = labelled_sample(docs, ratings, id_column, text_column, F.col(grade_column).cast("long"), most_rows)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [features(text).tobytes() for text in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["features", "label"])

    rows = sample.mapInArrow(of_batches, "features binary, label long").toPandas().sort_values(["label", "features"])
    matrix = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, HASHED + EXTRA)
    return fit_ordinal(matrix, rows["label"].to_numpy(np.int64))


def _scores(model: OrdinalModel, texts: list[bytes], wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade, and probability of a grade of at least ``wanted``."""
    rows = np.array([features(text) for text in texts], np.float32).reshape(-1, HASHED + EXTRA)
    below = np.hstack([np.zeros((len(rows), 1)), model.at_most(rows), np.ones((len(rows), 1))])
    return np.diff(below, axis=1) @ np.array(model.grades, float), 1 - below[:, int(np.searchsorted(model.grades, wanted))]


def graded(docs: DataFrame, model: OrdinalModel, wanted: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, expected_grade, tail_probability`` of every whole text; null texts count as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, _scores(model, utf8_texts(batch.column("text")), wanted))], ["id", "expected_grade", "tail_probability"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "id long, expected_grade double, tail_probability double")


def good_enough(docs: DataFrame, model: OrdinalModel, wanted: int = 1, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that reach grade ``wanted`` with probability ``least`` or more.

    All rows stay if the model knows fewer than two grades, as it cannot tell texts apart then.
    """
    if len(model.grades) < 2:
        return docs

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield batch.filter(pa.array(_scores(model, utf8_texts(batch.column(text_column)), wanted)[1] >= least))

    return docs.mapInArrow(of_batches, docs.schema)
