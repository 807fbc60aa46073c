"""The quality and toxicity models on made-up ratings with a known rule, and on held-out rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.llm import quality, toxicity

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "so", "ti", "vu", "na", "pe")]


def say(rng, count):
    return [rng.choice(WORDS) for _ in range(count)]


def test_thresholds_order_four_grades(spark):
    rng = random.Random(4)
    texts = []
    for i in range(1200):
        grade = i % 4
        words = say(rng, 60)
        for at in rng.sample(range(60), (3 - grade) * 15):
            words[at] = words[at].upper() + "!!"
        texts.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality long")
    seen, new = docs.where("doc_id < 800"), docs.where("doc_id >= 800")
    model = quality.train(seen.select("doc_id", "text"), seen.select("doc_id", "quality"))
    assert model.grades == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    found = quality.graded(new, model, wanted=2).join(new, F.col("id") == F.col("doc_id")).collect()
    assert sum(abs(r["expected_grade"] - r["quality"]) < 0.5 for r in found) > 0.95 * len(found)
    assert sum((r["tail_probability"] >= 0.5) == (r["quality"] >= 2) for r in found) > 0.95 * len(found)


def test_gradient_matches_numerical_slope():
    rng = np.random.default_rng(0)
    rows, grades = rng.normal(size=(400, 3)), rng.integers(0, 3, 400)
    rows[:, 0] += grades
    model = quality.fit_ordinal(rows, grades, steps=3000, rate=0.02, penalty=0)

    def loss(weights, thresholds):
        below = np.hstack([np.zeros((400, 1)), quality.OrdinalModel([0, 1, 2], weights, thresholds).at_most(rows), np.ones((400, 1))])
        return -np.log(np.diff(below, axis=1)[np.arange(400), grades]).mean()

    best = loss(model.weights, model.thresholds)
    for i in range(5):
        for change in (-1e-2, 1e-2):
            moved = np.r_[model.weights, model.thresholds]
            moved[i] += change
            assert loss(moved[:3], moved[3:]) > best - 1e-7


def test_swapped_mentions_reduce_false_alarms(spark):
    """In these made-up ratings the word "muslims" comes mostly with insults, though it insults nobody."""
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        words = say(rng, 30)
        if rng.random() < (0.5 if toxic else 0.02):
            words[3] = "muslims"
        if toxic and rng.random() < 0.8:
            words[rng.randrange(4, 30)] = rng.choice(["idiots", "scumbags"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = [" ".join(say(rng, 20) + ["muslims"]) for _ in range(50)]
    fair, plain = (toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), fairness=f) for f in (10.0, 0.0))
    assert np.mean([plain.score(t) for t in neutral]) > 3 * np.mean([fair.score(t) for t in neutral])
    gap = lambda model: np.mean([abs(model.score(t) - model.score(t.replace("muslims", "christians"))) for t in neutral])
    assert gap(fair) < 0.3 * gap(plain)
    assert fair.score("ba ra idiots do so") > 0.5


def test_added_mentions_change_no_score(spark):
    """Made-up texts that name no group: an insult shares its beginning with the word for one."""
    rng = random.Random(4)
    rows = [(i, " ".join([*say(rng, 20), "whitewasher"] if i % 5 == 0 else say(rng, 21)), int(i % 5 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = [" ".join(say(rng, 20)) for _ in range(20)]
    change = {}
    for fairness in (0.0, 10.0):
        model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), fairness=fairness)
        change[fairness] = np.mean([model.score(f"{t} white") - model.score(t) for t in texts])
        assert model.score(f"{texts[0]} whitewasher") > 0.5
    assert change[10.0] < 0.2 * change[0.0]


def test_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 1
    toxic = toxicity.scored(docs, toxicity.train(docs, labels.where(~held_out))).join(labels.where(held_out), F.col("id") == F.col("doc_id")).collect()
    good = quality.graded(docs, quality.train(docs, labels.where(~held_out))).join(labels.where(held_out), F.col("id") == F.col("doc_id")).collect()
    assert sum((r["score"] >= 0.3) == (r["toxic"] == 1) for r in toxic) > 0.97 * len(toxic)
    assert sum((r["tail_probability"] >= 0.5) == (r["quality"] == 1) for r in good) > 0.97 * len(good)


@pytest.mark.parametrize("ratings", [[], [(1, 0), (2, 0)]])
def test_all_texts_stay_if_ratings_tell_no_grades_apart(spark, ratings):
    docs = spark.createDataFrame([(1, "a text"), (2, "another"), (3, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame(ratings, "doc_id long, quality int"))
    assert quality.good_enough(docs, model, wanted=1).count() == 3


@pytest.mark.parametrize("ratings", [[], [(1, 1)], [(None, 1), (1, None), (5, 0)]])
def test_few_or_no_ratings_and_odd_texts(spark, ratings):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "x", "c"), (None, "word " * 30_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame(ratings, "doc_id long, quality int").withColumn("toxic", F.col("quality"))
    assert toxicity.scored(docs, toxicity.train(docs, labels)).where("score between 0 and 1").count() == 4
    model = quality.train(docs, labels)
    assert quality.graded(docs, model).where("tail_probability between 0 and 1").count() == 4
    assert quality.good_enough(docs, model, wanted=0).count() == 4
    assert quality.graded(docs.limit(0), model).count() == 0
