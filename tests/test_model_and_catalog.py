"""Models beat the baseline on a planted signal; the trend fit recovers a known cubic."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rankflow.operators import catalog as ct
from rankflow.operators import model as md


def planted(spark, n=600, seed=3):
    """Made-up training rows: the label follows trending_rank, everything else is noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rank = rng.randint(1, 100)
        label = 1 if rank + rng.gauss(0, 15) < 50 else 0
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 20)
        values = [float(rank)] + [rng.random() for _ in md.NUMERIC_FEATURES[1:]]
        rows.append((f"v{i}", rng.choice(["US", "CA"]), day, *values, rng.choice(["Music", "Gaming", None]), label))
    cols = ", ".join(f"{c} double" for c in md.NUMERIC_FEATURES)
    schema = f"id string, region_code string, fetch_date date, {cols}, category_name string, {md.LABEL} int"
    return spark.createDataFrame(rows, schema)


def test_models_beat_baseline_on_planted_signal(spark):
    ds = md.temporal_split(planted(spark))
    train, test = ds.where("split = 'train'"), ds.where("split = 'test'")
    assert ds.where("split = 'purged'").count() > 0
    scored = (md.score(md.majority_baseline(train), test, "baseline")
              .unionByName(md.score(md.fit_logistic(train), test, "logistic"))
              .unionByName(md.score(md.fit_forest(train, trees=20, depth=5), test, "forest")))
    results = {r.model: r for r in md.evaluate_models(scored).collect()}
    assert results["baseline"].roc_auc == pytest.approx(0.5)
    assert results["forest"].roc_auc > 0.7 and results["logistic"].roc_auc > 0.7
    assert md.select_model(md.evaluate_models(scored)) in ("logistic", "forest")
    report = {r.label: r for r in md.classification_report(scored.where("model = 'logistic'")).collect()}
    assert set(report) == {"0", "1", "macro avg", "weighted avg"}
    assert report["0"].support + report["1"].support == report["macro avg"].support


def test_models_score_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    rows = planted(spark, n=100)
    for model in (md.fit_logistic(rows), md.fit_forest(rows, trees=3, depth=3)):
        assert md.score(model, rows, "any").where("score between 0 and 1").count() == 100


def test_auc_counts_ties_as_half(spark):
    scored = spark.createDataFrame(
        [("m", 1, 0.9, 1), ("m", 0, 0.9, 1), ("m", 1, 0.2, 0), ("m", 0, 0.1, 0)],
        "model string, label int, score double, predicted int")
    row = md.evaluate_models(scored).first()
    # Pairs (pos, neg): (0.9, 0.9) tie = 0.5, (0.9, 0.1) = 1, (0.2, 0.9) = 0, (0.2, 0.1) = 1.
    assert row.roc_auc == pytest.approx(2.5 / 4)
    assert row.precision == pytest.approx(0.5) and row.recall == pytest.approx(0.5)


def test_cubic_fit_recovers_known_polynomial(spark):
    start = dt.date(2024, 1, 1)
    coef = [1000.0, 20.0, -0.5, 0.004]
    weeks = [(start + dt.timedelta(days=7 * i), sum(c * (7 * i) ** k for k, c in enumerate(coef)))
             for i in range(12)]
    weekly = spark.createDataFrame([(w, 3, float(y), 1.0) for w, y in weeks],
                                   "week date, videos long, median_views double, median_likes double")
    trend = ct.polynomial_trend(weekly).orderBy("week").collect()
    assert trend[-1].r_squared == pytest.approx(1.0)
    assert np.allclose([r.fitted for r in trend], [y for _, y in weeks], rtol=1e-6)
    forecast = ct.trend_forecast(spark, weekly).orderBy("step").collect()
    x = 77 + 7 * 8
    assert forecast[-1].forecast == pytest.approx(sum(c * x ** k for k, c in enumerate(coef)), rel=1e-6)
    assert forecast[-1].fit == "strong" and forecast[0].week == start + dt.timedelta(days=84)
    assert forecast[0].low == pytest.approx(0.85 * forecast[0].forecast)


def test_fit_needs_four_weeks(spark):
    weekly = spark.createDataFrame([(dt.date(2024, 1, 1), 3, 1.0, 1.0)],
                                   "week date, videos long, median_views double, median_likes double")
    assert ct.polynomial_trend(weekly).count() == 0
    assert ct.trend_forecast(spark, weekly).count() == 0


def test_trend_of_equal_medians_has_no_strength(spark):
    weekly = spark.sql("SELECT date_add(DATE'2024-01-01', CAST(7 * id AS INT)) AS week, 500.0D AS median_views FROM range(6)")
    rows = ct.polynomial_trend(weekly).collect()
    assert len(rows) == 6 and {r.r_squared for r in rows} == {None}
