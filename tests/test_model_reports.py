"""Reports on the persistence model, and the evidence package, against values worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rankflow.operators import catalog as ct
from rankflow.operators import model as md
from rankflow.operators import prepare as pr
from rankflow.plans import model as jobs
from tests.test_model_and_catalog import planted


@pytest.fixture(scope="module")
def forest(spark):
    return md.fit_forest(planted(spark), trees=20, depth=5)


def test_importance_names_the_planted_feature(spark, forest):
    rows = md.feature_importance(forest, planted(spark), k=5).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5] and rows[0].feature == "trending_rank"
    assert rows[0].importance > 0.5 > rows[1].importance >= rows[4].importance
    everything = md.feature_importance(forest, planted(spark), k=1000).collect()
    assert sum(r.importance for r in everything) == pytest.approx(1.0)
    assert {"category_name=Music", "region_code=US"} <= {r.feature for r in everything}


def test_only_the_newest_day_is_scored(spark, forest):
    newest = dt.date(2024, 3, 2)
    features = planted(spark, n=3).drop(md.LABEL).withColumns({
        "fetch_date": F.when(F.col("id") == "v2", F.lit(newest - dt.timedelta(days=1))).otherwise(F.lit(newest)),
        "trending_rank": F.when(F.col("id") == "v0", 2.0).otherwise(99.0), "region_code": F.lit("US")})
    latest = features.select("id", "region_code", F.col("fetch_date").cast("timestamp").alias("fetch_timestamp"), "trending_rank")
    got = {r.id: r for r in md.score_latest(features, latest, forest).collect()}
    assert (got["v0"].predicted_class, got["v1"].predicted_class) == (1, 0)
    assert got["v0"].probability > 0.5 > got["v1"].probability
    assert got["v2"].probability is None and got["v2"].last_seen == dt.datetime(2024, 3, 1)


def test_watchlist_holds_both_ends_once(spark):
    scored = spark.createDataFrame(
        [("a", "US", 0.9, 1, 5), ("b", "US", 0.9, 1, 3), ("c", "US", 0.6, 1, 1), ("d", "US", 0.1, 0, 9),
         ("e", "US", 0.1, 0, 50), ("f", "US", None, None, 1)],
        "id string, region_code string, probability double, predicted_class int, trending_rank int")
    rows = md.persistence_watchlist(scored, top=2, bottom=2).collect()
    # Ties: the better rank leads the head, the worse rank leads the tail.
    assert sorted((r["list"], r.id) for r in rows) == [("head", "a"), ("head", "b"), ("tail", "d"), ("tail", "e")]
    assert {(r.scored, r.median_probability, r.share_predicted_stay) for r in rows} == {(5, 0.6, 0.6)}
    one = md.persistence_watchlist(scored, top=1, bottom=1).collect()
    assert sorted((r["list"], r.id) for r in one) == [("head", "b"), ("tail", "e")]
    short = md.persistence_watchlist(scored.where("id = 'a'"), top=2, bottom=2).collect()
    assert [(r["list"], r.id) for r in short] == [("head", "a")]


def test_training_rows_must_have_one_row_per_series_and_day(spark):
    rows = planted(spark, n=5)
    features, labels = rows.drop(md.LABEL), rows.select(*md.KEY, md.LABEL)
    assert md.training_set(features, labels).count() == 5
    with pytest.raises(ValueError, match="features hold 5 duplicate"):
        md.training_set(features.union(features), labels)
    with pytest.raises(ValueError, match="labels hold 1 duplicate"):
        md.training_set(features, labels.union(labels.where("id = 'v0'")))


def test_saved_model_gives_the_stored_test_scores(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/model"
    metrics = {r.model: r for r in jobs.train_persistence_model(spark, sf001, trees=5, depth=4, out_dir=target).collect()}
    chosen = jobs.selected_name(spark, target)
    assert [m for m, r in metrics.items() if r.selected] == [chosen] and chosen != "baseline"
    assert metrics[chosen].f1 == max(r.f1 for m, r in metrics.items() if m != "baseline")
    test = spark.read.parquet(f"{target}/dataset").where("split = 'test'")
    again = md.score(PipelineModel.load(f"{target}/{chosen}"), test, chosen)
    stored = spark.read.parquet(f"{target}/test_scores").where(F.col("model") == chosen)
    assert stored.count() == test.count() > 0
    both = stored.select(*md.KEY, "score").join(again.select(*md.KEY, F.col("score").alias("now")), md.KEY)
    assert both.where(F.abs(F.col("score") - F.col("now")) < 1e-9).count() == stored.count()


def test_backtest_trains_on_earlier_days_only(spark, sf001):
    got = jobs.weekly_backtest(spark, sf001, trees=2, depth=2).orderBy("week_start").collect()
    hist = pr.history(spark.read.parquet(os.path.join(sf001, "board_entries.parquet")))
    days = {r.fetch_date: (r.n, r.positives) for r in md.next_day_label(hist).where(f"{md.LABEL} IS NOT NULL").groupBy(
        "fetch_date").agg(F.count("*").alias("n"), F.sum(md.LABEL).alias("positives")).collect()}
    weeks = {}
    for day in days:
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append(day)
    expected = []
    for week, own in sorted(weeks.items()):
        trained = sum(n for day, (n, _) in days.items() if day < week - dt.timedelta(days=1))
        if trained:
            expected.append((week, trained, sum(days[d][0] for d in own), sum(days[d][1] for d in own)))
    assert [(r.week_start, r.train_rows, r.test_rows, r.positives) for r in got] == expected
    assert expected and all(0 <= r.accuracy <= 1 for r in got)


def test_catalog_summary(spark):
    """Five weeks whose views lie on a line: the trend explains everything."""
    rows = [(f"v{i}", "big" if i % 3 == 0 else "small", dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * (i // 3)),
             "Music" if i % 3 else "Gaming", 1000 * (1 + i // 3) + (i % 3 == 0), 10 * i, 2.0) for i in range(15)]
    cat = spark.createDataFrame(rows, "video_id string, channel_title string, published_at timestamp, category string, "
                                      "view_count long, like_count long, engagement_pct double")
    row = ct.catalog_summary(cat, ct.weekly_medians(cat)).first()
    assert (row.videos, row.channels, row.median_views, row.median_likes) == (15, 2, 3000.0, 70.0)
    assert (row.modal_category, row.top_channel, row.mean_engagement_pct) == ("Music", "small", 2.0)
    assert (row.first_published, row.last_published) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 29))
    assert row.r_squared == pytest.approx(1.0)
    empty = ct.catalog_summary(cat.limit(0), ct.weekly_medians(cat.limit(0))).first()
    assert (empty.videos, empty.median_views, empty.top_channel, empty.r_squared) == (0, None, None, None)
