"""The hand-worked board: every expected value follows from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankflow.operators import lifecycle as lc
from rankflow.operators import model as md
from rankflow.operators import momentum as mo
from rankflow.operators import prepare as pr
from rankflow.operators import quality as ql
from tests.boards import HAND_BOARD, entries


@pytest.fixture(scope="module")
def hist(spark):
    return pr.history(entries(spark, HAND_BOARD)).cache()


def series(hist, vid, market, col):
    rows = hist.where((F.col("id") == vid) & (F.col("region_code") == market)).orderBy("trending_observations")
    return [r[col] for r in rows.select(col).collect()]


def approx(values, places=6):
    return [None if v is None else round(v, places) for v in values]


def test_engagement_rate(hist):
    assert approx(series(hist, "b", "US", "engagement_rate")) == [None, 0.1, 0.1]
    assert series(hist, "c", "US", "engagement_rate") == [None]


def test_rank_movement(hist):
    assert series(hist, "b", "US", "rank_movement") == [None, 1, -1]
    assert series(hist, "a", "US", "rank_movement") == [None, 0, 0]


def test_view_velocity_across_absence(hist):
    assert approx(series(hist, "b", "US", "view_velocity")) == [None, 100.0, 20.0]
    assert approx(series(hist, "a", "US", "view_velocity")) == [None, 20.0, 10.0]


def test_acceleration(hist):
    labelled = pr.acceleration_class(hist)
    assert approx(series(hist, "b", "US", "view_acceleration")) == [None, None, -80.0]
    assert approx(series(hist, "a", "US", "view_acceleration")) == [None, None, -10.0]
    assert series(labelled, "b", "US", "acceleration_trend") == [None, None, "decelerating"]


def test_board_transitions(hist):
    rows = mo.board_transitions(hist).orderBy("region_code", "current_at").collect()
    got = [(r.region_code, r.dropped, r.entered, r.stayed, r.reentered, r.first_entries, r.gap_ok) for r in rows]
    assert got == [("US", 1, 1, 1, 0, 1, True), ("US", 1, 1, 1, 1, 0, False), ("US", 1, 0, 1, 0, 0, False)]
    for r in rows:
        assert r.previous_size == r.dropped + r.stayed
        assert r.current_size == r.entered + r.stayed
        assert r.entered == r.reentered + r.first_entries


def test_daily_lifecycle(hist):
    life = {(r.id, r.region_code): r for r in lc.daily_lifecycle(hist).collect()}
    assert {k: v.lifetime_days for k, v in life.items()} == {("a", "US"): 3, ("b", "US"): 2, ("c", "US"): 1,
                                                              ("a", "CA"): 1}
    assert life[("b", "US")].entry_rank == 1
    assert life[("a", "US")].cohort_week == dt.date(2024, 1, 1)


def test_reentry_rate(hist):
    assert lc.reentry_rate(hist).first().reentry_rate == pytest.approx(0.25)


def test_cohort_survival(hist):
    rows = lc.cohort_survival(hist).orderBy("day").collect()
    assert [(r.day, r.eligible, r.survival_pct) for r in rows] == [(0, 4, 100.0), (1, 4, 50.0), (2, 4, 0.0),
                                                                    (3, 4, 25.0)]


def test_next_day_label(hist):
    labels = {(r.id, r.region_code, r.fetch_date.day): r.still_trending_tomorrow
              for r in md.next_day_label(hist).collect()}
    assert labels[("a", "US", 1)] == 1 and labels[("b", "US", 1)] == 1 and labels[("c", "US", 1)] == 0
    assert [v for k, v in labels.items() if not (k[1] == "US" and k[2] == 1)] == [None] * 4


def test_collection_gaps_round_half_even(hist):
    gaps = ql.collection_gaps(hist).orderBy("gap_start").collect()
    assert [(round(g.gap_hours), g.missing_windows) for g in gaps] == [(15, 1), (48, 7)]
