"""Properties that must hold on any archive: laws, bounds, point-in-time features, partition independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankflow.operators import lifecycle as lc
from rankflow.operators import model as md
from rankflow.operators import momentum as mo
from rankflow.operators import prepare as pr
from rankflow.sources.tables import board_entries
from tests.oracle import normalized


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_root):
    return board_entries(spark, os.path.join(data_root, request.param))


def test_transition_laws(raw):
    rows = mo.board_transitions(pr.history(raw)).collect()
    assert rows
    for r in rows:
        assert r.previous_size == r.dropped + r.stayed
        assert r.current_size == r.entered + r.stayed
        assert r.entered == r.reentered + r.first_entries
        assert len(r.dropped_ids) == r.dropped and len(r.reentered_ids) == r.reentered


def test_day_zero_survival_is_full(raw):
    rows = lc.cohort_survival(pr.history(raw)).where("day = 0").collect()
    assert rows and all(r.survival_pct == 100.0 for r in rows)


def test_features_do_not_change_when_later_days_arrive(raw):
    full = md.persistence_features(pr.history(raw))
    cut = full.agg(F.max("fetch_date")).first()[0]
    early = raw.where(F.col("fetch_date") < F.lit(cut.isoformat()))
    before = md.persistence_features(pr.history(early))
    later = full.where(F.col("fetch_date") < F.lit(cut))
    assert normalized(before.collect()) == normalized(later.select(*before.columns).collect())


def test_results_do_not_depend_on_partitioning(raw):
    a = pr.latest_state(pr.history(raw)).select("id", "region_code", "rank_movement", "view_velocity",
                                                "trending_observations")
    b = pr.latest_state(pr.history(raw.repartition(13).sortWithinPartitions(F.rand(3)))).select(*a.columns)
    assert normalized(a.collect()) == normalized(b.collect())


def test_reports_from_a_persisted_history_match(spark, sf001, scratch_dir):
    from rankflow.plans import boards, collection
    from rankflow.plans.common import HISTORY_ARCHIVE, HISTORY_SETTING

    fresh = normalized(boards.rising_items(spark, sf001).collect())
    path = os.path.join(scratch_dir, "history")
    collection.build_observation_history(spark, sf001, path)
    spark.conf.set(HISTORY_SETTING, path)
    spark.conf.set(HISTORY_ARCHIVE, sf001)
    try:
        stored = normalized(boards.rising_items(spark, sf001).collect())
        other = boards.load_history(spark, os.path.join(os.path.dirname(sf001), "sf0.001"))
        assert path not in "".join(other.inputFiles())
    finally:
        spark.conf.unset(HISTORY_SETTING)
        spark.conf.unset(HISTORY_ARCHIVE)
    assert stored == fresh
