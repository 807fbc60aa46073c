"""Shared loading steps of the report jobs: archive folder -> history -> derived states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators import lifecycle as lc
from rankflow.operators import prepare as pr
from rankflow.sources.tables import board_entries


HISTORY_SETTING = "rankflow.history.path"
HISTORY_ARCHIVE = "rankflow.history.archive"


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The momentum-annotated history of board rows of the archive at ``base_dir``.

    The session may name a persisted history (``rankflow.history.path``, as written by
    the ``build_observation_history`` job) and the archive that it was built from
    (``rankflow.history.archive``).  Reports on that archive then read it instead of
    re-deriving the series pass from the raw rows; a missing history is an error.
    """
    stored = spark.conf.get(HISTORY_SETTING, None)
    if stored and spark.conf.get(HISTORY_ARCHIVE, "").rstrip("/") == base_dir.rstrip("/"):
        return spark.read.parquet(stored)
    return pr.history(board_entries(spark, base_dir))


def load_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typed board row of the archive, nothing dropped."""
    return pr.normalize_observations(board_entries(spark, base_dir))


def load_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.latest_state(load_history(spark, base_dir))


def load_lifecycles(spark: SparkSession, base_dir: str, market: str | None = None, category: str | None = None,
                    last_days: int | None = None) -> DataFrame:
    """Daily lifecycles, optionally through the dashboard lens applied to board rows first."""
    hist = load_history(spark, base_dir)
    if market is not None or category is not None or last_days is not None:
        hist = pr.with_momentum(lc.apply_lens(hist, market, category, last_days).select(
            *[c for c in hist.columns if c not in _MOMENTUM_COLUMNS]))
    return lc.daily_lifecycle(hist)


_MOMENTUM_COLUMNS = {
    "previous_rank", "trending_observations", "first_seen", "rank_movement", "elapsed_hours", "view_growth",
    "view_velocity", "like_velocity", "comment_velocity", "engagement_rate", "hours_since_first", "is_day_last",
    "view_acceleration", "engagement_movement", "days_since_first", "is_series_last",
}
