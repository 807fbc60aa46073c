"""Report jobs on momentum, lifecycles and the current board.

Each function reads the archive folder ``base_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import board as bd
from rankflow.operators import lifecycle as lc
from rankflow.operators import momentum as mo
from rankflow.operators import prepare as pr
from rankflow.plans.common import load_history, load_latest, load_lifecycles
from rankflow.sources.tables import work_dir

LATEST_COLUMNS = ["id", "region_code", "fetch_timestamp", "trending_rank", "view_count", "previous_rank",
                  "rank_movement", "view_velocity", "engagement_rate", "trending_observations"]
CURRENT_COLUMNS = ["id", "region_code", "fetch_timestamp", "trending_rank", "rank_movement", "view_velocity",
                   "trending_observations"]


def latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last observation of every series, however old, with its momentum columns."""
    return load_latest(spark, base_dir).select(
        *LATEST_COLUMNS[:-1], F.col("trending_observations").cast("long").alias("trending_observations"))


def daily_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last observation of each series per UTC day (the downsampled serving form)."""
    return pr.daily_state(load_history(spark, base_dir)).select(
        "id", "region_code", "fetch_date", "fetch_timestamp", "video_title", "category_name", "trending_rank",
        "view_count")


def acceleration_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each board row's view acceleration and whether the item is accelerating, decelerating or stable."""
    return pr.acceleration_class(load_history(spark, base_dir)).select(
        "id", "region_code", "fetch_timestamp", "view_velocity", "view_acceleration", "acceleration_trend")


def rising_items(spark: SparkSession, base_dir: str, on_date=None, k: int | None = None) -> DataFrame:
    """Series whose latest observation improved its rank, by movement then velocity."""
    return mo.rising_items(load_latest(spark, base_dir), on_date, k)


def rank_volatility(spark: SparkSession, base_dir: str, min_changes: int = 3) -> DataFrame:
    return mo.rank_volatility(load_history(spark, base_dir), min_changes)


def extreme_moves(spark: SparkSession, base_dir: str, direction: str = "rise", k: int = 10) -> DataFrame:
    return mo.extreme_moves(load_history(spark, base_dir), direction, k)


def new_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.new_entries(load_history(spark, base_dir))


def item_timeline(spark: SparkSession, base_dir: str, video_id: str | None = None) -> DataFrame:
    """One video's path; without ``video_id`` the video with the most board rows is shown."""
    hist = load_history(spark, base_dir)
    if video_id is None:
        top = hist.groupBy("id").count().orderBy(F.col("count").desc(), "id").first()
        video_id = top["id"] if top else ""
    return mo.item_timeline(hist, video_id)


def board_transitions(spark: SparkSession, base_dir: str, expected_gap_hours: float = 12.0) -> DataFrame:
    return mo.board_transitions(load_history(spark, base_dir), expected_gap_hours)


def lifecycle_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return lc.lifecycle_summary(load_history(spark, base_dir))


def daily_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_lifecycles(spark, base_dir)


def reentry_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return lc.reentry_rate(load_history(spark, base_dir))


def lifecycle_kpis(spark: SparkSession, base_dir: str, market: str | None = None, category: str | None = None,
                   last_days: int | None = None) -> DataFrame:
    return lc.lifecycle_kpis(load_lifecycles(spark, base_dir, market, category, last_days))


def cohort_survival(spark: SparkSession, base_dir: str, latest: int | None = None) -> DataFrame:
    return lc.cohort_survival(load_history(spark, base_dir), latest=latest)


def cohort_exemplars(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Best-ranked example series for each cohort survival point."""
    return lc.cohort_exemplars(load_history(spark, base_dir), k=k)


def lifetime_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return lc.lifetime_distribution(load_lifecycles(spark, base_dir))


def entry_rank_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return lc.entry_rank_lifetime(spark, load_lifecycles(spark, base_dir))


def lifecycle_exemplars(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return lc.lifecycle_exemplars(load_lifecycles(spark, base_dir), k)


def search_lifecycles(spark: SparkSession, base_dir: str, market: str | None = None, category: str | None = None,
                      band: str | None = None, text: str | None = None, k: int = 500) -> DataFrame:
    return lc.search_lifecycles(load_lifecycles(spark, base_dir), market, category, band, text, k)


def export_lifecycles(spark: SparkSession, base_dir: str, path: str | None = None, market: str | None = None,
                      category: str | None = None, band: str | None = None, text: str | None = None) -> DataFrame:
    """Write the matching lifecycles as one CSV (to ``path``, else a fresh work folder)."""
    target = path or work_dir(spark, "lifecycle-export")
    return lc.export_lifecycles(load_lifecycles(spark, base_dir), target, market, category, band, text)


def current_board_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current board with every history column (used by the board figures)."""
    return bd.current_board(load_latest(spark, base_dir))


def current_board(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_board_rows(spark, base_dir).select(
        *CURRENT_COLUMNS[:-1], F.col("trending_observations").cast("long").alias("trending_observations"))


def pulse_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return bd.pulse_kpis(current_board_rows(spark, base_dir))


def leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return bd.leaderboard(current_board_rows(spark, base_dir), k)


def current_category_mix(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    return bd.current_category_mix(current_board_rows(spark, base_dir), k)


def momentum_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return bd.momentum_kpis(current_board_rows(spark, base_dir))


def top_climbers(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    return bd.top_climbers(current_board_rows(spark, base_dir), k)


def biggest_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    return bd.biggest_movers(current_board_rows(spark, base_dir))


def velocity_rank_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return bd.velocity_rank_correlation(current_board_rows(spark, base_dir))


LATEST_STATE_SQL = pr.HISTORY_SQL + """
SELECT id, region_code, fetch_timestamp, trending_rank, view_count, previous_rank, rank_movement, view_velocity,
  engagement_rate, CAST(trending_observations AS BIGINT) AS trending_observations FROM hist WHERE is_series_last
"""

LATEST_STREAM_SQL = pr.HISTORY_SQL + """
SELECT id, region_code, fetch_timestamp, trending_rank, previous_rank, rank_movement, view_velocity,
  CAST(trending_observations AS BIGINT) AS trending_observations FROM hist WHERE is_series_last
"""

DAILY_STATE_SQL = pr.HISTORY_SQL + """
SELECT id, region_code, fetch_date, fetch_timestamp, video_title, category_name, trending_rank, view_count
FROM hist WHERE is_day_last
"""


__all__ = [
    "cohort_exemplars",
    "acceleration_class",
    "latest_state",
    "daily_state",
    "rising_items",
    "rank_volatility",
    "extreme_moves",
    "new_entries",
    "item_timeline",
    "board_transitions",
    "lifecycle_summary",
    "daily_lifecycle",
    "reentry_rate",
    "lifecycle_kpis",
    "cohort_survival",
    "lifetime_distribution",
    "entry_rank_lifetime",
    "lifecycle_exemplars",
    "search_lifecycles",
    "export_lifecycles",
    "current_board",
    "pulse_kpis",
    "leaderboard",
    "current_category_mix",
    "momentum_kpis",
    "top_climbers",
    "biggest_movers",
    "velocity_rank_correlation",
]

ACCELERATION_CLASS_SQL = pr.HISTORY_SQL + """
SELECT id, region_code, fetch_timestamp, view_velocity, view_acceleration,
  CASE WHEN view_acceleration > 0 THEN 'accelerating' WHEN view_acceleration < 0 THEN 'decelerating'
       WHEN view_acceleration = 0 THEN 'stable' END AS acceleration_trend FROM hist
"""
