"""Report jobs on channels, categories and markets.

Each function reads the archive folder ``base_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators import audience as au
from rankflow.operators import categories as cg
from rankflow.operators import channels as ch
from rankflow.operators import markets as mk
from rankflow.operators.lifecycle import apply_lens
from rankflow.plans.common import load_history
from rankflow.sources.tables import board_entries, read_table


def channel_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.channel_trends(load_history(spark, base_dir))


def channel_frequency(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return ch.channel_frequency(load_history(spark, base_dir), k)


def channel_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.channel_momentum(load_history(spark, base_dir))


def channel_daily_dominance(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    return ch.channel_daily_dominance(load_history(spark, base_dir), k)


def channel_size_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.channel_size_tiers(load_history(spark, base_dir))


def channel_tier_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How channels move between size tiers, day by day."""
    return ch.channel_tier_movement(read_table(spark, base_dir, "channel_snapshots"))


def content_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest category and the fastest-growing one."""
    return cg.content_leaders(cg.content_kpis(load_history(spark, base_dir)))


def tag_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tags trend in each market."""
    return au.tag_trends(board_entries(spark, base_dir))


def time_to_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon after publication videos reach the board."""
    return au.time_to_board(board_entries(spark, base_dir))


def market_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How videos spread from market to market."""
    return au.market_spread(load_history(spark, base_dir))


def size_tier_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.size_tier_performance(load_history(spark, base_dir))


def channel_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.channel_performance(load_history(spark, base_dir))


def subscriber_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.subscriber_correlations(ch.channel_performance(load_history(spark, base_dir)))


def compare_channels(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Compare the named channels; without names, the three with the most board rows."""
    hist = load_history(spark, base_dir)
    return ch.compare_channels(hist, ch.busiest_channels(hist) if names is None else names)


def channel_market_dominance(spark: SparkSession, base_dir: str, k: int | None = 5) -> DataFrame:
    return ch.channel_market_dominance(load_history(spark, base_dir), k)


def channel_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.channel_concentration(load_history(spark, base_dir))


def category_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return cg.category_trends(load_history(spark, base_dir))


def category_daily_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return cg.category_daily_trends(load_history(spark, base_dir))


def category_dominance(spark: SparkSession, base_dir: str) -> DataFrame:
    return cg.category_dominance(load_history(spark, base_dir))


def category_market_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return cg.category_market_comparison(load_history(spark, base_dir))


def category_popularity(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most popular categories of each market by share of its history."""
    return cg.category_popularity(cg.category_market_comparison(load_history(spark, base_dir)), k)


def reach_leaders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The widest-reaching videos per market."""
    return mk.reach_leaders(mk.item_reach(load_history(spark, base_dir)), k)


def reach_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos per reach class (multi-market or single-market)."""
    return mk.reach_classes(mk.item_reach(load_history(spark, base_dir)))


def category_performance(spark: SparkSession, base_dir: str, min_videos: int = 20) -> DataFrame:
    return cg.category_performance(load_history(spark, base_dir), min_videos)


def content_kpis(spark: SparkSession, base_dir: str, market: str | None = None,
                 last_days: int | None = None) -> DataFrame:
    return cg.content_kpis(apply_lens(load_history(spark, base_dir), market=market, last_days=last_days))


def category_mix_over_time(spark: SparkSession, base_dir: str, grain: str = "day", k: int = 6) -> DataFrame:
    return cg.category_mix_over_time(load_history(spark, base_dir), grain, k)


def category_velocity_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return cg.category_velocity_quantiles_approx(load_history(spark, base_dir))


def market_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.market_comparison(load_history(spark, base_dir))


def cross_market_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.cross_market_rank(load_history(spark, base_dir))


def item_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.item_reach(load_history(spark, base_dir))


def reach_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.reach_performance(load_history(spark, base_dir))


def reach_distribution(spark: SparkSession, base_dir: str, last_days: int | None = None) -> DataFrame:
    return mk.reach_distribution(spark, apply_lens(load_history(spark, base_dir), last_days=last_days))


def reach_velocity_lift(spark: SparkSession, base_dir: str, last_days: int | None = None) -> DataFrame:
    return mk.reach_velocity_lift(apply_lens(load_history(spark, base_dir), last_days=last_days))


def market_composition(spark: SparkSession, base_dir: str, last_days: int | None = None,
                       category: str | None = None, k: int = 8) -> DataFrame:
    return mk.market_composition(apply_lens(load_history(spark, base_dir), last_days=last_days), category, k)


def market_distinctiveness(spark: SparkSession, base_dir: str, last_days: int | None = None) -> DataFrame:
    return mk.market_distinctiveness(apply_lens(load_history(spark, base_dir), last_days=last_days))


__all__ = [
    "reach_leaders",
    "category_popularity",
    "reach_classes",
    "channel_trends",
    "channel_frequency",
    "channel_momentum",
    "channel_daily_dominance",
    "channel_size_tiers",
    "size_tier_performance",
    "channel_performance",
    "subscriber_correlations",
    "compare_channels",
    "channel_market_dominance",
    "channel_concentration",
    "category_trends",
    "category_daily_trends",
    "category_dominance",
    "category_market_comparison",
    "category_performance",
    "content_kpis",
    "category_mix_over_time",
    "category_velocity_quantiles_approx",
    "market_comparison",
    "cross_market_rank",
    "item_reach",
    "reach_performance",
    "reach_distribution",
    "reach_velocity_lift",
    "market_composition",
    "market_distinctiveness",
]
