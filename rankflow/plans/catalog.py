"""Catalog report jobs: a flat video catalog and the content analyses built on it.

Each function reads the archive folder ``base_dir`` and returns a lazy DataFrame
(the trend fit runs one small aggregation to obtain its coefficients).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.functions.frames import written_once
from rankflow.operators import catalog as ct
from rankflow.sources.tables import board_entries, read_table, work_dir


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return ct.flatten_catalog(board_entries(spark, base_dir), read_table(spark, base_dir, "video_categories"))


def flatten_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_catalog(spark, base_dir)


def view_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    return ct.view_histogram(load_catalog(spark, base_dir), bins)


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return ct.category_distribution(load_catalog(spark, base_dir))


def weekly_medians(spark: SparkSession, base_dir: str, min_videos: int = 3) -> DataFrame:
    return ct.weekly_medians(load_catalog(spark, base_dir), min_videos)


def _weeks(cat: DataFrame) -> DataFrame:
    """The weekly medians, one row a week, written once for the several passes of a fit."""
    return written_once(ct.weekly_medians(cat), "weekly-medians")


def polynomial_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ct.polynomial_trend(_weeks(load_catalog(spark, base_dir)))


def trend_forecast(spark: SparkSession, base_dir: str, weeks: int = 8) -> DataFrame:
    return ct.trend_forecast(spark, _weeks(load_catalog(spark, base_dir)), weeks)


def competitor_channels(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    return ct.competitor_channels(load_catalog(spark, base_dir), k)


def competitor_monthly(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    cat = load_catalog(spark, base_dir)
    return ct.competitor_monthly(cat, ct.largest_channels(cat, k))


def engagement_leaders(spark: SparkSession, base_dir: str, min_videos: int = 5, k: int = 3) -> DataFrame:
    return ct.engagement_leaders(load_catalog(spark, base_dir), min_videos, k)


def catalog_summary(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The one-row catalog summary, also written as one JSON document under ``path``."""
    cat = written_once(load_catalog(spark, base_dir).drop("title", "tags", "description"), "catalog")
    summary = ct.catalog_summary(cat, _weeks(cat))
    summary.coalesce(1).write.json(path or work_dir(spark, "catalog-summary"))
    return summary


__all__ = [
    "flatten_catalog",
    "view_histogram",
    "category_distribution",
    "weekly_medians",
    "polynomial_trend",
    "trend_forecast",
    "competitor_channels",
    "competitor_monthly",
    "engagement_leaders",
    "catalog_summary",
]
