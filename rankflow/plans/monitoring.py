"""Report jobs on data quality and pipeline health.

Each function reads the archive folder ``base_dir`` and returns a lazy DataFrame.
Health reports need an ``as_of`` time; when none is given, the newest time the
audit itself records (latest run start or end) is used, never the wall clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import health as hl
from rankflow.operators import quality as ql
from rankflow.plans.common import load_history
from rankflow.sources.tables import board_entries, read_table


def audit_as_of(audit: DataFrame):
    """The newest start or end time recorded in the audit (a single scalar)."""
    row = audit.agg(F.greatest(F.max("started_at"), F.max("ended_at")).alias("t")).first()
    return row["t"] if row is not None else None


def duplicate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.duplicate_observations(board_entries(spark, base_dir))


def duplicate_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row whose observation key occurs more than once."""
    return ql.duplicate_members(board_entries(spark, base_dir))


def newest_runs(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """The most recently started collection runs."""
    return hl.newest_runs(read_table(spark, base_dir, "run_audit"), k)


def repeated_items(spark: SparkSession, base_dir: str, k: int | None = 10) -> DataFrame:
    return ql.repeated_items(load_history(spark, base_dir), k)


def missing_fields(spark: SparkSession, base_dir: str, by_date: bool = False) -> DataFrame:
    return ql.missing_fields(board_entries(spark, base_dir), by_date)


def snapshot_completeness(spark: SparkSession, base_dir: str, expected: int = 100) -> DataFrame:
    return ql.snapshot_completeness(load_history(spark, base_dir), expected)


def market_completeness(spark: SparkSession, base_dir: str, markets: list[str] | None = None) -> DataFrame:
    return ql.market_completeness(load_history(spark, base_dir), markets)


def collection_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.collection_gaps(load_history(spark, base_dir))


def collection_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.collection_cadence(load_history(spark, base_dir))


def longest_gaps(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The worst collection outages over all markets."""
    return ql.longest_gaps(load_history(spark, base_dir), k)


def smallest_snapshots(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` snapshots with the fewest rows."""
    return ql.smallest_snapshots(load_history(spark, base_dir), k)


def market_coverage(spark: SparkSession, base_dir: str, markets: Sequence[str] = ql.EXPECTED_MARKETS) -> DataFrame:
    """Which of the expected ``markets`` are missing, and which others have rows."""
    return ql.market_coverage(load_history(spark, base_dir), markets)


def collection_report(spark: SparkSession, base_dir: str, expected: int = 100) -> DataFrame:
    """Collection quality of each market in one row."""
    return ql.collection_report(load_history(spark, base_dir), expected)


def enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.enrichment_coverage(board_entries(spark, base_dir))


def schema_version_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.schema_version_mix(board_entries(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str, late_hours: float = 6.0) -> DataFrame:
    return ql.late_arrivals(read_table(spark, base_dir, "snapshot_files"), board_entries(spark, base_dir), late_hours)


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.dimension_values(load_history(spark, base_dir))


def content_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.content_history(load_history(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ql.profile_columns(load_history(spark, base_dir))


def freshness(spark: SparkSession, base_dir: str, as_of=None, max_hours: float = 9.0) -> DataFrame:
    audit = read_table(spark, base_dir, "run_audit")
    return hl.freshness(audit, as_of if as_of is not None else audit_as_of(audit), max_hours)


def run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return hl.run_status(read_table(spark, base_dir, "run_audit"))


def daily_run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return hl.daily_run_health(read_table(spark, base_dir, "run_audit"))


def retry_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return hl.retry_history(read_table(spark, base_dir, "run_audit"))


def record_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return hl.record_reconciliation(read_table(spark, base_dir, "run_audit"))


def failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return hl.failure_summary(read_table(spark, base_dir, "run_audit"))


def health_verdict(spark: SparkSession, base_dir: str, as_of=None, max_hours: float = 9.0) -> DataFrame:
    audit = read_table(spark, base_dir, "run_audit")
    return hl.health_verdict(audit, load_history(spark, base_dir), board_entries(spark, base_dir),
                             as_of if as_of is not None else audit_as_of(audit), max_hours)


__all__ = [
    "duplicate_members",
    "newest_runs",
    "duplicate_observations",
    "repeated_items",
    "missing_fields",
    "snapshot_completeness",
    "market_completeness",
    "collection_gaps",
    "collection_cadence",
    "longest_gaps",
    "smallest_snapshots",
    "market_coverage",
    "collection_report",
    "enrichment_coverage",
    "schema_version_mix",
    "late_arrivals",
    "dimension_values",
    "content_history",
    "profile_columns",
    "freshness",
    "run_status",
    "daily_run_health",
    "retry_history",
    "record_reconciliation",
    "failure_summary",
    "health_verdict",
]
