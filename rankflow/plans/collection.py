"""Collection and archive jobs: parse landed files, validate, ingest, type and enrich.

Each function reads the archive folder ``base_dir``.  Jobs that write take an
output path; without one they write to a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import prepare as pr
from rankflow.sources import archive as ar
from rankflow.sources import snapshots as sn
from rankflow.sources.tables import board_entries, read_table, work_dir

HISTORY_COLUMNS = ["id", "region_code", "fetch_timestamp", "trending_rank", "view_count", "previous_rank",
                   "rank_movement", "elapsed_hours", "view_velocity", "like_velocity", "comment_velocity",
                   "engagement_rate", "view_acceleration", "trending_observations", "first_seen"]


def append_findings(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the table at ``path`` with a ``run_id`` of this run and its time as ``found_at``.

    A job that runs again over the same files finds the same rows again; the newest run has the current ones.
    """
    rows.withColumns({"run_id": F.lit(uuid.uuid4().hex), "found_at": F.current_timestamp()}).write.mode("append").parquet(path)


def read_snapshot_files(spark: SparkSession, base_dir: str, empty_path: str | None = None) -> DataFrame:
    """Landed snapshot files (enveloped or bare arrays) to one row per item.

    Files that yield no item are listed in a table at ``empty_path``.
    """
    append_findings(files_without_items(spark, base_dir), empty_path or work_dir(spark, "files-without-items"))
    return sn.read_snapshot_files(read_table(spark, base_dir, "landed_files"))


def files_without_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files that yield no item."""
    return sn.files_without_items(read_table(spark, base_dir, "landed_files"))


def validate_snapshots(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Verdict per archived snapshot; the rows of rejected ones are written to a quarantine table, an empty
    snapshot as one row of its id and reasons."""
    entries = board_entries(spark, base_dir)
    verdicts = sn.validate_snapshots(read_table(spark, base_dir, "snapshot_files"), entries)
    target = quarantine_path or work_dir(spark, "quarantine")
    rejected = verdicts.where(~F.col("accepted")).select("snapshot_id", "reasons")
    append_findings(entries.join(rejected, "snapshot_id", "right"), target)
    return verdicts


def first_capture_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.first_capture_per_window(board_entries(spark, base_dir))


def normalize_observations(spark: SparkSession, base_dir: str, count_path: str | None = None) -> DataFrame:
    """Typed board rows, nothing dropped; the count of unparseable times is appended to a table at ``count_path``."""
    append_findings(unparseable_timestamps(spark, base_dir), count_path or work_dir(spark, "unparseable-timestamps"))
    return pr.normalize_observations(board_entries(spark, base_dir)).select(*pr.NORMALIZED_COLUMNS)


def unparseable_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.unparseable_timestamps(pr.normalize_observations(board_entries(spark, base_dir)))


def write_typed_archive(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the raw archive as a typed table partitioned by year, month, day, region and window."""
    return ar.write_typed_archive(board_entries(spark, base_dir), path or work_dir(spark, "typed-archive"))


def build_observation_history(spark: SparkSession, base_dir: str, path: str | None = None,
                              count_path: str | None = None, files_per_date: int = 16) -> DataFrame:
    """Build the momentum history and persist it partitioned by UTC date; return the table written.

    ``path`` must not exist yet: a rebuilt history is a new table, so no date of an older
    one stays in it.  The written table is read back, so later reports start from it instead
    of recomputing the series pass.  The count of rows dropped for an unparseable time is
    appended to a table at ``count_path``.
    """
    target = path or work_dir(spark, "history")
    append_findings(unparseable_timestamps(spark, base_dir), count_path or work_dir(spark, "unparseable-timestamps"))
    return ar.write_history(pr.history(board_entries(spark, base_dir)), target, files_per_date).select(*HISTORY_COLUMNS)


def write_snapshot_envelopes(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Re-emit the kept snapshots as JSON envelopes partitioned by window; one row per envelope."""
    return ar.write_snapshot_envelopes(board_entries(spark, base_dir), path or work_dir(spark, "envelopes"))


def build_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest lookup per channel on the board."""
    return ar.channel_dimension(read_table(spark, base_dir, "channel_snapshots"), board_entries(spark, base_dir))


def enrich_landed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed items with board rank, category name and as-of channel counters."""
    items = sn.landed_items(read_table(spark, base_dir, "landed_files"))
    return ar.enrich_landed_items(items, read_table(spark, base_dir, "video_categories"),
                                  read_table(spark, base_dir, "channel_snapshots"))


def ingest_landed_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch collection job over the landed files into ``out_dir`` (archive, audit, quarantine)."""
    root = out_dir or work_dir(spark, "ingest")
    return ar.ingest_landed_snapshots(
        spark, read_table(spark, base_dir, "landed_files"), read_table(spark, base_dir, "snapshot_files"),
        f"{root}/archive", f"{root}/audit", f"{root}/quarantine")


def collect_in_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collect the landed files run by run into ``out_dir`` (archive, audit, quarantine); one row per run."""
    root = out_dir or work_dir(spark, "runs")
    return ar.collect_in_runs(
        spark, read_table(spark, base_dir, "landed_files"), read_table(spark, base_dir, "snapshot_files"),
        f"{root}/archive", f"{root}/audit", f"{root}/quarantine")


def collect_and_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One cycle: collect the landed files, then publish every series' latest state over old and new rows."""
    root = out_dir or work_dir(spark, "refresh")
    collected = ar.ingest_run(
        spark, read_table(spark, base_dir, "landed_files"), read_table(spark, base_dir, "snapshot_files"),
        f"{root}/archive", f"{root}/audit", f"{root}/quarantine")
    published = f"{root}/latest_state/{uuid.uuid4().hex}"  # each cycle publishes a table of its own
    ar.refreshed_state(board_entries(spark, base_dir), collected).write.parquet(published)
    return spark.read.parquet(published)


__all__ = [
    "collect_and_refresh",
    "collect_in_runs",
    "write_snapshot_envelopes",
    "read_snapshot_files",
    "validate_snapshots",
    "first_capture_per_window",
    "normalize_observations",
    "write_typed_archive",
    "build_observation_history",
    "build_dimensions",
    "enrich_landed_items",
    "ingest_landed_snapshots",
]
