"""Streaming collection job: landed snapshot files arrive as a stream and are archived.

Each micro-batch is parsed and validated exactly like the batch ingest.  Per
market and six-hour window, the valid file with the earliest capture (then the
lowest file id) among *all files received so far* wins; a window already held
by the archived snapshot files is never touched.  A late file therefore fills
an empty window, replaces a later capture the stream archived earlier, and is
skipped otherwise, so the drained archive equals the batch ingest over all files.

Who holds a window is kept in an index of its own, one narrow row per market-window
and change, partitioned by day.  A micro-batch reads the days it has files for and
adds the windows it won; the archive is never read.

Every write of a micro-batch is keyed so that a replayed batch (after a restart
from the checkpoint) rewrites the same partitions: window folders are replaced
with dynamic partition overwrite, and everything else lives under ``batch_id=<n>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rankflow.functions import utc_date
from rankflow.sources.archive import REJECTED, WINDOW_PARTITIONS, accepted_items, archived_windows, window_partitions
from rankflow.sources.snapshots import landed_snapshots

LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("body", T.StringType()),
])


WINDOW = ["region_code", "window_start"]
HOLDER = ["captured_at", "file_id"]  # both NULL where archived snapshot files hold the window


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df``, replacing the partitions that it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def _holders(spark: SparkSession, index_path: str, snapshot_files: DataFrame, days: list[dt.date], batch_id: int,
             hours: int) -> DataFrame:
    """Who held the market-windows of these days before this micro-batch.

    The first micro-batch enters the windows of the archived snapshot files.
    """
    if batch_id == 0:
        held = archived_windows(snapshot_files, hours).select(
            *WINDOW, F.lit(None).cast("timestamp").alias("captured_at"), F.lit(None).cast("long").alias("file_id"),
            utc_date("window_start").alias("day"), F.lit(-1).cast("long").alias("batch_id"))
        _replace(held.repartition("day"), index_path, "day", "batch_id")
    columns = "region_code string, window_start timestamp, captured_at timestamp, file_id long, day date, batch_id long"
    index = spark.read.schema(columns).parquet(index_path)
    return index.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))


def _decide(snaps: DataFrame, holders: DataFrame) -> DataFrame:
    """``snaps`` with their status: the best file of each window is accepted if it beats who held the window."""
    valid = snaps.where("accepted").select(*WINDOW, *HOLDER, F.lit(True).alias("new"))
    best = valid.unionByName(holders.select(*WINDOW, *HOLDER, F.lit(False).alias("new"))).groupBy(*WINDOW).agg(
        F.min(F.struct(*HOLDER, "new")).alias("best"))  # NULLs come first
    won = best.where("best.new").select(F.col("best.file_id").alias("file_id"), F.lit(True).alias("won"))
    status = F.when(~F.col("accepted"), "rejected").when(F.col("won"), "accepted").otherwise("skipped")
    return snaps.join(won, "file_id", "left").select(*[c for c in snaps.columns if c != "accepted"], status.alias("status"))


def _process(spark: SparkSession, batch: DataFrame, batch_id: int, snapshot_files: DataFrame, out_dir: str,
             hours: int) -> None:
    started = dt.datetime.now(dt.timezone.utc)
    this = F.lit(batch_id).cast("long").alias("batch_id")
    snaps = landed_snapshots(batch, hours).persist()
    days = [r["day"] for r in snaps.where("accepted").select(utc_date("window_start").alias("day")).distinct().collect()]
    holders = _holders(spark, f"{out_dir}/index", snapshot_files, days, batch_id, hours)
    _replace(_decide(snaps, holders).select("*", this), f"{out_dir}/verdicts", "batch_id")
    snaps.unpersist()
    # What was decided is read back, so all outputs agree even if tasks are run again.
    verdicts = spark.read.parquet(f"{out_dir}/verdicts").where(F.col("batch_id") == batch_id).drop("batch_id")
    won = verdicts.where("status = 'accepted'")

    seen = Observation()
    items = accepted_items(batch, verdicts).select("*", *window_partitions("region_code", "window_start"))
    _replace(items.repartition(*WINDOW_PARTITIONS).observe(seen, F.count(F.lit(1)).alias("written")), f"{out_dir}/archive", *WINDOW_PARTITIONS)
    _replace(verdicts.where(REJECTED).select("*", this), f"{out_dir}/quarantine", "batch_id")
    entries = won.select(*WINDOW, *HOLDER, utc_date("window_start").alias("day"), this)
    _replace(entries.repartition("day"), f"{out_dir}/index", "day", "batch_id")

    counts = verdicts.agg(F.coalesce(F.sum("item_count"), F.lit(0)).alias("fetched"), F.count_if(F.expr(REJECTED)).alias("rejected")).first()
    rejected = counts["rejected"]
    audit = spark.createDataFrame(
        [(f"batch-{batch_id}", started.replace(tzinfo=None), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "SUCCESS",
          int(counts["fetched"]), int(seen.get["written"]), 0, "REJECTED_FILES" if rejected else None,
          f"{rejected} landed files rejected" if rejected else None, batch_id)],
        "run_id string, started_at timestamp, ended_at timestamp, status string, records_fetched long, "
        "records_written long, retry_count long, error_type string, error_message string, batch_id long")
    _replace(audit, f"{out_dir}/audit", "batch_id")


def ingest_stream(spark: SparkSession, landing_dir: str, snapshot_files: DataFrame, out_dir: str, checkpoint: str,
                  hours: int = 6, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over landed files in ``landing_dir`` (Parquet with the landed-files columns).

    Archive, audit, quarantine, verdicts and the index of held windows go under ``out_dir``;
    ``checkpoint`` holds the stream's progress, and each ``out_dir`` belongs to one of them.
    ``snapshot_files`` is read by the first micro-batch only.
    The trigger processes everything available, then stops.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _process(spark, batch, batch_id, snapshot_files, out_dir, hours)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def archived_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's archive: one row per archived item."""
    columns = "file_id long, region_code string, window_start timestamp, id string, trending_rank long"
    archive = spark.read.schema(columns).parquet(f"{out_dir}/archive")  # may hold no file yet
    return archive.drop(*WINDOW_PARTITIONS)
