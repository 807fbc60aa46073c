"""Streaming latest state: each series' last board row with its momentum, kept current as rows land.

Rows arrive in landing order, so a row may be older than rows already seen, and a late first capture
of a market-window takes the place of the capture that was kept before.  Two stateful steps keep the result exact:

* per market-window, the rows of its few captures.  When another capture comes first, the rows of the
  one kept so far are taken back and those of the new one are passed on;
* per series ``(id, region_code)``, its narrow rows in time order, from which the last one and its
  movement follow.  A series without rows left is gone.

State lives in Spark's state store under the query's checkpoint, so a micro-batch touches the windows and
series that it has rows for and reads no history.  Each micro-batch appends the series it
changed to a log, keyed by batch so that a replay rewrites its own rows; ``fold_changes`` sums the log up in
one row per series.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rankflow.functions import window_start
from rankflow.operators import prepare as pr
from rankflow.sources.tables import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: A board row as the state keeps it; times are microseconds since 1970.
ROW = "snapshot_id long, id string, at long, trending_rank long, view_count long"
ROW_FIELDS = ["snapshot_id", "id", "at", "trending_rank", "view_count"]
SERIES_ROW = "at long, trending_rank long, view_count long, snapshot_id long"
MOMENTUM = "trending_rank long, previous_rank long, rank_movement long, view_velocity double, trending_observations long"
LATEST = f"id string, region_code string, at long, {MOMENTUM}"
LOGGED = f"id string, region_code string, fetch_timestamp timestamp, {MOMENTUM}, batch_id long"
LATEST_COLUMNS = ["id", "region_code", "fetch_timestamp", "trending_rank", "previous_rank", "rank_movement",
                  "view_velocity", "trending_observations"]
NULL_LAST = 1 << 63


def _rows(frames: Iterable[pd.DataFrame], fields: list[str]) -> list[tuple]:
    """The rows of the frames as tuples, with None for NULL; pandas holds counts next to NULLs exactly up to 2^53."""
    return [tuple(None if pd.isna(v) else v if isinstance(v, str) else int(v) for v in row)
            for frame in frames for row in frame[fields].itertuples(index=False, name=None)]


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object)


class WindowCaptures(StatefulProcessor):
    """Passes on the rows of a market-window's first capture, and takes back those of a capture that no longer is it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getListState("rows", ROW)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        before, new = [tuple(row) for row in self.rows.get()], _rows(rows, ROW_FIELDS)
        self.rows.appendList(new)
        was, now = self._first(before), self._first(before + new)
        changes = [(*row, 1) for row in (new if was == now else before + new) if row[0] == now]
        if was != now:
            changes += [(*row, -1) for row in before if row[0] == was]
        if changes:
            out = _frame(changes, [*ROW_FIELDS, "sign"])
            out.insert(0, "region_code", key[0])
            yield out

    @staticmethod
    def _first(rows: list[tuple]) -> int | None:
        """The snapshot with the earliest time, then the lowest id."""
        return min(((row[2], row[0]) for row in rows), default=(None, None))[1]

    def close(self) -> None:
        pass


class SeriesRows(StatefulProcessor):
    """Keeps the rows of a series in order and tells its last one; without rows left, a row of NULLs."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getListState("rows", SERIES_ROW)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        kept = [tuple(row) for row in self.rows.get()]
        changes = _rows(rows, ["at", "trending_rank", "view_count", "snapshot_id", "sign"])
        kept += [change[:-1] for change in changes if change[-1] > 0]
        for change in changes:
            if change[-1] < 0:
                kept.remove(change[:-1])
        kept.sort(key=lambda row: tuple(NULL_LAST if v is None else v for v in row))
        self.rows.put(kept) if kept else self.rows.clear()
        yield _frame([(*key, *self._latest(kept))], [field.split()[0] for field in LATEST.split(", ")])

    @staticmethod
    def _latest(kept: list[tuple]) -> tuple:
        if not kept:
            return (None,) * 5 + (0,)
        at, rank, views, _ = kept[-1]
        earlier, previous, seen, _ = kept[-2] if len(kept) > 1 else (None,) * 4
        movement = previous - rank if None not in (previous, rank) else None
        hours = (at - earlier) / 3_600_000_000 if earlier is not None else 0
        velocity = (views - seen) / hours if hours > 0 and None not in (views, seen) else None
        return at, rank, previous, movement, velocity, len(kept)

    def close(self) -> None:
        pass


def latest_state_stream(spark: SparkSession, board_stream: DataFrame, out_dir: str, checkpoint: str,
                        hours: int = 6) -> StreamingQuery:
    """Start the job over a stream of ``board_entries`` rows; stops when everything available is done.

    Changed series are logged under ``out_dir``; ``checkpoint`` holds the state.  Sets the session's state
    store to RocksDB, which these operators need.  Rows of one snapshot count as one capture within a
    market-window.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    typed = pr.normalize_observations(board_stream).where("id is not null and fetch_ts is not null").select(
        "region_code", window_start("fetch_ts", hours).alias("window_start"), "snapshot_id", "id",
        F.unix_micros("fetch_ts").alias("at"), "trending_rank", "view_count")
    changes = typed.groupBy("region_code", "window_start").transformWithStateInPandas(
        WindowCaptures(), f"region_code string, {ROW}, sign long", "Append", "None")
    latest = changes.groupBy("id", "region_code").transformWithStateInPandas(SeriesRows(), LATEST, "Append", "None")

    def log(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("fetch_timestamp", F.timestamp_micros("at")).select(*LATEST_COLUMNS)
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_dir}/changes"))

    return (latest.writeStream.outputMode("append").foreachBatch(log).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _newest_fold(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    """The last micro-batch that ``fold_changes`` has summed up, and the table it made; -1 if there is none."""
    if not path_exists(spark, f"{out_dir}/folds"):
        return -1, None
    folds = spark.read.schema("through long, path string").parquet(f"{out_dir}/folds")
    return tuple(folds.agg(F.max(F.struct("through", "path"))).first()[0])


def _newest_rows(spark: SparkSession, out_dir: str, through: int, folded: str | None) -> DataFrame:
    """The newest logged row of every series, with its ``batch_id``, from a fold and the micro-batches after it."""
    rows = spark.createDataFrame([], LOGGED)
    if path_exists(spark, f"{out_dir}/changes"):
        rows = spark.read.schema(LOGGED).parquet(f"{out_dir}/changes").where(F.col("batch_id") > through)
    if folded:
        rows = rows.unionByName(spark.read.schema(LOGGED).parquet(folded))
    others = F.struct(*LATEST_COLUMNS[2:], "batch_id")
    return rows.groupBy("id", "region_code").agg(F.max_by(others, "batch_id").alias("newest")).select("id", "region_code", "newest.*")


def fold_changes(spark: SparkSession, out_dir: str) -> int:
    """Sum the log up in one row per series, so that readers skip older micro-batches; returns the last one summed up.

    Run it now and then between runs of the stream.  Nothing is deleted: readers follow the newest
    complete fold.
    """
    through, folded = _newest_fold(spark, out_dir)
    rows = _newest_rows(spark, out_dir, through, folded)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None or last <= through:
        return through
    path = f"{out_dir}/folded/{last}-{uuid.uuid4().hex}"
    rows.where("trending_observations > 0").write.parquet(path)
    spark.createDataFrame([(last, path)], "through long, path string").coalesce(1).write.mode("append").parquet(f"{out_dir}/folds")
    return last


def current_latest_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept latest state: one row per series that has rows."""
    rows = _newest_rows(spark, out_dir, *_newest_fold(spark, out_dir))
    return rows.where("trending_observations > 0").select(*LATEST_COLUMNS)
