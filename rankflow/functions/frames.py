"""Small DataFrame patterns that many operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.sources.tables import work_dir


def top_k_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
              position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` by ``order``, numbered 1..k.

    With ``keys`` empty this is a global top-k; Spark plans it as a
    ``TakeOrderedAndProject``-style limit when ``k`` is set.  ``k=None`` keeps all
    rows and only numbers them.
    """
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(position, F.row_number().over(w))
        return out.where(F.col(position) <= k) if k is not None else out
    if k is None:
        return global_position(df, order, position)
    # At most k rows reach the single numbering task.
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(position, F.row_number().over(w))


def side_by_side(spark: SparkSession, job: Callable[[Any], Any], items: Iterable[Any], at_once: int = 4) -> list:
    """``job`` of each item, in order; a few run at once, so that one uses the cores while another waits for its last tasks."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into the shared folder and read from there, however often it is used."""
    target = work_dir(df.sparkSession, purpose)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def sorted_once(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted by Spark and written once, with each row's ``_pid`` (sorted partition) and ``_idx`` in it.

    Spark may cut the same sort differently each time it runs, so whatever is counted
    per partition and whatever uses the counts must read this one copy.
    """
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the lower 33 bits count within a partition
    return written_once(df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), index.alias("_idx")), "sorted")


def global_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one partition.

    A row's position is its index in its sorted partition plus the sizes of the
    partitions before it (one row per partition).
    """
    ordered = sorted_once(df, order)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size")).select(
        "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(position, (F.col("_offset") + F.col("_idx") + 1).cast("int")).drop(
        "_pid", "_idx", "_offset"
    )


def dense_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Dense rank of ``order`` within each group of ``keys``."""
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order)))


def fill_calendar(counts: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Zero-fill ``value_cols`` for every date between each group's own first and last date.

    ``counts`` holds one row per group and date that has data.  The calendar is
    generated per group with ``sequence`` (bounded by that group's date span) and
    left-joined to the counts on the group keys and date.
    """
    spans = counts.groupBy(*keys).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    calendar = spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias(date_col))
    filled = calendar.join(counts, [*keys, date_col], "left")
    return filled.select(*keys, date_col, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in value_cols])
