"""Distributed ranking over a whole column without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.frames import sorted_once


def average_ranks(df: DataFrame, column: str, name: str) -> DataFrame:
    """Map each distinct non-NULL value of ``column`` to its 1-based average rank over ``df``.

    Tied values share the mean of the ranks they span: ``rows before + (ties + 1) / 2``.
    Distinct values are range-partitioned and sorted by Spark; a running count
    inside each sorted partition plus that partition's offset (from one row per
    partition) gives the rows before each value, so no task sees the whole column.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ordered = sorted_once(counts, [column])
    within = ordered.withColumn(
        "_upto", F.sum("_c").over(Window.partitionBy("_pid").orderBy(column).rowsBetween(Window.unboundedPreceding, 0))
    )
    sizes = ordered.groupBy("_pid").agg(F.sum("_c").alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    ranked = within.join(F.broadcast(offsets), "_pid")
    return ranked.select(
        column,
        (F.col("_offset") + F.col("_upto") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias(name),
    )
