"""Exact, interpolated quantiles that never gather a whole group in one task.

Spark's ``percentile`` keeps a value-to-count map of each group in one task.  Here the
distinct values of all groups are counted, sorted once over the cluster, and numbered
by running totals inside each sorted partition plus the totals of the partitions
before it.  The wanted order statistics are then picked by an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.frames import sorted_once


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float], *, count_name: str | None = None
) -> DataFrame:
    """One row per group of ``keys`` having a non-NULL ``value``; equal to ``percentile(value, q)``.

    Columns: the keys, optionally ``count_name`` (count of non-NULL values) and one
    double column per entry of ``quantiles`` (name -> probability in [0, 1]).
    Groups without any non-NULL value are absent; join back with ``left`` to keep them.
    """
    group = [f"_k{i}" for i in range(len(keys))]
    values = df.select(*[F.col(k).alias(g) for k, g in zip(keys, group, strict=True)], F.col(value).cast("double").alias("_v"))
    counts = values.where(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ordered = sorted_once(counts, [*group, "_v"])
    # Per group, one row for each partition that holds some of it.
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*group, "_pid").agg(F.sum("_c").alias("_size")).select(
        *[F.col(g).alias(f"{g}_") for g in group], F.col("_pid").alias("_part"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("_n"))
    same = F.col("_pid") == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_"))
    inside = Window.partitionBy("_pid", *group).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumn("_upto", F.sum("_c").over(inside)).join(parts, same).withColumn(
        "_upto", F.col("_upto") + F.col("_before"))

    def at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_upto") - F.col("_c")) & (position < F.col("_upto")), F.col("_v")))

    named, out = [], []
    for i, (name, q) in enumerate(quantiles.items()):
        place = F.lit(float(q)) * (F.col("_n") - 1)
        named += [at(F.floor(place)).alias(f"_lo{i}"), at(F.ceil(place)).alias(f"_hi{i}")]
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        place = F.lit(float(q)) * (F.col("_n") - 1)
        mixed = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        out.append(F.when(low == high, low).otherwise(mixed).alias(name))
    found = placed.groupBy(*group).agg(F.max("_n").alias("_n"), *named).where("_n is not null")
    total = [F.col("_n").alias(count_name)] if count_name else []
    return found.select(*[F.col(g).alias(k) for k, g in zip(keys, group, strict=True)], *total, *out)


def exact_medians(df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], rows_name: str) -> DataFrame:
    """One row per group of ``keys``: its rows as ``rows_name`` and the median of each column.

    ``medians`` maps output names to columns of ``df``; a column without values in a group has a
    NULL median there.  All columns share one sort, so ``df`` is computed once.  Without keys
    there is one row, with NULLs if ``df`` is empty.
    """
    cells = {rows_name: F.lit(0.0), **{name: F.col(column).cast("double") for name, column in medians.items()}}
    cell = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), value.alias("_value")) for name, value in cells.items()]))
    long = df.select(*keys, cell.alias("_cell")).select(*keys, "_cell.*")
    found = exact_quantiles(long, [*keys, "_name"], "_value", {"_median": 0.5}, count_name="_count")

    def of(name: str, column: str) -> Column:
        return F.max(F.when(F.col("_name") == name, F.col(column))).alias(name)

    return found.groupBy(*keys).agg(of(rows_name, "_count"), *[of(name, "_median") for name in medians])
