"""Column rules and distributed helpers against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.functions import exact_medians, exact_quantiles, integral_long, parse_iso_timestamp, safe_ratio, window_start
from rankflow.functions.frames import global_position, side_by_side
from rankflow.functions.ranks import average_ranks


def test_integral_text(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("x",), ("12.5",), (" 7 ",), ("",), (None,), ("-3",)], "v string")
    assert [r[0] for r in df.select(integral_long("v")).collect()] == [12, 12, None, None, 7, None, None, -3]


def test_iso_timestamps(spark):
    df = spark.createDataFrame([("2026-03-02T06:05:17.190164+00:00",), ("2026-03-02T06:13:10.672Z",),
                                ("2026-03-04T00:04:59+00:00",), ("",), ("2026-03-14 18:08 UTC?",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(parse_iso_timestamp("v")).collect()]
    assert got[:3] == [dt.datetime(2026, 3, 2, 6, 5, 17, 190164), dt.datetime(2026, 3, 2, 6, 13, 10, 672000),
                       dt.datetime(2026, 3, 4, 0, 4, 59)]
    assert got[3:] == [None, None, None]


def test_window_start_and_ratio(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 17, 59), 0), (dt.datetime(2026, 3, 2, 18, 0), 4)],
                               "t timestamp, d int")
    rows = df.select(window_start("t").alias("w"), safe_ratio(F.lit(2), "d").alias("r")).collect()
    assert [r.w.hour for r in rows] == [12, 18]
    assert [r.r for r in rows] == [None, 0.5]


@pytest.fixture()
def uneven_sorts(spark):
    """Sorts into many partitions whose borders differ from run to run."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7",
                "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_positions_have_no_gaps_over_many_partitions(spark, uneven_sorts):
    df = spark.range(0, 20_000, 1, 9).select((F.col("id") * 7919 % 20_011).alias("k"), F.lit("x").alias("_other"))
    rows = global_position(df, [F.col("k").desc()]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 20_001))
    assert all(a.k > b.k for a, b in zip(rows, rows[1:]))


def test_exact_quantiles_of_a_group_over_many_partitions(spark, uneven_sorts):
    df = spark.range(30_000).select(F.when(F.col("id") % 3 > 0, "hot").alias("g"), (F.col("id") * 31 % 9_973).alias("v"))
    got = sorted(map(str, exact_quantiles(df, ["g"], "v", {"a": 0.1, "b": 0.5, "c": 1.0}, count_name="n").collect()))
    want = df.groupBy("g").agg(F.count("v").alias("n"), *[F.percentile("v", q).alias(c) for c, q in (("a", 0.1), ("b", 0.5), ("c", 1.0))])
    assert got == sorted(map(str, want.collect()))
    assert exact_quantiles(df.limit(0), [], "v", {"a": 0.5}).count() == 0


def test_medians_of_several_columns_at_once(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 4, 2.0), ("b", None, None), (None, 3, 5.0), (None, 3, 6.0)], "g string, x int, y double")
    got = {r.g: (r.n, r.mx, r.my) for r in exact_medians(df, ["g"], {"mx": "x", "my": "y"}, "n").collect()}
    assert got == {"a": (2, 2.5, 2.0), "b": (1, None, None), None: (2, 3.0, 5.5)}
    assert [tuple(r) for r in exact_medians(df.limit(0), [], {"mx": "x"}, "n").collect()] == [(None, None)]


def test_exact_quantiles_with_ties_and_nulls(spark):
    rng = random.Random(7)
    # Values with repeats (5.0) and missing ones (None), so ties and NULLs both occur.
    data = [(g, rng.choice([rng.random() * 100, 5.0, None])) for g in ("a", "b", "c") for _ in range(300)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: (r.q1, r.med, r.n) for r in exact_quantiles(
        df, ["g"], "v", {"q1": 0.25, "med": 0.5}, count_name="n").collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in data if k == g and v is not None])
        assert got[g][2] == len(vals)
        assert got[g][0] == pytest.approx(np.percentile(vals, 25))
        assert got[g][1] == pytest.approx(np.percentile(vals, 50))


def test_average_ranks_match_brute_force(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(3)
    got = {r.x: r.rank for r in average_ranks(df, "x", "rank").collect()}
    srt = sorted(values)
    for v in set(values):
        positions = [i + 1 for i, s in enumerate(srt) if s == v]
        assert got[v] == pytest.approx(sum(positions) / len(positions))


def test_global_position_is_total_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k")).repartition(7)
    rows = global_position(df, [F.col("k")]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 501))
    assert all(r.position == r.k + 1 for r in rows)


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def count(n: int) -> int:
        both.wait()  # breaks unless two jobs run at once
        return spark.range(n).count()

    assert side_by_side(spark, count, [3, 1, 2, 5], at_once=2) == [3, 1, 2, 5]
    assert side_by_side(spark, count, []) == []
