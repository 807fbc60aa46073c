"""The current board and its headline figures.

The current board is the latest state of every series last seen on the newest
UTC date whose latest rows cover every market (else the newest date).  All
figures are small aggregates over it; single-row results are combined with
cross joins of one-row frames, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions import pearson, share
from rankflow.functions.frames import top_k_per
from rankflow.operators.prepare import HISTORY_SQL


def current_board(latest: DataFrame, markets: list[str] | None = None) -> DataFrame:
    """Latest-state rows of the newest date on which all markets appear, else of the newest date.

    ``markets`` defaults to every market present in ``latest``.
    """
    per_date = latest.groupBy("fetch_date").agg(F.collect_set("region_code").alias("_present"))
    if markets is None:
        expected = latest.agg(F.collect_set("region_code").alias("_expected"))
    else:
        expected = latest.sparkSession.range(1).select(
            F.array(*[F.lit(m) for m in markets]).alias("_expected"))
    # One row per date with data, each holding at most the market list.
    chosen = per_date.crossJoin(expected).agg(
        F.coalesce(
            F.max(F.when(F.size(F.array_except("_expected", "_present")) == 0, F.col("fetch_date"))),
            F.max("fetch_date"),
        ).alias("_board_date")
    )
    return latest.join(chosen, F.col("fetch_date") == F.col("_board_date"), "left_semi")


def _first_by(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """One-row frame holding ``value`` of the first row by ``order`` (NULL when empty)."""
    first = df.orderBy(*order).limit(1).select(F.col(value).alias(name))
    return df.sparkSession.range(1).join(first, how="left").select(name)


def pulse_kpis(cur: DataFrame) -> DataFrame:
    """States, rising, new and returning items, markets, rising percent, top riser, leading category."""
    counts = cur.agg(
        F.count(F.lit(1)).alias("states"),
        F.count_if(F.col("rank_movement") > 0).alias("rising"),
        F.count_if(F.col("trending_observations") <= 1).alias("new_items"),
        F.countDistinct("region_code").alias("markets"),
    ).select(
        "states", "rising", "new_items", (F.col("states") - F.col("new_items")).alias("returning"), "markets",
        F.coalesce(share("rising", "states", 100.0), F.lit(0.0)).alias("rising_pct"),
    )
    riser = _first_by(cur.where(F.col("rank_movement") > 0),
                      [F.col("rank_movement").desc(), F.col("view_velocity").desc_nulls_last(), F.col("id")],
                      "id", "top_riser")
    cats = cur.where(F.col("category_name").isNotNull()).groupBy("category_name").count()
    leading = _first_by(cats, [F.col("count").desc(), F.col("category_name")], "category_name", "leading_category")
    return counts.crossJoin(riser).crossJoin(leading)


def leaderboard(cur: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` current items across markets by rank, then view velocity."""
    order = [F.col("trending_rank").asc_nulls_last(), F.col("view_velocity").desc_nulls_last(), F.col("id"),
             F.col("region_code")]
    return top_k_per(cur, [], order, k).select("position", "id", "region_code", "trending_rank", "view_velocity")


def current_category_mix(cur: DataFrame, k: int = 8) -> DataFrame:
    """Largest categories on the current board by series; NULL counts as ``Unknown``."""
    mix = cur.groupBy(F.coalesce("category_name", F.lit("Unknown")).alias("category")).agg(
        F.count(F.lit(1)).alias("states")
    )
    return mix.orderBy(F.col("states").desc(), F.col("category")).limit(k)


def momentum_kpis(cur: DataFrame) -> DataFrame:
    """Rising count, fastest climb, median move, top velocity and the two leaders."""
    stats = cur.agg(
        F.count_if(F.col("rank_movement") > 0).alias("rising"),
        F.coalesce(F.max(F.when(F.col("rank_movement") > 0, F.col("rank_movement"))), F.lit(0)).alias(
            "fastest_climb"),
        F.median("rank_movement").alias("median_move"),
        F.max("view_velocity").alias("top_velocity"),
    )
    climb = _first_by(cur.where(F.col("rank_movement") > 0), [F.col("rank_movement").desc(), F.col("id")],
                      "id", "climb_leader")
    velocity = _first_by(cur.where(F.col("view_velocity").isNotNull()),
                         [F.col("view_velocity").desc(), F.col("id")], "id", "velocity_leader")
    out = stats.crossJoin(climb).crossJoin(velocity)
    return out.withColumn(
        "same_leader",
        F.coalesce(F.col("climb_leader").isNotNull() & F.col("velocity_leader").isNotNull()
                   & (F.col("climb_leader") == F.col("velocity_leader")), F.lit(False)),
    )


def top_climbers(cur: DataFrame, k: int = 6) -> DataFrame:
    """Largest movements of any sign, with the rank each item came from."""
    order = [F.col("rank_movement").desc(), F.col("view_velocity").desc_nulls_last(), F.col("id"),
             F.col("region_code")]
    top = top_k_per(cur.where(F.col("rank_movement").isNotNull()), [], order, k)
    return top.select("position", "id", "region_code", "trending_rank",
                      (F.col("trending_rank") + F.col("rank_movement")).alias("previous_rank"), "rank_movement")


def biggest_movers(cur: DataFrame, up: int = 3, down: int = 2) -> DataFrame:
    """The ``up`` strongest risers and ``down`` strongest fallers; a series in both appears once."""
    moved = cur.where(F.col("rank_movement").isNotNull() & (F.col("rank_movement") != 0))
    risers = moved.orderBy(F.col("rank_movement").desc(), "id", "region_code").limit(up)
    fallers = moved.orderBy(F.col("rank_movement").asc(), "id", "region_code").limit(down)
    both = risers.unionByName(fallers).dropDuplicates(["id", "region_code"])
    return both.select("id", "region_code", "trending_rank", "rank_movement",
                       F.when(F.col("rank_movement") > 0, "up").otherwise("down").alias("direction"))


def velocity_rank_correlation(cur: DataFrame, min_pairs: int = 3, weak: float = 0.2) -> DataFrame:
    """Pearson r of view velocity with rank over complete pairs, and a reading of it."""
    pairs = cur.where(F.col("view_velocity").isNotNull() & F.col("trending_rank").isNotNull())
    out = pairs.agg(F.count(F.lit(1)).alias("pairs"), pearson("view_velocity", "trending_rank").alias("_r"))
    r = F.when(F.col("pairs") >= min_pairs, F.col("_r"))
    out = out.select("pairs", r.alias("r"))
    reading = (F.when(F.abs("r") < weak, "little").when(F.col("r") >= weak, "positive")
               .when(F.col("r") <= -weak, "negative"))
    return out.withColumn("reading", reading)


# DuckDB statements of the board reports, used by the test suite as oracles.
CURRENT_BOARD_CTE = HISTORY_SQL + """
, latest AS (SELECT * FROM hist WHERE is_series_last),
per_date AS (SELECT fetch_date, count(DISTINCT region_code) AS c FROM latest GROUP BY 1),
chosen AS (SELECT coalesce(max(fetch_date) FILTER (WHERE c = (SELECT count(DISTINCT region_code) FROM latest)),
                           max(fetch_date)) AS d FROM per_date),
cur AS (SELECT * FROM latest WHERE fetch_date = (SELECT d FROM chosen))
"""

CURRENT_BOARD_SQL = CURRENT_BOARD_CTE + """
SELECT id, region_code, fetch_timestamp, trending_rank, rank_movement, view_velocity,
  CAST(trending_observations AS BIGINT) AS trending_observations FROM cur
"""

PULSE_KPIS_SQL = CURRENT_BOARD_CTE + """
SELECT count(*) AS states, count(*) FILTER (WHERE rank_movement > 0) AS rising,
  count(*) FILTER (WHERE trending_observations <= 1) AS new_items,
  count(*) - count(*) FILTER (WHERE trending_observations <= 1) AS returning,
  count(DISTINCT region_code) AS markets,
  coalesce(count(*) FILTER (WHERE rank_movement > 0) * 100.0 / nullif(count(*), 0), 0.0) AS rising_pct,
  (SELECT id FROM cur WHERE rank_movement > 0 ORDER BY rank_movement DESC, view_velocity DESC NULLS LAST, id LIMIT 1)
    AS top_riser,
  (SELECT category_name FROM cur WHERE category_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AS leading_category
FROM cur
"""

LEADERBOARD_SQL = CURRENT_BOARD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY trending_rank NULLS LAST, view_velocity DESC NULLS LAST, id, region_code) AS INT)
  AS position, id, region_code, trending_rank, view_velocity FROM cur ORDER BY position LIMIT 10
"""

CURRENT_CATEGORY_MIX_SQL = CURRENT_BOARD_CTE + """
SELECT coalesce(category_name, 'Unknown') AS category, count(*) AS states FROM cur GROUP BY 1
ORDER BY states DESC, category LIMIT 8
"""

MOMENTUM_KPIS_SQL = CURRENT_BOARD_CTE + """
, k AS (SELECT count(*) FILTER (WHERE rank_movement > 0) AS rising,
          coalesce(max(rank_movement) FILTER (WHERE rank_movement > 0), 0) AS fastest_climb,
          quantile_cont(rank_movement, 0.5) AS median_move, max(view_velocity) AS top_velocity,
          (SELECT id FROM cur WHERE rank_movement > 0 ORDER BY rank_movement DESC, id LIMIT 1) AS climb_leader,
          (SELECT id FROM cur WHERE view_velocity IS NOT NULL ORDER BY view_velocity DESC, id LIMIT 1) AS velocity_leader
        FROM cur)
SELECT *, coalesce(climb_leader IS NOT NULL AND velocity_leader IS NOT NULL AND climb_leader = velocity_leader, false)
  AS same_leader FROM k
"""

TOP_CLIMBERS_SQL = CURRENT_BOARD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rank_movement DESC, view_velocity DESC NULLS LAST, id, region_code) AS INT)
  AS position, id, region_code, trending_rank, trending_rank + rank_movement AS previous_rank, rank_movement
FROM cur WHERE rank_movement IS NOT NULL ORDER BY position LIMIT 6
"""

BIGGEST_MOVERS_SQL = CURRENT_BOARD_CTE + """
, mv AS (SELECT * FROM cur WHERE rank_movement IS NOT NULL AND rank_movement <> 0),
pick AS ((SELECT * FROM mv ORDER BY rank_movement DESC, id, region_code LIMIT 3)
         UNION (SELECT * FROM mv ORDER BY rank_movement ASC, id, region_code LIMIT 2))
SELECT DISTINCT id, region_code, trending_rank, rank_movement,
  CASE WHEN rank_movement > 0 THEN 'up' ELSE 'down' END AS direction FROM pick
"""

VELOCITY_RANK_CORRELATION_SQL = CURRENT_BOARD_CTE + """
, p AS (SELECT * FROM cur WHERE view_velocity IS NOT NULL AND trending_rank IS NOT NULL),
r AS (SELECT count(*) AS pairs,
        CASE WHEN count(*) >= 3 AND stddev_samp(view_velocity) > 0 AND stddev_samp(trending_rank) > 0
             THEN covar_samp(view_velocity, trending_rank) / (stddev_samp(view_velocity) * stddev_samp(trending_rank))
        END AS r FROM p)
SELECT pairs, r, CASE WHEN abs(r) < 0.2 THEN 'little' WHEN r >= 0.2 THEN 'positive' WHEN r <= -0.2 THEN 'negative' END
  AS reading FROM r
"""
