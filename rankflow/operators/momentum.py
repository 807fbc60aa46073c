"""Rank movement reports over the history (one row per board row).

All inputs are the output of :func:`rankflow.operators.prepare.history`, whose
series window already holds ``previous_rank`` and ``rank_movement``; these
operators only filter, aggregate per series, or take a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.frames import top_k_per
from rankflow.operators.prepare import HISTORY_SQL, SERIES


def new_entries(hist: DataFrame) -> DataFrame:
    """Flag each board row that is its series' first appearance (re-entries are not new)."""
    return hist.select(
        "id", "region_code", "fetch_timestamp", "trending_rank",
        (F.col("fetch_timestamp") == F.col("first_seen")).alias("is_new_entry"),
    )


def rank_volatility(hist: DataFrame, min_changes: int = 3) -> DataFrame:
    """Mean absolute rank change per series having at least ``min_changes`` measured moves."""
    out = hist.groupBy(*SERIES).agg(
        F.avg(F.abs("rank_movement")).alias("mean_abs_movement"),
        F.count("rank_movement").alias("changes"),
    )
    return out.where(F.col("changes") >= min_changes).orderBy(
        F.col("mean_abs_movement").desc(), *[F.col(c) for c in SERIES]
    )


def extreme_moves(hist: DataFrame, direction: str = "rise", k: int = 10) -> DataFrame:
    """The ``k`` largest single rises (``direction='rise'``) or falls (``'fall'``)."""
    if direction not in ("rise", "fall"):
        raise ValueError("direction must be 'rise' or 'fall'")
    m = F.col("rank_movement")
    moves = hist.where(m > 0 if direction == "rise" else m < 0)
    order = [m.desc() if direction == "rise" else m.asc(), F.col("id"), F.col("region_code"),
             F.col("fetch_timestamp")]
    return moves.orderBy(*order).limit(k).select(
        "id", "region_code", "fetch_timestamp", "previous_rank", "trending_rank", "rank_movement"
    )


def rising_items(latest: DataFrame, on_date=None, k: int | None = None) -> DataFrame:
    """Series whose latest row improved its rank, by movement then view velocity.

    ``on_date`` keeps only series last seen on that UTC date; ``k`` limits the list.
    """
    rising = latest.where(F.col("rank_movement") > 0)
    if on_date is not None:
        rising = rising.where(F.col("fetch_date") == F.lit(on_date).cast("date"))
    order = [F.col("rank_movement").desc(), F.col("view_velocity").desc_nulls_last(), F.col("id"),
             F.col("region_code")]
    ranked = top_k_per(rising, [], order, k)
    return ranked.select(
        "position", "id", "region_code", "fetch_timestamp", "trending_rank", "rank_movement", "view_velocity"
    )


def market_snapshots(hist: DataFrame) -> DataFrame:
    """Each market's distinct capture times numbered 1, 2, ... in time order.

    A market holds one snapshot per six-hour window, so this window partition
    grows with the covered time span, not with the data volume.
    """
    snaps = hist.select("region_code", "fetch_timestamp").distinct()
    w = Window.partitionBy("region_code").orderBy("fetch_timestamp")
    return snaps.select(
        "region_code", "fetch_timestamp",
        F.row_number().over(w).alias("snapshot_index"),
        F.lag("fetch_timestamp").over(w).alias("previous_at"),
        F.lead("fetch_timestamp").over(w).alias("next_at"),
    )


def presence(hist: DataFrame) -> DataFrame:
    """One row per series and market snapshot it appears in, with its neighbouring snapshots.

    ``previous_index`` / ``next_index`` are the indexes of the series' previous and
    next appearances in that market (NULL at its ends).
    """
    snaps = market_snapshots(hist)
    seen = hist.select("id", "region_code", "fetch_timestamp").distinct().join(
        snaps, ["region_code", "fetch_timestamp"]
    )
    w = Window.partitionBy(*SERIES).orderBy("snapshot_index")
    return seen.select(
        "*",
        F.lag("snapshot_index").over(w).alias("previous_index"),
        F.lead("snapshot_index").over(w).alias("next_index"),
    )


def item_timeline(hist: DataFrame, video_id: str) -> DataFrame:
    """One video's rank path in every market, with its drop-outs and re-entries.

    Events: ``entry`` (series' first row), ``re-entry`` (absent from the market's
    previous snapshot), ``stay``; plus a ``drop`` row with NULL rank at each market
    snapshot that directly follows one of its rows but lacks it.
    """
    snaps = market_snapshots(hist)
    rows = hist.where(F.col("id") == F.lit(video_id)).groupBy("region_code", "fetch_timestamp").agg(
        F.min("trending_rank").alias("trending_rank")
    ).join(snaps, ["region_code", "fetch_timestamp"])
    w = Window.partitionBy("region_code").orderBy("snapshot_index")
    rows = rows.select(
        "*",
        F.lag("snapshot_index").over(w).alias("_prev"),
        F.lead("snapshot_index").over(w).alias("_next"),
    )
    on_board = rows.select(
        "region_code", "fetch_timestamp", "trending_rank",
        F.when(F.col("_prev").isNull(), "entry")
        .when(F.col("_prev") < F.col("snapshot_index") - 1, "re-entry")
        .otherwise("stay").alias("event"),
    )
    drops = rows.where(
        F.col("next_at").isNotNull() & (F.col("_next").isNull() | (F.col("_next") > F.col("snapshot_index") + 1))
    ).select(
        "region_code", F.col("next_at").alias("fetch_timestamp"),
        F.lit(None).cast("long").alias("trending_rank"), F.lit("drop").alias("event"),
    )
    return on_board.unionByName(drops)


def board_transitions(hist: DataFrame, expected_gap_hours: float = 12.0) -> DataFrame:
    """Churn between consecutive snapshots of each market.

    Ids compare as sets.  For snapshot ``i`` and a series with previous appearance
    ``p`` and next appearance ``n``: it stayed when ``p = i - 1``, re-entered when
    ``p < i - 1``, is a first entry when ``p`` is NULL (and ``i > 1``); it drops at
    ``i + 1`` when ``n`` is NULL or ``n > i + 1`` and snapshot ``i + 1`` exists.
    The first snapshot of a market yields no row.
    """
    snaps = market_snapshots(hist)
    seen = presence(hist)
    i, p, n = F.col("snapshot_index"), F.col("previous_index"), F.col("next_index")
    arrivals = seen.groupBy("region_code", "snapshot_index").agg(
        F.count(F.lit(1)).alias("current_size"),
        F.count_if(p == i - 1).alias("stayed"),
        F.count_if(p.isNotNull() & (p < i - 1)).alias("reentered"),
        F.count_if(p.isNull()).alias("first_entries"),
        F.sort_array(F.collect_list(F.when(p.isNotNull() & (p < i - 1), F.col("id")))).alias("reentered_ids"),
    )
    departures = seen.where(F.col("next_at").isNotNull() & (n.isNull() | (n > i + 1))).groupBy(
        "region_code", (i + 1).alias("snapshot_index")
    ).agg(
        F.count(F.lit(1)).alias("dropped"),
        F.sort_array(F.collect_list("id")).alias("dropped_ids"),
    )
    sizes = arrivals.select("region_code", (F.col("snapshot_index") + 1).alias("snapshot_index"),
                            F.col("current_size").alias("previous_size"))
    out = (
        snaps.where(F.col("snapshot_index") > 1)
        .join(arrivals, ["region_code", "snapshot_index"], "left")
        .join(departures, ["region_code", "snapshot_index"], "left")
        .join(sizes, ["region_code", "snapshot_index"], "left")
    )
    gap = (F.unix_micros("fetch_timestamp") - F.unix_micros("previous_at")) / 3.6e9
    return out.select(
        "region_code",
        "previous_at",
        F.col("fetch_timestamp").alias("current_at"),
        gap.alias("gap_hours"),
        (gap <= expected_gap_hours).alias("gap_ok"),
        F.coalesce("previous_size", F.lit(0)).cast("long").alias("previous_size"),
        F.coalesce("current_size", F.lit(0)).cast("long").alias("current_size"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
        (F.coalesce("current_size", F.lit(0)) - F.coalesce("stayed", F.lit(0))).cast("long").alias("entered"),
        F.coalesce("stayed", F.lit(0)).cast("long").alias("stayed"),
        F.coalesce("reentered", F.lit(0)).cast("long").alias("reentered"),
        F.coalesce("first_entries", F.lit(0)).cast("long").alias("first_entries"),
        F.coalesce("dropped_ids", F.array().cast("array<string>")).alias("dropped_ids"),
        F.coalesce("reentered_ids", F.array().cast("array<string>")).alias("reentered_ids"),
    )


# DuckDB statements of the reports above over the same archive tables; the test
# suite runs them as independent oracles (see rankflow.operators.prepare.HISTORY_SQL).

RISING_ITEMS_SQL = HISTORY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rank_movement DESC, view_velocity DESC NULLS LAST, id, region_code) AS INT)
         AS position, id, region_code, fetch_timestamp, trending_rank, rank_movement, view_velocity
FROM hist WHERE is_series_last AND rank_movement > 0
"""

RANK_VOLATILITY_SQL = HISTORY_SQL + """
SELECT id, region_code, avg(abs(rank_movement)) AS mean_abs_movement, count(rank_movement) AS changes
FROM hist GROUP BY id, region_code HAVING count(rank_movement) >= 3
"""

EXTREME_RISES_SQL = HISTORY_SQL + """
SELECT id, region_code, fetch_timestamp, previous_rank, trending_rank, rank_movement
FROM hist WHERE rank_movement > 0 ORDER BY rank_movement DESC, id, region_code, fetch_timestamp LIMIT 10
"""

NEW_ENTRIES_SQL = HISTORY_SQL + """
SELECT id, region_code, fetch_timestamp, trending_rank, fetch_timestamp = first_seen AS is_new_entry FROM hist
"""

BOARD_TRANSITIONS_SQL = HISTORY_SQL + """
, snaps AS (
  SELECT region_code, fetch_timestamp AS ts, row_number() OVER (PARTITION BY region_code ORDER BY fetch_timestamp) AS i
  FROM (SELECT DISTINCT region_code, fetch_timestamp FROM hist)),
members AS (
  SELECT DISTINCT h.region_code, s.i, h.id FROM hist h
  JOIN snaps s ON h.region_code = s.region_code AND h.fetch_timestamp = s.ts),
firstseen AS (SELECT region_code, id, min(i) AS fi FROM members GROUP BY ALL),
pairs AS (
  SELECT c.region_code, p.ts AS previous_at, c.ts AS current_at, c.i
  FROM snaps c JOIN snaps p ON p.region_code = c.region_code AND p.i = c.i - 1),
tagged AS (
  SELECT pr.region_code, pr.i, m.id, bool_or(m.i = pr.i - 1) AS in_prev, bool_or(m.i = pr.i) AS in_cur
  FROM pairs pr JOIN members m ON m.region_code = pr.region_code AND m.i IN (pr.i - 1, pr.i)
  GROUP BY ALL)
SELECT pr.region_code, pr.previous_at, pr.current_at,
  (epoch_us(pr.current_at) - epoch_us(pr.previous_at)) / 3600000000.0 AS gap_hours,
  (epoch_us(pr.current_at) - epoch_us(pr.previous_at)) / 3600000000.0 <= 12 AS gap_ok,
  count(*) FILTER (WHERE in_prev) AS previous_size,
  count(*) FILTER (WHERE in_cur) AS current_size,
  count(*) FILTER (WHERE in_prev AND NOT in_cur) AS dropped,
  count(*) FILTER (WHERE in_cur AND NOT in_prev) AS entered,
  count(*) FILTER (WHERE in_prev AND in_cur) AS stayed,
  count(*) FILTER (WHERE in_cur AND NOT in_prev AND f.fi < t.i) AS reentered,
  count(*) FILTER (WHERE in_cur AND NOT in_prev AND f.fi = t.i) AS first_entries,
  coalesce(list_sort(list(t.id) FILTER (WHERE in_prev AND NOT in_cur)), []) AS dropped_ids,
  coalesce(list_sort(list(t.id) FILTER (WHERE in_cur AND NOT in_prev AND f.fi < t.i)), []) AS reentered_ids
FROM pairs pr JOIN tagged t ON t.region_code = pr.region_code AND t.i = pr.i
LEFT JOIN firstseen f ON f.region_code = t.region_code AND f.id = t.id
GROUP BY pr.region_code, pr.previous_at, pr.current_at
"""

# The busiest video (most board rows, then smallest id) is the one shown by default.
ITEM_TIMELINE_SQL = HISTORY_SQL + """
, pick AS (SELECT id FROM hist GROUP BY id ORDER BY count(*) DESC, id LIMIT 1),
snaps AS (
  SELECT region_code, fetch_timestamp AS ts,
    row_number() OVER (PARTITION BY region_code ORDER BY fetch_timestamp) AS i,
    lead(fetch_timestamp) OVER (PARTITION BY region_code ORDER BY fetch_timestamp) AS next_at
  FROM (SELECT DISTINCT region_code, fetch_timestamp FROM hist)),
mine AS (SELECT region_code, fetch_timestamp, min(trending_rank) AS trending_rank FROM hist
         WHERE id = (SELECT id FROM pick) GROUP BY 1, 2),
j AS (SELECT m.*, s.i, s.next_at,
        lag(s.i) OVER (PARTITION BY m.region_code ORDER BY s.i) AS p,
        lead(s.i) OVER (PARTITION BY m.region_code ORDER BY s.i) AS n
      FROM mine m JOIN snaps s ON s.region_code = m.region_code AND s.ts = m.fetch_timestamp)
SELECT region_code, fetch_timestamp, trending_rank,
  CASE WHEN p IS NULL THEN 'entry' WHEN p < i - 1 THEN 're-entry' ELSE 'stay' END AS event FROM j
UNION ALL
SELECT region_code, next_at, CAST(NULL AS BIGINT), 'drop' FROM j WHERE next_at IS NOT NULL AND (n IS NULL OR n > i + 1)
"""
