"""From raw board rows to the typed, momentum-annotated history.

``normalize_observations`` types every raw row.  ``board_rows`` keeps the rows
that analyses use: a known item id, a parseable capture time, and only the
first capture of each market and six-hour UTC window (later captures and
replays of a window are skipped whole, as the collector would have done).
``with_momentum`` adds, in one window pass per series ``(id, region_code)``,
rank movement, counter velocities, acceleration, engagement and tenure.

The history built by ``history`` is what nearly every report starts from; it is
shuffled once on the series key and every per-series column (previous values,
first/last flags per day and overall) comes from that single sorted pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions import (
    hours_between,
    integral_long,
    parse_iso_timestamp,
    safe_ratio,
    utc_date,
    window_start,
)

SERIES = ["id", "region_code"]

NORMALIZED_COLUMNS = [
    "snapshot_id", "id", "region_code", "fetch_ts", "fetch_day", "trending_rank", "view_count",
    "like_count", "comment_count", "channel_subscriber_count", "video_title", "channel_id",
    "category_name", "schema_version",
]


def normalize_observations(raw: DataFrame, *further: Column) -> DataFrame:
    """Type raw board rows; no row is dropped and unparseable values become NULL.

    Adds, beyond the published columns, the raw capture text, the channel name and
    view/video counters, and the landing time, which later operators need, and any
    ``further`` columns of the raw rows.
    """
    ts = parse_iso_timestamp("fetch_timestamp")
    return raw.select(
        "snapshot_id",
        "id",
        "region_code",
        ts.alias("fetch_ts"),
        utc_date(ts).alias("fetch_day"),
        integral_long("trending_rank").alias("trending_rank"),
        integral_long(F.col("statistics.viewCount")).alias("view_count"),
        integral_long(F.col("statistics.likeCount")).alias("like_count"),
        integral_long(F.col("statistics.commentCount")).alias("comment_count"),
        integral_long("channel_subscriber_count").alias("channel_subscriber_count"),
        F.col("snippet.title").alias("video_title"),
        F.col("snippet.channelId").alias("channel_id"),
        "category_name",
        F.coalesce(F.col("schema_version"), F.lit("legacy")).alias("schema_version"),
        F.col("fetch_timestamp").alias("fetch_timestamp_text"),
        "channel_name",
        integral_long("channel_view_count").alias("channel_view_count"),
        integral_long("channel_video_count").alias("channel_video_count"),
        "landed_at",
        *further,
    )


def unparseable_timestamps(obs: DataFrame) -> DataFrame:
    """One row: rows whose capture time is blank or not ISO 8601."""
    return obs.agg(F.count_if(F.col("fetch_ts").isNull()).alias("unparseable_timestamps"))


def capture_windows(obs: DataFrame, hours: int = 6) -> DataFrame:
    """One row per captured snapshot with its time, window and order in the window.

    Snapshot time is the earliest parsed capture time of its rows.  Per market and
    ``hours``-wide UTC window the earliest snapshot wins, ties by lowest id; a
    window holds at most a handful of captures, so its window function stays small.
    """
    snaps = obs.where(F.col("fetch_ts").isNotNull()).groupBy("snapshot_id", "region_code").agg(
        F.min("fetch_ts").alias("captured_at")
    )
    return rank_captures(snaps, hours)


def rank_captures(snaps: DataFrame, hours: int = 6) -> DataFrame:
    """Order captures (``snapshot_id``, ``region_code``, ``captured_at``) within their market-window."""
    snaps = snaps.withColumn("window_start", window_start("captured_at", hours))
    w = Window.partitionBy("region_code", "window_start").orderBy("captured_at", "snapshot_id")
    return snaps.withColumn("rank_in_window", F.row_number().over(w)).withColumn(
        "kept", F.col("rank_in_window") == 1
    )


def board_rows(obs: DataFrame, hours: int = 6, captures: DataFrame | None = None) -> DataFrame:
    """Rows with an id and a parseable time, from the first capture of each market-window.

    Exact repeats inside a kept snapshot stay.  The kept-snapshot list has one row
    per capture (about a hundredth of the rows); Spark broadcasts it when its
    measured size allows and otherwise shuffles it, so no size is assumed here.
    ``captures`` (as from ``rank_captures``) decides the winners when ``obs`` holds
    only part of the data, e.g. some series of an incremental update.
    """
    valid = obs.where(F.col("id").isNotNull() & F.col("fetch_ts").isNotNull())
    ranked = capture_windows(valid, hours) if captures is None else captures
    kept = ranked.where("kept").select("snapshot_id", "region_code", "window_start")
    return valid.join(kept, ["snapshot_id", "region_code"], "inner").withColumnRenamed(
        "fetch_ts", "fetch_timestamp"
    ).withColumnRenamed("fetch_day", "fetch_date")


def series_window() -> Window:
    """Rows of a series in time order; ties by rank, then views (NULLs last)."""
    return Window.partitionBy(*SERIES).orderBy(
        F.col("fetch_timestamp").asc(),
        F.col("trending_rank").asc_nulls_last(),
        F.col("view_count").asc_nulls_last(),
        F.col("snapshot_id").asc(),
    )


def with_momentum(rows: DataFrame) -> DataFrame:
    """Per-series momentum, from each row's own past only.

    * ``previous_rank``, ``rank_movement`` = previous - current (positive is rising);
    * ``elapsed_hours`` since the previous row, across any absence;
    * ``view_growth`` and view/like/comment velocities per hour (NULL unless both
      counts are known and time has passed);
    * ``engagement_rate`` = (likes + comments) / views, its movement, and
      ``view_acceleration`` = velocity minus the previous velocity;
    * ``trending_observations`` (1-based row number), ``first_seen`` and the hours
      and days since it;
    * ``is_day_last`` / ``is_series_last`` mark the last row of each UTC day and of
      the series, so daily and latest state need no further shuffle.
    """
    w = series_window()

    def prev(c: str) -> Column:
        return F.lag(c).over(w)

    out = rows.select(
        "*",
        prev("trending_rank").alias("previous_rank"),
        prev("fetch_timestamp").alias("_prev_ts"),
        prev("view_count").alias("_prev_views"),
        prev("like_count").alias("_prev_likes"),
        prev("comment_count").alias("_prev_comments"),
        F.row_number().over(w).alias("trending_observations"),
        F.min("fetch_timestamp").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("first_seen"),
        F.lead("fetch_date").over(w).alias("_next_date"),
    )
    elapsed = hours_between("_prev_ts", "fetch_timestamp")
    out = out.select(
        "*",
        (F.col("previous_rank") - F.col("trending_rank")).alias("rank_movement"),
        elapsed.alias("elapsed_hours"),
        (F.col("view_count") - F.col("_prev_views")).alias("view_growth"),
        _velocity("view_count", "_prev_views", elapsed).alias("view_velocity"),
        _velocity("like_count", "_prev_likes", elapsed).alias("like_velocity"),
        _velocity("comment_count", "_prev_comments", elapsed).alias("comment_velocity"),
        safe_ratio(F.col("like_count") + F.col("comment_count"), "view_count").alias("engagement_rate"),
        hours_between("first_seen", "fetch_timestamp").alias("hours_since_first"),
        F.coalesce(F.col("_next_date") != F.col("fetch_date"), F.lit(True)).alias("is_day_last"),
    )
    # The row number is a total order, so exact repeats cannot swap places here.
    numbered = Window.partitionBy(*SERIES).orderBy("trending_observations")
    out = out.select(
        "*",
        (F.col("view_velocity") - F.lag("view_velocity").over(numbered)).alias("view_acceleration"),
        (F.col("engagement_rate") - F.lag("engagement_rate").over(numbered)).alias("engagement_movement"),
        (F.col("hours_since_first") / 24.0).alias("days_since_first"),
        F.lead(F.lit(1)).over(numbered).isNull().alias("is_series_last"),
    )
    return out.drop("_prev_ts", "_prev_views", "_prev_likes", "_prev_comments", "_next_date")


def _velocity(current: str, previous: str, elapsed) -> Column:
    growth = F.col(current) - F.col(previous)
    return F.when(
        F.col(current).isNotNull() & F.col(previous).isNotNull() & (elapsed > 0),
        growth.cast("double") / elapsed,
    )


def history(raw: DataFrame, hours: int = 6) -> DataFrame:
    """``board_entries`` rows to the momentum-annotated history of board rows."""
    return with_momentum(board_rows(normalize_observations(raw), hours))


def acceleration_class(hist: DataFrame) -> DataFrame:
    """Label each row ``accelerating`` / ``decelerating`` / ``stable`` from its acceleration."""
    a = F.col("view_acceleration")
    return hist.withColumn(
        "acceleration_trend",
        F.when(a > 0, "accelerating").when(a < 0, "decelerating").when(a == 0, "stable"),
    )


def latest_state(hist: DataFrame) -> DataFrame:
    """The whole last row of every series, however long ago it left the board."""
    return hist.where("is_series_last")


def daily_state(hist: DataFrame) -> DataFrame:
    """The whole last row of every series on each UTC day."""
    return hist.where("is_day_last")


# DuckDB statement of the same history, used by the test suite as an independent
# oracle.  It is a CTE prefix: append a final SELECT over ``hist`` (all board rows
# with momentum), ``obs`` (every typed row) or ``captures``.
HISTORY_SQL = r"""
WITH obs AS (
  SELECT snapshot_id, id, region_code,
    CASE WHEN regexp_full_match(fetch_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(fetch_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS fetch_ts,
    CASE WHEN regexp_full_match(trim(trending_rank), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(trending_rank), '^(-?[0-9]+)', 1) AS BIGINT) END AS trending_rank,
    CASE WHEN regexp_full_match(trim(statistics.viewCount), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(statistics.viewCount), '^(-?[0-9]+)', 1) AS BIGINT) END AS view_count,
    CASE WHEN regexp_full_match(trim(statistics.likeCount), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(statistics.likeCount), '^(-?[0-9]+)', 1) AS BIGINT) END AS like_count,
    CASE WHEN regexp_full_match(trim(statistics.commentCount), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(statistics.commentCount), '^(-?[0-9]+)', 1) AS BIGINT) END AS comment_count,
    CASE WHEN regexp_full_match(trim(channel_subscriber_count), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(channel_subscriber_count), '^(-?[0-9]+)', 1) AS BIGINT) END
         AS channel_subscriber_count,
    CASE WHEN regexp_full_match(trim(channel_view_count), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(channel_view_count), '^(-?[0-9]+)', 1) AS BIGINT) END
         AS channel_view_count,
    CASE WHEN regexp_full_match(trim(channel_video_count), '-?[0-9]+(\.0+)?')
         THEN try_cast(regexp_extract(trim(channel_video_count), '^(-?[0-9]+)', 1) AS BIGINT) END
         AS channel_video_count,
    snippet.title AS video_title, snippet.channelId AS channel_id, snippet.tags AS tags,
    snippet.publishedAt AS published_at, category_name, channel_name,
    coalesce(schema_version, 'legacy') AS schema_version, fetch_timestamp AS fetch_timestamp_text
  FROM board_entries
),
valid AS (SELECT * FROM obs WHERE id IS NOT NULL AND fetch_ts IS NOT NULL),
captures AS (
  SELECT snapshot_id, region_code, captured_at, window_start,
    row_number() OVER (PARTITION BY region_code, window_start ORDER BY captured_at, snapshot_id) AS rank_in_window
  FROM (SELECT snapshot_id, region_code, min(fetch_ts) AS captured_at,
               time_bucket(INTERVAL 6 HOUR, min(fetch_ts)) AS window_start
        FROM valid GROUP BY snapshot_id, region_code)
),
rows AS (
  SELECT v.* EXCLUDE (fetch_ts), v.fetch_ts AS fetch_timestamp, CAST(v.fetch_ts AS DATE) AS fetch_date, c.window_start
  FROM valid v JOIN captures c USING (snapshot_id, region_code) WHERE c.rank_in_window = 1
),
m1 AS (
  SELECT *,
    lag(trending_rank) OVER w AS previous_rank,
    (epoch_us(fetch_timestamp) - epoch_us(lag(fetch_timestamp) OVER w)) / 3600000000.0 AS elapsed_hours,
    lag(view_count) OVER w AS _pv, lag(like_count) OVER w AS _pl, lag(comment_count) OVER w AS _pc,
    row_number() OVER w AS trending_observations,
    min(fetch_timestamp) OVER (PARTITION BY id, region_code) AS first_seen,
    lead(fetch_date) OVER w AS _next_date,
    lead(1) OVER w IS NULL AS is_series_last
  FROM rows
  WINDOW w AS (PARTITION BY id, region_code
               ORDER BY fetch_timestamp, trending_rank NULLS LAST, view_count NULLS LAST, snapshot_id)
),
m2 AS (
  SELECT *,
    previous_rank - trending_rank AS rank_movement,
    view_count - _pv AS view_growth,
    CASE WHEN view_count IS NOT NULL AND _pv IS NOT NULL AND elapsed_hours > 0
         THEN (view_count - _pv) / elapsed_hours END AS view_velocity,
    CASE WHEN like_count IS NOT NULL AND _pl IS NOT NULL AND elapsed_hours > 0
         THEN (like_count - _pl) / elapsed_hours END AS like_velocity,
    CASE WHEN comment_count IS NOT NULL AND _pc IS NOT NULL AND elapsed_hours > 0
         THEN (comment_count - _pc) / elapsed_hours END AS comment_velocity,
    CASE WHEN view_count > 0 THEN (like_count + comment_count) / view_count::DOUBLE END AS engagement_rate,
    (epoch_us(fetch_timestamp) - epoch_us(first_seen)) / 3600000000.0 AS hours_since_first,
    coalesce(_next_date <> fetch_date, true) AS is_day_last
  FROM m1
),
hist AS (
  SELECT * EXCLUDE (_pv, _pl, _pc, _next_date),
    view_velocity - lag(view_velocity) OVER w AS view_acceleration,
    engagement_rate - lag(engagement_rate) OVER w AS engagement_movement,
    hours_since_first / 24.0 AS days_since_first
  FROM m2
  WINDOW w AS (PARTITION BY id, region_code ORDER BY trending_observations)
)
"""

NORMALIZE_OBSERVATIONS_SQL = HISTORY_SQL + """
SELECT snapshot_id, id, region_code, fetch_ts, CAST(fetch_ts AS DATE) AS fetch_day, trending_rank, view_count,
  like_count, comment_count, channel_subscriber_count, video_title, channel_id, category_name, schema_version FROM obs
"""

OBSERVATION_HISTORY_SQL = HISTORY_SQL + """
SELECT id, region_code, fetch_timestamp, trending_rank, view_count, previous_rank, rank_movement, elapsed_hours,
  view_velocity, like_velocity, comment_velocity, engagement_rate, view_acceleration,
  CAST(trending_observations AS INT) AS trending_observations, first_seen FROM hist
"""
