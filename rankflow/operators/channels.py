"""Channel aggregations: frequency, momentum, dominance, size tiers and concentration.

One channel may hold a tenth of all board rows, so every per-channel figure is
computed with aggregations that combine partially on each executor before the
shuffle (counts, sums, min/max, ``max_by``); joins to channel-level tables are
made after that pre-aggregation, never on raw rows keyed by channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions import exact_quantiles, integral_long, share, utc_date
from rankflow.functions.frames import fill_calendar, top_k_per
from rankflow.functions.ranks import average_ranks
from rankflow.operators.prepare import HISTORY_SQL

# Size tiers of channels, smallest first.
SIZE_TIERS = ("small", "medium", "large", "very_large")


def frequency(*extra: Column) -> list[Column]:
    """How often a group trends: distinct videos, rows and distinct UTC days."""
    return [
        F.countDistinct("id").alias("unique_videos"),
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("fetch_date").alias("active_days"),
        *extra,
    ]


def _channel_rows(hist: DataFrame) -> DataFrame:
    return hist.where(F.col("channel_name").isNotNull())


def channel_trends(hist: DataFrame) -> DataFrame:
    """Per channel and market: frequency, mean and best rank, mean view velocity and engagement."""
    return _channel_rows(hist).groupBy("channel_name", "region_code").agg(*frequency(
        F.avg("trending_rank").alias("mean_rank"),
        F.min("trending_rank").alias("best_rank"),
        F.avg("view_velocity").alias("mean_view_velocity"),
        F.avg("engagement_rate").alias("mean_engagement"),
    ))


def channel_frequency(hist: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` channels per market by distinct videos, then rows, then name."""
    freq = _channel_rows(hist).groupBy("channel_name", "region_code").agg(*frequency())
    top = top_k_per(freq, ["region_code"], [F.col("unique_videos").desc(), F.col("observations").desc(),
                                            F.col("channel_name")], k)
    return top.select("region_code", "position", "channel_name", "unique_videos", "observations", "active_days")


def daily_activity(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``, market and day: rows and distinct videos, zero-filled over the pair's own date span,
    with the day-on-day change in rows."""
    daily = rows.groupBy(key, "region_code", "fetch_date").agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("id").alias("unique_videos")
    )
    filled = fill_calendar(daily, [key, "region_code"], "fetch_date", ["observations", "unique_videos"])
    w = Window.partitionBy(key, "region_code").orderBy("fetch_date")
    return filled.withColumn("change", F.col("observations") - F.lag("observations").over(w))


def channel_momentum(hist: DataFrame) -> DataFrame:
    """Daily activity of each channel in each market with a positive / negative / stable trend."""
    out = daily_activity(_channel_rows(hist), "channel_name")
    c = F.col("change")
    return out.withColumn("trend", F.when(c > 0, "positive").when(c < 0, "negative").when(c == 0, "stable"))


def daily_share(hist: DataFrame, key: str) -> DataFrame:
    """Per ``key``, market and day: rows and their percent of all rows of that market-day.

    The denominator counts rows whose ``key`` is NULL; those rows form no group.
    """
    per_key = hist.groupBy(key, "region_code", "fetch_date").agg(F.count(F.lit(1)).alias("observations"))
    totals = per_key.groupBy("region_code", "fetch_date").agg(F.sum("observations").alias("_total"))
    return per_key.where(F.col(key).isNotNull()).join(totals, ["region_code", "fetch_date"]).select(
        key, "region_code", "fetch_date", "observations",
        share("observations", "_total", 100.0).alias("share_pct"),
    )


def channel_daily_dominance(hist: DataFrame, k: int | None = None) -> DataFrame:
    """Each channel's percent of a market's rows per day; ``k`` keeps the top shares per market."""
    out = daily_share(hist, "channel_name")
    if k is not None:
        out = top_k_per(out, ["region_code"], [F.col("share_pct").desc(), F.col("fetch_date"),
                                                F.col("channel_name")], k).drop("position")
    return out


def market_share(hist: DataFrame, key: str, *extra: Column) -> DataFrame:
    """Per ``key`` and market: frequency, ``extra`` aggregates and percent of the market's rows.

    The market's rows are the sum over its groups (that of NULL ``key`` included), so the
    history is read once; callers rank the groups of a market in the same partitions.
    """
    per_key = hist.where(F.col("region_code").isNotNull()).groupBy(key, "region_code").agg(*frequency(*extra))
    total = F.sum("observations").over(Window.partitionBy("region_code"))
    return per_key.withColumn("_total", total).where(F.col(key).isNotNull()).withColumn(
        "share_pct", share("observations", "_total", 100.0)
    ).drop("_total")


def channel_market_dominance(hist: DataFrame, k: int | None = 5) -> DataFrame:
    """Channels' share of each market's whole history with their dense rank in the market."""
    out = market_share(hist, "channel_name")
    out = out.withColumn("market_rank", F.dense_rank().over(
        Window.partitionBy("region_code").orderBy(F.col("share_pct").desc())))
    if k is not None:
        out = out.where(F.col("market_rank") <= k)
    return out.select("channel_name", "region_code", "unique_videos", "observations", "active_days", "share_pct",
                      "market_rank")


def channel_subscribers(hist: DataFrame) -> DataFrame:
    """One subscriber count per channel: the first non-NULL in (id, market, time) order."""
    order = F.struct("id", "region_code", "fetch_timestamp", "trending_observations")
    sub = F.col("channel_subscriber_count")
    return _channel_rows(hist).groupBy("channel_name").agg(
        F.min_by(sub, F.when(sub.isNotNull(), order)).alias("subscribers")
    ).where(F.col("subscribers").isNotNull())


def channel_size_tiers(hist: DataFrame) -> DataFrame:
    """Four size tiers cut at the interpolated subscriber quartiles over channels."""
    subs = channel_subscribers(hist)
    cuts = exact_quantiles(subs, [], "subscribers", {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75})
    s = F.col("subscribers")
    tier = (F.when(s <= F.col("_q1"), "small").when(s <= F.col("_q2"), "medium").when(s <= F.col("_q3"), "large")
            .otherwise("very_large"))
    return subs.crossJoin(cuts).select("channel_name", "subscribers", tier.alias("tier"))


def channel_tier_movement(channel_snapshots: DataFrame) -> DataFrame:
    """Each channel's size tier per day and whether it moved since the day before that has a count.

    The tiers are cut at the quartiles of the channels' first daily counts and hold for the
    whole history.  A channel has one count per day, so its window is bounded by the calendar.
    """
    subs = integral_long("subscriber_count")
    daily = channel_snapshots.where(subs.isNotNull()).groupBy("channel_id", utc_date("captured_at").alias("day")).agg(
        F.max(F.struct("captured_at", subs.alias("subscribers")))["subscribers"].alias("subscribers"))
    first = daily.groupBy("channel_id").agg(F.min_by("subscribers", "day").alias("_first"))
    cuts = exact_quantiles(first, [], "_first", {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75})
    s, level = F.col("subscribers"), F.col("_level")
    levels = sum((s > F.col(q)).cast("int") for q in ("_q1", "_q2", "_q3"))
    w = Window.partitionBy("channel_id").orderBy("day")
    moved = daily.crossJoin(cuts).withColumn("_level", levels).withColumn("_previous", F.lag("_level").over(w))

    def name(c):
        return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(t) for t in SIZE_TIERS]), c + 1))

    movement = F.when(level > F.col("_previous"), "up").when(level < F.col("_previous"), "down").when(
        level == F.col("_previous"), "same")
    return moved.select("channel_id", "day", "subscribers", name(level).alias("tier"),
                        name(F.col("_previous")).alias("previous_tier"), movement.alias("movement"))


def size_tier_performance(hist: DataFrame, tiers: DataFrame | None = None) -> DataFrame:
    """Per tier: distinct channels and videos, rows, mean and median rank (non-NULL ranks).

    Rows are first reduced per channel (and per channel and video, and per channel
    and rank) and only those small tables are joined to the tiers, so the largest
    channel never funnels its rows through one join task.
    """
    tiers = channel_size_tiers(hist) if tiers is None else tiers
    rows = _channel_rows(hist)
    per_channel = rows.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("trending_rank").alias("_rank_sum"),
        F.count("trending_rank").alias("_ranked"))
    videos = rows.select("channel_name", "id").distinct()
    ranks = rows.where(F.col("trending_rank").isNotNull()).groupBy("channel_name", "trending_rank").agg(
        F.count(F.lit(1)).alias("_n"))
    t = tiers.select("channel_name", "tier")
    base = per_channel.join(t, "channel_name").groupBy("tier").agg(
        F.count(F.lit(1)).alias("channels"), F.sum("_rows").alias("observations"),
        F.try_divide(F.sum("_rank_sum"), F.sum("_ranked")).alias("mean_rank"))
    vids = videos.join(t, "channel_name").groupBy("tier").agg(F.countDistinct("id").alias("videos"))
    med = ranks.join(t, "channel_name").groupBy("tier", "trending_rank").agg(F.sum("_n").alias("_n")).groupBy(
        "tier").agg(F.percentile("trending_rank", 0.5, F.col("_n")).alias("median_rank"))
    return base.join(vids, "tier").join(med, "tier", "left").select(
        "tier", "channels", "videos", "observations", "mean_rank", "median_rank")


def channel_performance(hist: DataFrame) -> DataFrame:
    """Per channel over rows with subscribers and rank: last subscribers, videos, rows, mean and best rank."""
    rows = hist.where(F.col("channel_name").isNotNull() & F.col("channel_subscriber_count").isNotNull()
                      & F.col("trending_rank").isNotNull())
    order = F.struct("id", "region_code", "fetch_timestamp", "trending_observations")
    return rows.groupBy("channel_name").agg(
        F.max_by("channel_subscriber_count", order).alias("subscribers"),
        F.countDistinct("id").alias("videos"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("trending_rank").alias("mean_rank"),
        F.min("trending_rank").alias("best_rank"),
    )


PERFORMANCE_MEASURES = ["subscribers", "videos", "observations", "mean_rank", "best_rank"]


def subscriber_correlations(perf: DataFrame, measures: Sequence[str] = tuple(PERFORMANCE_MEASURES)) -> DataFrame:
    """Spearman rho for every ordered pair of ``measures`` across channels (ties share the average rank)."""
    ranked = perf.select("channel_name", *measures)
    for m in measures:
        ranked = ranked.join(average_ranks(perf, m, f"_r_{m}"), m, "left")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in measures:
        aggs.append(F.stddev_samp(f"_r_{a}").alias(f"_sd_{a}"))
        for b in measures:
            if a < b:
                aggs.append(F.try_divide(F.covar_samp(f"_r_{a}", f"_r_{b}"),
                                         F.stddev_samp(f"_r_{a}") * F.stddev_samp(f"_r_{b}")).alias(f"_c_{a}_{b}"))
    stats = ranked.agg(*aggs)
    cells = []
    for a in measures:
        for b in measures:
            if a == b:
                rho = F.when((F.col("_n") >= 2) & (F.col(f"_sd_{a}") > 0), F.lit(1.0))
            else:
                lo, hi = sorted((a, b))
                rho = F.when(F.col("_n") >= 2, F.col(f"_c_{lo}_{hi}"))
            cells.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                                  rho.cast("double").alias("rho")))
    return stats.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*")


def compare_channels(hist: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Named channels side by side: last subscribers, frequency, rank and momentum.

    ``names`` is a list of exact channel names or a one-column frame of them.
    """
    if isinstance(names, DataFrame):
        rows = _channel_rows(hist).join(names.select(F.col(names.columns[0]).alias("channel_name")),
                                        "channel_name", "left_semi")
    else:
        rows = _channel_rows(hist).where(F.col("channel_name").isin(list(names)))
    sub = F.col("channel_subscriber_count")
    order = F.struct("fetch_timestamp", "region_code", "trending_observations")
    return rows.groupBy("channel_name").agg(
        F.max_by(sub, F.when(sub.isNotNull(), order)).alias("subscribers"),
        *frequency(
            F.avg("trending_rank").alias("mean_rank"),
            F.min("trending_rank").alias("best_rank"),
            F.avg("view_velocity").alias("mean_view_velocity"),
            F.avg("engagement_rate").alias("mean_engagement"),
        ),
    )


def busiest_channels(hist: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` channels with the most board rows (ties by name), as a one-column frame."""
    counts = _channel_rows(hist).groupBy("channel_name").count()
    return counts.orderBy(F.col("count").desc(), "channel_name").limit(k).select("channel_name")


def channel_concentration(hist: DataFrame, top: int = 10) -> DataFrame:
    """Share of keyed rows held by the largest channel and by the ``top`` largest; channel count.

    The key is the channel id when any row carries a non-empty one, else the name.
    """
    cid = F.when(F.length("channel_id") > 0, F.col("channel_id"))
    has_ids = hist.agg(F.count_if(F.length("channel_id") > 0).alias("_ids"))
    keyed = hist.crossJoin(has_ids).select(F.when(F.col("_ids") > 0, cid).otherwise(F.col("channel_name")).alias(
        "_key")).where(F.col("_key").isNotNull())
    counts = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.agg(F.count(F.lit(1)).alias("channels"), F.sum("_n").alias("_total"))
    largest = counts.orderBy(F.col("_n").desc()).limit(top).agg(
        F.max("_n").alias("_top1"), F.sum("_n").alias("_top10"))
    return totals.crossJoin(largest).select(
        "channels",
        F.coalesce(share("_top1", "_total"), F.lit(0.0)).alias("top1_share"),
        F.coalesce(share("_top10", "_total"), F.lit(0.0)).alias("top10_share"),
    )


# DuckDB statements of the channel reports, used by the test suite as oracles.
CHANNEL_TRENDS_SQL = HISTORY_SQL + """
SELECT channel_name, region_code, count(DISTINCT id) AS unique_videos, count(*) AS observations,
  count(DISTINCT fetch_date) AS active_days, avg(trending_rank) AS mean_rank, min(trending_rank) AS best_rank,
  avg(view_velocity) AS mean_view_velocity, avg(engagement_rate) AS mean_engagement
FROM hist WHERE channel_name IS NOT NULL GROUP BY ALL
"""

CHANNEL_FREQUENCY_SQL = HISTORY_SQL + """
SELECT * FROM (
  SELECT region_code, CAST(row_number() OVER (PARTITION BY region_code
           ORDER BY count(DISTINCT id) DESC, count(*) DESC, channel_name) AS INT) AS position,
    channel_name, count(DISTINCT id) AS unique_videos, count(*) AS observations,
    count(DISTINCT fetch_date) AS active_days
  FROM hist WHERE channel_name IS NOT NULL GROUP BY channel_name, region_code) WHERE position <= 10
"""

CHANNEL_MOMENTUM_SQL = HISTORY_SQL + """
, d AS (SELECT channel_name, region_code, fetch_date, count(*) AS observations, count(DISTINCT id) AS unique_videos
        FROM hist WHERE channel_name IS NOT NULL GROUP BY ALL),
span AS (SELECT channel_name, region_code, min(fetch_date) AS lo, max(fetch_date) AS hi FROM d GROUP BY ALL),
cal AS (SELECT channel_name, region_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fetch_date
        FROM span),
f AS (SELECT cal.*, coalesce(d.observations, 0) AS observations, coalesce(d.unique_videos, 0) AS unique_videos
      FROM cal LEFT JOIN d USING (channel_name, region_code, fetch_date))
SELECT *, CASE WHEN change > 0 THEN 'positive' WHEN change < 0 THEN 'negative' WHEN change = 0 THEN 'stable' END
  AS trend FROM (
  SELECT *, observations - lag(observations) OVER (PARTITION BY channel_name, region_code ORDER BY fetch_date)
    AS change FROM f)
"""

CHANNEL_DAILY_DOMINANCE_SQL = HISTORY_SQL + """
SELECT channel_name, region_code, fetch_date, observations, share_pct FROM (
  SELECT channel_name, region_code, fetch_date, count(*) AS observations,
    count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY region_code, fetch_date) AS share_pct
  FROM hist GROUP BY channel_name, region_code, fetch_date) WHERE channel_name IS NOT NULL
"""

CHANNEL_MARKET_DOMINANCE_SQL = HISTORY_SQL + """
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY region_code ORDER BY share_pct DESC) AS INT) AS market_rank FROM (
    SELECT channel_name, region_code, count(DISTINCT id) AS unique_videos, count(*) AS observations,
      count(DISTINCT fetch_date) AS active_days,
      count(*) * 100.0 / (SELECT count(*) FROM hist h2 WHERE h2.region_code = hist.region_code) AS share_pct
    FROM hist WHERE channel_name IS NOT NULL GROUP BY channel_name, region_code)) WHERE market_rank <= 5
"""

CHANNEL_TIERS_CTE = HISTORY_SQL + """
, subs AS (
  SELECT channel_name, arg_min(channel_subscriber_count, (id, region_code, fetch_timestamp, trending_observations))
    AS subscribers
  FROM hist WHERE channel_name IS NOT NULL AND channel_subscriber_count IS NOT NULL GROUP BY ALL),
q AS (SELECT quantile_cont(subscribers, 0.25) AS q1, quantile_cont(subscribers, 0.5) AS q2,
        quantile_cont(subscribers, 0.75) AS q3 FROM subs),
tiers AS (
  SELECT channel_name, subscribers, CASE WHEN subscribers <= q1 THEN 'small' WHEN subscribers <= q2 THEN 'medium'
    WHEN subscribers <= q3 THEN 'large' ELSE 'very_large' END AS tier FROM subs, q)
"""

CHANNEL_SIZE_TIERS_SQL = CHANNEL_TIERS_CTE + "SELECT * FROM tiers"

SIZE_TIER_PERFORMANCE_SQL = CHANNEL_TIERS_CTE + """
SELECT tier, count(DISTINCT h.channel_name) AS channels, count(DISTINCT id) AS videos, count(*) AS observations,
  avg(trending_rank) AS mean_rank, quantile_cont(trending_rank, 0.5) AS median_rank
FROM hist h JOIN tiers t USING (channel_name) GROUP BY tier
"""

CHANNEL_PERFORMANCE_CTE = HISTORY_SQL + """
, perf AS (
  SELECT channel_name,
    arg_max(channel_subscriber_count, (id, region_code, fetch_timestamp, trending_observations)) AS subscribers,
    count(DISTINCT id) AS videos, count(*) AS observations, avg(trending_rank) AS mean_rank,
    min(trending_rank) AS best_rank
  FROM hist WHERE channel_name IS NOT NULL AND channel_subscriber_count IS NOT NULL AND trending_rank IS NOT NULL
  GROUP BY ALL)
"""

CHANNEL_PERFORMANCE_SQL = CHANNEL_PERFORMANCE_CTE + "SELECT * FROM perf"

CHANNEL_CONCENTRATION_SQL = HISTORY_SQL + """
, k AS (SELECT CASE WHEN (SELECT count(*) FROM hist WHERE length(channel_id) > 0) > 0
                    THEN CASE WHEN length(channel_id) > 0 THEN channel_id END ELSE channel_name END AS key FROM hist),
c AS (SELECT key, count(*) AS n FROM k WHERE key IS NOT NULL GROUP BY 1)
SELECT count(*) AS channels, coalesce(max(n) / sum(n)::DOUBLE, 0.0) AS top1_share,
  coalesce((SELECT sum(n) FROM (SELECT n FROM c ORDER BY n DESC LIMIT 10)) / sum(n)::DOUBLE, 0.0) AS top10_share
FROM c
"""

SUBSCRIBER_CORRELATIONS_SQL = CHANNEL_PERFORMANCE_CTE + """
, r AS (SELECT
    rank() OVER (ORDER BY subscribers) + (count(*) OVER (PARTITION BY subscribers) - 1) / 2.0 AS subscribers,
    rank() OVER (ORDER BY videos) + (count(*) OVER (PARTITION BY videos) - 1) / 2.0 AS videos,
    rank() OVER (ORDER BY observations) + (count(*) OVER (PARTITION BY observations) - 1) / 2.0 AS observations,
    rank() OVER (ORDER BY mean_rank) + (count(*) OVER (PARTITION BY mean_rank) - 1) / 2.0 AS mean_rank,
    rank() OVER (ORDER BY best_rank) + (count(*) OVER (PARTITION BY best_rank) - 1) / 2.0 AS best_rank
  FROM perf),
u AS (SELECT row_number() OVER () AS k, * FROM r),
l AS (UNPIVOT u ON subscribers, videos, observations, mean_rank, best_rank INTO NAME measure VALUE v),
p AS (SELECT a.measure AS measure_a, b.measure AS measure_b,
        CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
             THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS rho
      FROM l a JOIN l b USING (k) GROUP BY 1, 2)
SELECT measure_a, measure_b, CASE WHEN measure_a = measure_b AND rho IS NOT NULL THEN 1.0 ELSE rho END AS rho FROM p
"""

# The three channels with the most board rows (ties by name) are compared by default.
COMPARE_CHANNELS_SQL = HISTORY_SQL + """
, top AS (SELECT channel_name FROM hist WHERE channel_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3)
SELECT channel_name,
  arg_max(channel_subscriber_count, (fetch_timestamp, region_code, trending_observations))
    FILTER (WHERE channel_subscriber_count IS NOT NULL) AS subscribers,
  count(DISTINCT id) AS unique_videos, count(*) AS observations, count(DISTINCT fetch_date) AS active_days,
  avg(trending_rank) AS mean_rank, min(trending_rank) AS best_rank, avg(view_velocity) AS mean_view_velocity,
  avg(engagement_rate) AS mean_engagement
FROM hist WHERE channel_name IN (SELECT channel_name FROM top) GROUP BY channel_name
"""

CHANNEL_TIER_MOVEMENT_SQL = r"""
WITH c AS (SELECT channel_id, captured_at AT TIME ZONE 'UTC' AS taken,
             CASE WHEN regexp_full_match(trim(subscriber_count), '-?[0-9]+(\.0+)?')
                  THEN try_cast(regexp_extract(trim(subscriber_count), '^(-?[0-9]+)', 1) AS BIGINT) END AS n
           FROM channel_snapshots),
d AS (SELECT channel_id, CAST(taken AS DATE) AS day, n AS subscribers FROM c WHERE n IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY channel_id, CAST(taken AS DATE) ORDER BY taken DESC, n DESC) = 1),
f AS (SELECT arg_min(subscribers, day) AS n FROM d GROUP BY channel_id),
q AS (SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS q2, quantile_cont(n, 0.75) AS q3 FROM f),
l AS (SELECT channel_id, day, subscribers,
        CASE WHEN subscribers <= q1 THEN 1 WHEN subscribers <= q2 THEN 2 WHEN subscribers <= q3 THEN 3 ELSE 4 END AS i
      FROM d, q),
m AS (SELECT *, lag(i) OVER (PARTITION BY channel_id ORDER BY day) AS p FROM l)
SELECT channel_id, day, subscribers, ['small', 'medium', 'large', 'very_large'][i] AS tier,
  ['small', 'medium', 'large', 'very_large'][p] AS previous_tier,
  CASE WHEN i > p THEN 'up' WHEN i < p THEN 'down' WHEN i = p THEN 'same' END AS movement
FROM m
"""
