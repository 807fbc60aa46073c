"""Catalog analysis: one cleaned row per video, and the content reports built on it.

The catalog keeps each video's first board row (by date, market, capture time
and snapshot), which a partial aggregation (``min_by``) finds without a
per-video window.  The trend fit solves a 4 x 4 least-squares system whose
moment sums are aggregated in Spark; only those sums and the four fitted
coefficients reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions import bround_long, exact_medians, exact_quantiles, integral_long, parse_iso_timestamp, week_monday
from rankflow.functions.frames import written_once

OTHER_CATEGORY = "Other"
DESCRIPTION_CHARS = 300
SECONDS_PER_DAY = 86400


def flatten_catalog(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """One cleaned row per video: counters (absent = 0), tags, publish age and engagement percent.

    Only the fields of the result are grouped, with the description already cut.
    """
    rows = entries.where(F.col("id").isNotNull()).withColumn(
        "_published", parse_iso_timestamp(F.col("snippet.publishedAt"))).where(F.col("_published").isNotNull())
    order = F.struct("fetch_date", "region_code", "fetch_timestamp", "snapshot_id")
    first = rows.groupBy("id").agg(F.min_by(F.struct(
        F.col("snippet.title").alias("title"), F.col("snippet.channelTitle").alias("channel_title"),
        F.col("_published").alias("published_at"), F.col("snippet.categoryId").alias("_cat_id"),
        F.coalesce(F.array_join("snippet.tags", "|"), F.lit("")).alias("tags"),
        F.substring("snippet.description", 1, DESCRIPTION_CHARS).alias("description"),
        F.coalesce(integral_long("statistics.viewCount"), F.lit(0)).alias("view_count"),
        F.coalesce(integral_long("statistics.likeCount"), F.lit(0)).alias("like_count"),
        F.coalesce(integral_long("statistics.commentCount"), F.lit(0)).alias("comment_count"),
        parse_iso_timestamp("fetch_timestamp").alias("_fetched")), order).alias("_r"))
    cats = categories.select(F.col("category_id").alias("_cat_id"), F.trim("category_name").alias("_cat"))
    flat = first.select(F.col("id").alias("video_id"), "_r.*").where(F.col("view_count") > 0)
    flat = flat.join(F.broadcast(cats), "_cat_id", "left")
    age = F.floor((F.unix_micros("_fetched") - F.unix_micros("published_at")) / F.lit(SECONDS_PER_DAY * 1e6))
    return flat.select(
        "video_id", "title", "channel_title", "published_at", F.coalesce("_cat", F.lit(OTHER_CATEGORY)).alias("category"),
        "tags", "description", "view_count", "like_count", "comment_count", age.cast("long").alias("days_since_publish"),
        F.bround((F.col("like_count") + F.col("comment_count")) / F.col("view_count") * 100.0, 3).alias(
            "engagement_pct"))


def view_histogram(cat: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of ``ln(1 + views)``; the last bin also holds the maximum."""
    x = cat.select(F.log1p("view_count").alias("x"))
    span = x.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    binned = x.crossJoin(span).select(b.alias("bin"), F.col("_lo"), width.alias("_w"))
    out = binned.groupBy("bin", "_lo", "_w").agg(F.count(F.lit(1)).alias("videos"))
    return out.select(F.col("bin").cast("int").alias("bin"), (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias(
        "bin_start"), (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"), "videos")


def category_distribution(cat: DataFrame, top: int = 8, boxed: int = 5) -> DataFrame:
    """Top categories by videos; engagement box statistics (1.5 IQR whiskers) for the largest ``boxed``."""
    # Every video has an engagement percent, so one sort gives each category's size and quartiles.
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    sizes = exact_quantiles(cat, ["category"], "engagement_pct", quartiles, count_name="videos")
    ranked = sizes.orderBy(F.col("videos").desc(), F.col("category")).limit(top)
    ranked = ranked.withColumn("position", F.row_number().over(Window.orderBy(F.col("videos").desc(),
                                                                              F.col("category"))))
    fences = ranked.where(F.col("position") <= boxed).select("category", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high"))
    v = F.col("engagement_pct")
    inside = (v >= F.col("_low")) & (v <= F.col("_high"))
    whiskers = cat.join(fences, "category").groupBy("category").agg(
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    out = ranked.drop(*quartiles).join(fences.drop("_low", "_high"), "category", "left").join(whiskers, "category", "left")
    return out.select(F.col("position").cast("int").alias("position"), "category", "videos", "q1", "median", "q3",
                      "whisker_low", "whisker_high", "outliers")


def weekly_medians(cat: DataFrame, min_videos: int = 3) -> DataFrame:
    """Median views and likes per publish week (Monday, UTC) having at least ``min_videos`` videos."""
    weeks = cat.select(week_monday(F.to_date("published_at")).alias("week"), "view_count", "like_count")
    medians = exact_medians(weeks, ["week"], {"median_views": "view_count", "median_likes": "like_count"}, "videos")
    return medians.where(F.col("videos") >= min_videos)


def cubic_fit(weekly: DataFrame, value: str = "median_views", degree: int = 3) -> dict | None:
    """Least-squares polynomial of ``value`` on days since the first week; None with too few weeks.

    x is centred and scaled before the moment sums are taken, which keeps the
    normal equations well conditioned; the result holds the centre, the scale
    and the coefficients in the scaled variable.
    """
    pts = weekly.select("week", F.col(value).cast("double").alias("y"))
    first = pts.agg(F.min("week").alias("w0"), F.count(F.lit(1)).alias("n")).first()
    if first is None or first["n"] is None or first["n"] < degree + 1:
        return None
    x = F.datediff("week", F.lit(first["w0"])).cast("double")
    stats = pts.select(x.alias("x"), "y").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).first()
    centre, scale = float(stats["m"]), float(stats["s"] or 1.0) or 1.0
    t = (x - F.lit(centre)) / F.lit(scale)
    moments = pts.select(t.alias("t"), "y").agg(
        *[F.sum(F.pow("t", k)).alias(f"t{k}") for k in range(2 * degree + 1)],
        *[F.sum(F.pow("t", k) * F.col("y")).alias(f"ty{k}") for k in range(degree + 1)]).first()
    a = np.array([[moments[f"t{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
    b = np.array([moments[f"ty{i}"] for i in range(degree + 1)], dtype=float)
    coef = np.linalg.lstsq(a, b, rcond=None)[0]
    return {"first_week": first["w0"], "centre": centre, "scale": scale, "coefficients": [float(c) for c in coef]}


def fitted_value(fit: dict, x: Column) -> Column:
    """The fitted polynomial at days ``x`` since the first week."""
    t = (x.cast("double") - F.lit(fit["centre"])) / F.lit(fit["scale"])
    out = F.lit(0.0)
    for k, c in enumerate(fit["coefficients"]):
        out = out + F.lit(c) * F.pow(t, k)
    return out


def polynomial_trend(weekly: DataFrame, degree: int = 3) -> DataFrame:
    """Per week: x (days since the first week), actual and fitted median views, in-sample R squared."""
    fit = cubic_fit(weekly, degree=degree)
    if fit is None:
        return weekly.sparkSession.createDataFrame(
            [], "week date, x bigint, actual double, fitted double, r_squared double")
    x = F.datediff("week", F.lit(fit["first_week"])).cast("long")
    rows = weekly.select("week", x.alias("x"), F.col("median_views").cast("double").alias("actual"))
    rows = rows.withColumn("fitted", fitted_value(fit, F.col("x")))
    r2 = rows.agg(F.avg("actual").alias("_m")).crossJoin(rows).agg(
        (1 - F.try_divide(F.sum(F.pow(F.col("actual") - F.col("fitted"), 2)),
                          F.sum(F.pow(F.col("actual") - F.col("_m"), 2)))).alias("r_squared"))
    return rows.crossJoin(r2)


def fit_strength(r2: Column) -> Column:
    return F.when(r2 > 0.7, "strong").when(r2 > 0.4, "moderate").otherwise("weak")


def trend_forecast(spark: SparkSession, weekly: DataFrame, weeks: int = 8, band: float = 0.15) -> DataFrame:
    """Forecast points for the next ``weeks`` weeks with a fixed +/- ``band`` range and a fit label."""
    fit = cubic_fit(weekly)
    empty = "step int, week date, forecast double, low double, high double, direction string, fit string"
    if fit is None:
        return spark.createDataFrame([], empty)
    trend = polynomial_trend(weekly)
    last = trend.orderBy(F.col("week").desc()).limit(1).select(
        F.col("week").alias("_last_week"), F.col("x").alias("_last_x"), F.col("fitted").alias("_last_fit"),
        "r_squared")
    steps = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("step"))
    x = F.col("_last_x") + F.col("step") * 7
    steps = steps.select("*", fitted_value(fit, x).alias("forecast"),
                         F.date_add("_last_week", F.col("step") * 7).alias("week"))
    final = steps.where(F.col("step") == weeks).select(F.col("forecast").alias("_final"))
    out = steps.crossJoin(final)
    return out.select(
        F.col("step").cast("int").alias("step"), "week", "forecast", (F.col("forecast") * (1 - band)).alias("low"),
        (F.col("forecast") * (1 + band)).alias("high"),
        F.when(F.col("_final") > F.col("_last_fit"), "up").otherwise("down").alias("direction"),
        fit_strength(F.col("r_squared")).alias("fit"))


def largest_channels(cat: DataFrame, k: int) -> DataFrame:
    """The ``k`` channel titles with the largest total views."""
    totals = cat.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(
        F.sum("view_count").alias("total_views"))
    return totals.orderBy(F.col("total_views").desc(), F.col("channel_title")).limit(k).select("channel_title")


def competitor_channels(cat: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` channels with the largest total views, with medians, totals and per-video means.

    The channels are chosen first; only their videos are kept for the other figures.
    """
    rows = written_once(cat.join(largest_channels(cat, k), "channel_title", "left_semi").select(
        "channel_title", "view_count", "like_count", "comment_count", "engagement_pct", "category"), "competitors")
    stats = rows.groupBy("channel_title").agg(
        F.sum("view_count").alias("total_views"), F.sum("like_count").alias("total_likes"),
        F.avg("engagement_pct").alias("mean_engagement_pct"), F.avg("comment_count").alias("mean_comments"),
        F.count(F.lit(1)).alias("videos"), F.mode("category", True).alias("modal_category"))
    medians = exact_quantiles(rows, ["channel_title"], "view_count", {"median_views": 0.5})
    return stats.join(medians, "channel_title").select(
        "channel_title", "total_views", "median_views", "total_likes", "mean_engagement_pct", "mean_comments",
        "videos", "modal_category", bround_long(F.col("total_views") / F.col("videos")).alias("views_per_video"),
        bround_long(F.col("total_likes") / F.col("videos")).alias("likes_per_video"))


def competitor_monthly(cat: DataFrame, competitors: DataFrame) -> DataFrame:
    """Median views per publish month (first day, UTC) for the competitor channels."""
    rows = cat.join(competitors.select("channel_title"), "channel_title", "left_semi").select(
        "channel_title", F.trunc(F.to_date("published_at"), "month").alias("month"), "view_count")
    return exact_quantiles(rows, ["channel_title", "month"], "view_count", {"median_views": 0.5}, count_name="videos")


def engagement_leaders(cat: DataFrame, min_videos: int = 5, k: int = 3) -> DataFrame:
    """Highest mean engagement among channels with at least ``min_videos`` videos."""
    stats = cat.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(
        F.avg("engagement_pct").alias("mean_engagement_pct"), F.count(F.lit(1)).alias("videos"))
    return stats.where(F.col("videos") >= min_videos).orderBy(
        F.col("mean_engagement_pct").desc(), F.col("channel_title")).limit(k)


def catalog_summary(cat: DataFrame, weekly: DataFrame) -> DataFrame:
    """One row: videos, channels, publish range, medians, mean engagement, modal category, top channel, R²."""
    spark = cat.sparkSession
    base = cat.agg(
        F.count(F.lit(1)).alias("videos"), F.countDistinct("channel_title").alias("channels"),
        F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"),
        F.avg("engagement_pct").alias("mean_engagement_pct"), F.mode("category", True).alias("modal_category"))
    med = exact_medians(cat, [], {"median_views": "view_count", "median_likes": "like_count"}, "_videos")
    totals = cat.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(F.sum("view_count").alias("_v"))
    top = totals.orderBy(F.col("_v").desc(), F.col("channel_title")).limit(1).select(
        F.col("channel_title").alias("top_channel"))
    top = spark.range(1).join(top, how="left").drop("id")
    trend = polynomial_trend(weekly)
    r2 = spark.range(1).join(trend.select("r_squared").limit(1), how="left").drop("id")
    return base.crossJoin(med).crossJoin(top).crossJoin(r2).select(
        "videos", "channels", "first_published", "last_published", "median_views", "median_likes",
        "mean_engagement_pct", "modal_category", "top_channel", "r_squared")


# DuckDB statements of the catalog reports, used by the test suite as oracles.
CATALOG_CTE = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(snippet.publishedAt,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast(snippet.publishedAt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS pub
  FROM board_entries WHERE id IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_date, region_code, fetch_timestamp,
        snapshot_id) AS rn FROM r WHERE pub IS NOT NULL) WHERE rn = 1),
n AS (SELECT f.*,
    coalesce(CASE WHEN regexp_full_match(trim(statistics.viewCount), '-?[0-9]+(\.0+)?')
      THEN try_cast(regexp_extract(trim(statistics.viewCount), '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS vc,
    coalesce(CASE WHEN regexp_full_match(trim(statistics.likeCount), '-?[0-9]+(\.0+)?')
      THEN try_cast(regexp_extract(trim(statistics.likeCount), '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS lc,
    coalesce(CASE WHEN regexp_full_match(trim(statistics.commentCount), '-?[0-9]+(\.0+)?')
      THEN try_cast(regexp_extract(trim(statistics.commentCount), '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS cc,
    CASE WHEN regexp_full_match(fetch_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast(fetch_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS fetched
  FROM f),
cat AS (
  SELECT n.id AS video_id, snippet.title AS title, snippet.channelTitle AS channel_title, pub AS published_at,
    coalesce(trim(vc_.category_name), 'Other') AS category, coalesce(array_to_string(snippet.tags, '|'), '') AS tags,
    substring(snippet.description, 1, 300) AS description, vc AS view_count, lc AS like_count, cc AS comment_count,
    CAST(floor((epoch_us(fetched) - epoch_us(pub)) / 86400000000.0) AS BIGINT) AS days_since_publish,
    round_even((lc + cc) / vc::DOUBLE * 100, 3) AS engagement_pct
  FROM n LEFT JOIN video_categories vc_ ON vc_.category_id = n.snippet.categoryId WHERE vc > 0)
"""

FLATTEN_CATALOG_SQL = CATALOG_CTE + "SELECT * FROM cat"

VIEW_HISTOGRAM_SQL = CATALOG_CTE + """
, x AS (SELECT ln(1 + view_count) AS x FROM cat),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40 AS w FROM x),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INT) + 1, 40) END AS bin, lo, w
      FROM x, s)
SELECT CAST(bin AS INT) AS bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end, count(*) AS videos
FROM b GROUP BY bin, lo, w
"""

CATEGORY_DISTRIBUTION_SQL = CATALOG_CTE + """
, c AS (SELECT category, count(*) AS videos FROM cat GROUP BY 1),
top AS (SELECT *, row_number() OVER (ORDER BY videos DESC, category) AS position FROM c QUALIFY position <= 8),
q AS (SELECT category, quantile_cont(engagement_pct, 0.25) AS q1, quantile_cont(engagement_pct, 0.5) AS median,
        quantile_cont(engagement_pct, 0.75) AS q3 FROM cat
      WHERE category IN (SELECT category FROM top WHERE position <= 5) GROUP BY 1),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
wh AS (SELECT cat.category, min(engagement_pct) FILTER (WHERE engagement_pct BETWEEN lo AND hi) AS whisker_low,
         max(engagement_pct) FILTER (WHERE engagement_pct BETWEEN lo AND hi) AS whisker_high,
         count(*) FILTER (WHERE NOT (engagement_pct BETWEEN lo AND hi)) AS outliers
       FROM cat JOIN fe USING (category) GROUP BY 1)
SELECT CAST(position AS INT) AS position, top.category, videos, q1, median, q3, whisker_low, whisker_high, outliers
FROM top LEFT JOIN fe USING (category) LEFT JOIN wh USING (category)
"""

WEEKLY_MEDIANS_SQL = CATALOG_CTE + """
SELECT CAST(date_trunc('week', CAST(published_at AS DATE)) AS DATE) AS week, count(*) AS videos,
  quantile_cont(view_count, 0.5) AS median_views, quantile_cont(like_count, 0.5) AS median_likes
FROM cat GROUP BY 1 HAVING count(*) >= 3
"""

COMPETITOR_CHANNELS_SQL = CATALOG_CTE + """
, m AS (SELECT channel_title, category, count(*) AS n FROM cat WHERE channel_title IS NOT NULL GROUP BY ALL),
mode_ AS (SELECT channel_title, arg_min(category, (-n, category)) AS modal_category FROM m GROUP BY 1)
SELECT channel_title, sum(view_count) AS total_views, quantile_cont(view_count, 0.5) AS median_views,
  sum(like_count) AS total_likes, avg(engagement_pct) AS mean_engagement_pct, avg(comment_count) AS mean_comments,
  count(*) AS videos, any_value(modal_category) AS modal_category,
  CAST(round_even(sum(view_count) / count(*), 0) AS BIGINT) AS views_per_video,
  CAST(round_even(sum(like_count) / count(*), 0) AS BIGINT) AS likes_per_video
FROM cat JOIN mode_ USING (channel_title) GROUP BY channel_title ORDER BY total_views DESC, channel_title LIMIT 8
"""

COMPETITOR_MONTHLY_SQL = CATALOG_CTE + """
, top AS (SELECT channel_title FROM cat WHERE channel_title IS NOT NULL GROUP BY 1
          ORDER BY sum(view_count) DESC, channel_title LIMIT 8)
SELECT channel_title, CAST(date_trunc('month', CAST(published_at AS DATE)) AS DATE) AS month, count(*) AS videos,
  quantile_cont(view_count, 0.5) AS median_views
FROM cat WHERE channel_title IN (SELECT channel_title FROM top) GROUP BY 1, 2
"""

ENGAGEMENT_LEADERS_SQL = CATALOG_CTE + """
SELECT channel_title, avg(engagement_pct) AS mean_engagement_pct, count(*) AS videos FROM cat
WHERE channel_title IS NOT NULL GROUP BY 1 HAVING count(*) >= 5 ORDER BY 2 DESC, 1 LIMIT 3
"""
