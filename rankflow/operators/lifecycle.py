"""Lifecycles: how long series stay on the board, how they enter, leave and return.

A series is ``(id, region_code)``.  Every per-series aggregate here groups the
history on that key, which is exactly how the history is already partitioned
after its series window, so these aggregations add no shuffle of board rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions import hours_between, last_non_null, share, week_monday
from rankflow.functions.frames import top_k_per
from rankflow.operators.prepare import HISTORY_SQL, SERIES

# Entry-rank bands of the lifecycle explorer, in board order: (label, lowest rank, highest rank).
ENTRY_BANDS = [("Top 10", 1, 10), ("Rank 11-50", 11, 50), ("Rank 51-100", 51, 100)]
OVER_BOARD_BAND = "101+"
LENS_DAYS = (7, 14, 28)


def apply_lens(hist: DataFrame, market: str | None = None, category: str | None = None,
               last_days: int | None = None) -> DataFrame:
    """Dashboard lens: equality filters on market and category, and a trailing window.

    The trailing window covers ``last_days`` UTC days, inclusive, ending at the
    newest date in the data (found before any filter).
    """
    out = hist
    if last_days is not None:
        if last_days not in LENS_DAYS:
            raise ValueError(f"last_days must be one of {LENS_DAYS}")
        # A scalar subquery: on a history stored by date, only the files of these dates are read.
        newest = hist.agg(F.max("fetch_date")).scalar()
        out = out.where(F.col("fetch_date") >= F.date_sub(newest, last_days - 1))
    if market is not None:
        out = out.where(F.col("region_code") == F.lit(market))
    if category is not None:
        out = out.where(F.col("category_name") == F.lit(category))
    return out


def entry_band(rank) -> Column:
    r = F.col(rank) if isinstance(rank, str) else rank
    expr = None
    for label, _, high in ENTRY_BANDS:
        expr = (F.when(r <= high, label) if expr is None else expr.when(r <= high, label))
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(OVER_BOARD_BAND))


def lifecycle_summary(hist: DataFrame) -> DataFrame:
    """Per series: first and last sighting, rows, distinct days, peak rank and time to reach it."""
    peak = F.min(F.when(F.col("trending_rank").isNotNull(), F.struct("trending_rank", "fetch_timestamp")))
    out = hist.groupBy(*SERIES).agg(
        F.min("fetch_timestamp").alias("first_seen"),
        F.max("fetch_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.count_if("is_day_last").alias("active_days"),
        peak.alias("_peak"),
    )
    return out.select(
        *SERIES, "first_seen", "last_seen", "observations", "active_days",
        F.col("_peak.trending_rank").alias("peak_rank"),
        F.col("_peak.fetch_timestamp").alias("peak_at"),
        hours_between("first_seen", "last_seen").alias("span_hours"),
        hours_between("first_seen", F.col("_peak.fetch_timestamp")).alias("hours_to_peak"),
    )


def daily_lifecycle(hist: DataFrame) -> DataFrame:
    """One lifecycle row per series, built from its daily state.

    lifetime = distinct observed days; entry rank = the last rank of the first
    day; latest rank = the last rank of the last day; title, channel and category
    are each the last non-NULL value in series order.
    """
    day_last = F.col("is_day_last")
    out = hist.groupBy(*SERIES).agg(
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
        F.count_if(day_last).alias("lifetime_days"),
        F.min_by("trending_rank", F.when(day_last, F.col("fetch_date"))).alias("entry_rank"),
        F.max_by("trending_rank", F.when(day_last, F.col("fetch_date"))).alias("latest_rank"),
        last_non_null("video_title", "trending_observations").alias("last_title"),
        last_non_null("channel_name", "trending_observations").alias("channel_name"),
        last_non_null("category_name", "trending_observations").alias("category_name"),
    )
    return out.select(
        *SERIES, "first_date", "last_date", "lifetime_days", "entry_rank", "latest_rank", "last_title",
        "channel_name", "category_name", F.col("lifetime_days").alias("daily_rows"),
        week_monday("first_date").alias("cohort_week"), entry_band("entry_rank").alias("entry_band"),
    )


def reentry_rate(hist: DataFrame) -> DataFrame:
    """Share of series with a gap of more than one calendar day between observed dates."""
    days = hist.where("is_day_last").select(*SERIES, "fetch_date")
    w = Window.partitionBy(*SERIES).orderBy("fetch_date")
    gaps = days.withColumn("_gap", F.datediff("fetch_date", F.lag("fetch_date").over(w)) > 1)
    per_series = gaps.groupBy(*SERIES).agg(F.coalesce(F.bool_or("_gap"), F.lit(False)).alias("_re"))
    out = per_series.agg(F.count(F.lit(1)).alias("series"), F.count_if("_re").alias("reentering_series"))
    return out.select("series", "reentering_series",
                      share("reentering_series", "series").alias("reentry_rate"))


def lifecycle_kpis(life: DataFrame, small_sample: int = 10) -> DataFrame:
    """Series count, median and longest lifetime, share with two days or more, small-sample flag."""
    out = life.agg(
        F.count(F.lit(1)).alias("series"),
        F.median("lifetime_days").alias("median_lifetime"),
        F.avg(F.when(F.col("lifetime_days") >= 2, 1.0).otherwise(0.0)).alias("share_two_plus"),
        F.max("lifetime_days").alias("longest_lifetime"),
    )
    return out.select("series", "median_lifetime", "share_two_plus", "longest_lifetime",
                      (F.col("series") < small_sample).alias("small_sample"))


def lifetime_bucket(days) -> Column:
    d = F.col(days) if isinstance(days, str) else days
    return F.when(d >= 7, F.lit("7+")).otherwise(d.cast("string"))


def lifetime_distribution(life: DataFrame, cap: int = 7) -> DataFrame:
    """Series count and percent per lifetime 1..cap-1 and ``cap+``; empty buckets omitted."""
    buckets = life.groupBy(
        F.when(F.col("lifetime_days") >= cap, F.lit(f"{cap}+")).otherwise(F.col("lifetime_days").cast("string"))
        .alias("bucket")
    ).agg(F.count(F.lit(1)).alias("series"))
    # At most ``cap`` rows: the total is a window over the tiny bucket table.
    return buckets.withColumn("pct", share("series", F.sum("series").over(Window.partitionBy()), 100.0))


def entry_rank_lifetime(spark: SparkSession, life: DataFrame, min_total: int = 10,
                        min_band: int = 5) -> DataFrame:
    """Median lifetime per entry-rank band (all three bands present); a reliability flag."""
    bands = spark.createDataFrame([(label, i) for i, (label, _, _) in enumerate(ENTRY_BANDS)],
                                  "band string, band_order int")
    banded = life.where(F.col("entry_rank") <= ENTRY_BANDS[-1][2]).select(
        entry_band("entry_rank").alias("band"), "lifetime_days"
    )
    stats = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("series"), F.median("lifetime_days").alias("median_lifetime")
    )
    out = bands.join(F.broadcast(stats), "band", "left").select(
        "band", "band_order", F.coalesce("series", F.lit(0)).cast("long").alias("series"), "median_lifetime"
    )
    everything = Window.partitionBy()
    reliable = (F.sum("series").over(everything) >= min_total) & (
        F.sum(F.when(F.col("series") >= min_band, 1).otherwise(0)).over(everything) >= 2
    )
    return out.withColumn("reliable", reliable).orderBy("band_order").drop("band_order")


def lifecycle_exemplars(life: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-entering series of each lifetime bucket."""
    bucketed = life.withColumn("bucket", lifetime_bucket("lifetime_days"))
    top = top_k_per(bucketed, ["bucket"], [F.col("entry_rank").asc_nulls_last(), F.col("id"),
                                            F.col("region_code")], k)
    return top.select("bucket", "position", "id", "region_code", "entry_rank", "lifetime_days", "last_title")


def cohort_survival(hist: DataFrame, max_day: int = 6, latest: int | None = None) -> DataFrame:
    """Weekly entry cohorts: percent of eligible series seen exactly N days after entry.

    A series is eligible for day N when the data extends N days past its first
    date (censoring at the end of the data only); it survives when it has a row
    on first_date + N.  ``latest`` keeps the newest cohorts whose Monday is at
    least seven days before the newest date.
    """
    days = hist.where("is_day_last").select(*SERIES, "fetch_date")
    firsts = days.groupBy(*SERIES).agg(F.min("fetch_date").alias("first_date"))
    newest = days.agg(F.max("fetch_date").alias("_newest"))
    firsts = firsts.crossJoin(newest).withColumn("cohort_week", week_monday("first_date"))
    eligible = firsts.select(
        "cohort_week",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(max_day), F.datediff("_newest", "first_date")))).alias("day"),
    ).groupBy("cohort_week", "day").agg(F.count(F.lit(1)).alias("eligible"))
    survivors = days.join(firsts.select(*SERIES, "first_date", "cohort_week"), SERIES).select(
        "cohort_week", F.datediff("fetch_date", "first_date").alias("day")
    ).where(F.col("day") <= max_day).groupBy("cohort_week", "day").agg(F.count(F.lit(1)).alias("survivors"))
    out = eligible.join(survivors, ["cohort_week", "day"], "left").select(
        "cohort_week", F.col("day").cast("int").alias("day"), "eligible",
        F.coalesce("survivors", F.lit(0)).cast("long").alias("survivors"),
    ).withColumn("survival_pct", share("survivors", "eligible", 100.0))
    if latest is not None:
        mature = out.select("cohort_week").distinct().crossJoin(newest).where(
            F.datediff("_newest", "cohort_week") >= 7
        )
        chosen = top_k_per(mature, [], [F.col("cohort_week").desc()], latest).select("cohort_week")
        out = out.join(chosen, "cohort_week", "left_semi")
    return out


def cohort_exemplars(hist: DataFrame, max_day: int = 6, k: int = 3) -> DataFrame:
    """Per entry cohort and day N: the ``k`` series seen that day with the best rank that day."""
    days = hist.where("is_day_last").select(*SERIES, "fetch_date", "trending_rank", "video_title")
    firsts = days.groupBy(*SERIES).agg(F.min("fetch_date").alias("first_date"))
    seen = days.join(firsts, SERIES).select(
        week_monday("first_date").alias("cohort_week"), F.datediff("fetch_date", "first_date").alias("day"),
        *SERIES, "trending_rank", "video_title").where(F.col("day") <= max_day)
    top = top_k_per(seen, ["cohort_week", "day"], [F.col("trending_rank").asc_nulls_last(), F.col("id"),
                                                   F.col("region_code")], k)
    return top.select("cohort_week", F.col("day").cast("int").alias("day"), "position", *SERIES, "trending_rank",
                      "video_title")


def filter_lifecycles(life: DataFrame, market: str | None = None, category: str | None = None,
                      band: str | None = None, text: str | None = None) -> DataFrame:
    """Explorer filters: equality on market, category and band; a literal, case-insensitive
    substring of the last title (trimmed; blank means no filter)."""
    out = life
    if market is not None:
        out = out.where(F.col("region_code") == F.lit(market))
    if category is not None:
        out = out.where(F.col("category_name") == F.lit(category))
    if band is not None:
        out = out.where(F.col("entry_band") == F.lit(band))
    if text is not None and text.strip():
        out = out.where(F.lower(F.col("last_title")).contains(F.lower(F.lit(text.strip()))))
    return out


def lifecycle_order() -> list[Column]:
    """Explorer order: longest-lived first, then best entry rank, then the series key."""
    return [F.col("lifetime_days").desc(), F.col("entry_rank").asc_nulls_last(), F.col("id"), F.col("region_code")]


def search_lifecycles(life: DataFrame, market: str | None = None, category: str | None = None,
                      band: str | None = None, text: str | None = None, k: int = 500) -> DataFrame:
    """Lifecycle explorer: filtered series, longest-lived first, at most ``k``."""
    found = filter_lifecycles(life, market, category, band, text)
    top = top_k_per(found, [], lifecycle_order(), k)
    return top.select("position", "id", "region_code", "last_title", "lifetime_days", "entry_rank", "entry_band")


EXPORT_COLUMNS = ["id", "region_code", "last_title", "channel_name", "category_name", "first_date", "last_date",
                  "lifetime_days", "entry_rank", "latest_rank", "entry_band"]


def export_lifecycles(life: DataFrame, path: str, market: str | None = None, category: str | None = None,
                      band: str | None = None, text: str | None = None) -> DataFrame:
    """Write every matching lifecycle, ordered, as one CSV file with a header under ``path``.

    One task sorts and writes the rows, as a one-file download needs.  Titles keep their
    blanks; quotes inside them are doubled.  Returns the rows written.
    """
    rows = filter_lifecycles(life, market, category, band, text).select(*EXPORT_COLUMNS).orderBy(*lifecycle_order())
    (rows.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows


# DuckDB statements of the lifecycle reports, used by the test suite as oracles.
LIFECYCLES_CTE = HISTORY_SQL + """
, lastv AS (
  SELECT id, region_code,
    arg_max(video_title, trending_observations) FILTER (WHERE video_title IS NOT NULL) AS last_title,
    arg_max(channel_name, trending_observations) FILTER (WHERE channel_name IS NOT NULL) AS channel_name,
    arg_max(category_name, trending_observations) FILTER (WHERE category_name IS NOT NULL) AS category_name
  FROM hist GROUP BY ALL),
dl AS (
  SELECT id, region_code, min(fetch_date) AS first_date, max(fetch_date) AS last_date, count(*) AS lifetime_days,
    arg_min_null(trending_rank, fetch_date) AS entry_rank, arg_max_null(trending_rank, fetch_date) AS latest_rank
  FROM hist WHERE is_day_last GROUP BY ALL),
life AS (
  SELECT dl.id, dl.region_code, first_date, last_date, lifetime_days, entry_rank, latest_rank, last_title,
    channel_name, category_name, lifetime_days AS daily_rows, CAST(date_trunc('week', first_date) AS DATE) AS cohort_week,
    CASE WHEN entry_rank IS NULL THEN NULL WHEN entry_rank <= 10 THEN 'Top 10' WHEN entry_rank <= 50 THEN 'Rank 11-50'
         WHEN entry_rank <= 100 THEN 'Rank 51-100' ELSE '101+' END AS entry_band
  FROM dl JOIN lastv USING (id, region_code))
"""

DAILY_LIFECYCLE_SQL = LIFECYCLES_CTE + "SELECT * FROM life"

LIFECYCLE_SUMMARY_SQL = HISTORY_SQL + """
, pk AS (SELECT *, min(trending_rank) OVER (PARTITION BY id, region_code) AS _peak FROM hist)
SELECT id, region_code, min(fetch_timestamp) AS first_seen, max(fetch_timestamp) AS last_seen, count(*) AS observations,
  count(DISTINCT fetch_date) AS active_days, min(trending_rank) AS peak_rank,
  min(fetch_timestamp) FILTER (WHERE trending_rank = _peak) AS peak_at,
  (epoch_us(max(fetch_timestamp)) - epoch_us(min(fetch_timestamp))) / 3600000000.0 AS span_hours,
  (epoch_us(min(fetch_timestamp) FILTER (WHERE trending_rank = _peak)) - epoch_us(min(fetch_timestamp)))
    / 3600000000.0 AS hours_to_peak
FROM pk GROUP BY id, region_code
"""

REENTRY_RATE_SQL = HISTORY_SQL + """
, d AS (SELECT DISTINCT id, region_code, fetch_date FROM hist),
g AS (SELECT id, region_code,
        coalesce(bool_or(gap > 1), false) AS re
      FROM (SELECT *, fetch_date - lag(fetch_date) OVER (PARTITION BY id, region_code ORDER BY fetch_date) AS gap FROM d)
      GROUP BY ALL)
SELECT count(*) AS series, count(*) FILTER (WHERE re) AS reentering_series,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE re)) / count(*)::DOUBLE END AS reentry_rate FROM g
"""

LIFECYCLE_KPIS_SQL = LIFECYCLES_CTE + """
SELECT count(*) AS series, quantile_cont(lifetime_days, 0.5) AS median_lifetime,
  avg(CASE WHEN lifetime_days >= 2 THEN 1.0 ELSE 0.0 END) AS share_two_plus, max(lifetime_days) AS longest_lifetime,
  count(*) < 10 AS small_sample FROM life
"""

LIFETIME_DISTRIBUTION_SQL = LIFECYCLES_CTE + """
SELECT CASE WHEN lifetime_days >= 7 THEN '7+' ELSE CAST(lifetime_days AS VARCHAR) END AS bucket, count(*) AS series,
  count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM life GROUP BY 1
"""

ENTRY_RANK_LIFETIME_SQL = LIFECYCLES_CTE + """
, bands AS (SELECT * FROM (VALUES ('Top 10'), ('Rank 11-50'), ('Rank 51-100')) t(band)),
s AS (SELECT entry_band AS band, count(*) AS series, quantile_cont(lifetime_days, 0.5) AS median_lifetime
      FROM life WHERE entry_rank <= 100 GROUP BY 1),
j AS (SELECT b.band, coalesce(s.series, 0) AS series, s.median_lifetime FROM bands b LEFT JOIN s USING (band))
SELECT band, series, median_lifetime,
  (sum(series) OVER () >= 10) AND (sum(CASE WHEN series >= 5 THEN 1 ELSE 0 END) OVER () >= 2) AS reliable FROM j
"""

LIFECYCLE_EXEMPLARS_SQL = LIFECYCLES_CTE + """
SELECT * FROM (
  SELECT CASE WHEN lifetime_days >= 7 THEN '7+' ELSE CAST(lifetime_days AS VARCHAR) END AS bucket,
    CAST(row_number() OVER (PARTITION BY CASE WHEN lifetime_days >= 7 THEN '7+' ELSE CAST(lifetime_days AS VARCHAR) END
      ORDER BY entry_rank NULLS LAST, id, region_code) AS INT) AS position,
    id, region_code, entry_rank, lifetime_days, last_title FROM life) WHERE position <= 3
"""

SEARCH_LIFECYCLES_SQL = LIFECYCLES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_days DESC, entry_rank NULLS LAST, id, region_code) AS INT) AS position,
  id, region_code, last_title, lifetime_days, entry_rank, entry_band FROM life
ORDER BY position LIMIT 500
"""

EXPORT_LIFECYCLES_SQL = LIFECYCLES_CTE + """
SELECT id, region_code, last_title, channel_name, category_name, first_date, last_date, lifetime_days, entry_rank,
  latest_rank, entry_band FROM life
"""

COHORT_SURVIVAL_SQL = HISTORY_SQL + """
, d AS (SELECT DISTINCT id, region_code, fetch_date FROM hist),
f AS (SELECT id, region_code, min(fetch_date) AS first_date FROM d GROUP BY ALL),
mx AS (SELECT max(fetch_date) AS newest FROM d),
e AS (SELECT CAST(date_trunc('week', first_date) AS DATE) AS cohort_week, n.day, count(*) AS eligible
      FROM f, mx, range(0, 7) n(day) WHERE newest - first_date >= n.day GROUP BY ALL),
s AS (SELECT CAST(date_trunc('week', f.first_date) AS DATE) AS cohort_week, d.fetch_date - f.first_date AS day,
        count(*) AS survivors
      FROM d JOIN f USING (id, region_code) WHERE d.fetch_date - f.first_date <= 6 GROUP BY ALL)
SELECT e.cohort_week, CAST(e.day AS INT) AS day, eligible, coalesce(survivors, 0) AS survivors,
  coalesce(survivors, 0) * 100.0 / eligible AS survival_pct
FROM e LEFT JOIN s ON s.cohort_week = e.cohort_week AND s.day = e.day
"""

COHORT_EXEMPLARS_SQL = HISTORY_SQL + """
, d AS (SELECT id, region_code, fetch_date, trending_rank, video_title FROM hist WHERE is_day_last),
f AS (SELECT id, region_code, min(fetch_date) AS first_date FROM d GROUP BY ALL),
s AS (SELECT CAST(date_trunc('week', f.first_date) AS DATE) AS cohort_week, CAST(d.fetch_date - f.first_date AS INT) AS day,
        d.id, d.region_code, d.trending_rank, d.video_title
      FROM d JOIN f USING (id, region_code) WHERE d.fetch_date - f.first_date <= 6)
SELECT cohort_week, day, position, id, region_code, trending_rank, video_title FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cohort_week, day ORDER BY trending_rank NULLS LAST, id, region_code)
    AS INT) AS position FROM s) WHERE position <= 3
"""
