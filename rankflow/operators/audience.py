"""How videos and their tags reach the boards: tags per market, time from publication, spread between markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions import exact_quantiles, hours_between, parse_iso_timestamp, share, window_start
from rankflow.functions.columns import last_non_null
from rankflow.operators import prepare as pr


def tag_trends(raw: DataFrame) -> DataFrame:
    """Per market and tag: videos, channels, board rows, mean and best rank.

    Tags are compared in lower case without outer blanks; one repeated within a row counts once.
    """
    rows = pr.board_rows(pr.normalize_observations(raw, F.col("snippet.tags").alias("tags")))
    tags = F.array_distinct(F.transform("tags", lambda t: F.lower(F.trim(t))))
    tagged = rows.select("region_code", "id", "channel_id", "trending_rank", F.explode(tags).alias("tag")).where(
        F.length("tag") > 0)
    return tagged.groupBy("region_code", "tag").agg(
        F.countDistinct("id").alias("videos"), F.countDistinct("channel_id").alias("channels"),
        F.count(F.lit(1)).alias("observations"), F.avg("trending_rank").alias("mean_rank"),
        F.min("trending_rank").alias("best_rank"))


def time_to_board(raw: DataFrame) -> DataFrame:
    """Per market and category: series, median hours from publication to the board, percent within a day.

    Series already there in their market's first snapshot are left out, as their entry was not
    seen, and so are those published at an unknown time or after they were first seen.
    """
    published = parse_iso_timestamp("snippet.publishedAt").alias("published_at")
    hist = pr.with_momentum(pr.board_rows(pr.normalize_observations(raw, published)))
    named = F.when(F.length(F.trim("category_name")) > 0, F.col("category_name"))
    series = hist.groupBy(*pr.SERIES).agg(
        F.min("fetch_timestamp").alias("entered_at"), F.min_by("published_at", "trending_observations").alias("published_at"),
        F.coalesce(last_non_null(named, "trending_observations"), F.lit("Unknown")).alias("category_name"))
    first = series.groupBy("region_code").agg(F.min("entered_at").alias("_first_snapshot"))
    hours = hours_between("published_at", "entered_at")
    seen = series.join(first, "region_code").where(F.col("entered_at") > F.col("_first_snapshot")).select(
        "region_code", "category_name", hours.alias("hours")).where(F.col("hours") >= 0)
    keys = ["region_code", "category_name"]
    counts = seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("series"), F.count_if(F.col("hours") <= 24).alias("_soon"))
    medians = exact_quantiles(seen, keys, "hours", {"median_hours": 0.5})
    return counts.join(medians, keys).select(*keys, "series", "median_hours",
                                             share("_soon", "series", 100.0).alias("within_day_pct"))


def market_spread(hist: DataFrame) -> DataFrame:
    """Per pair of markets: videos they share, which of them shows those first, and by how long.

    A video enters a market in the window of its earliest row there.  It has one entry per
    market, so pairing its entries is bounded by the number of markets, not by its rows.
    """
    entries = hist.groupBy("id", "region_code").agg(window_start(F.min("fetch_timestamp")).alias("entry"))
    a = entries.select("id", F.col("region_code").alias("region_a"), F.col("entry").alias("_a"))
    b = entries.select("id", F.col("region_code").alias("region_b"), F.col("entry").alias("_b"))
    lead = F.col("lead_hours")
    # Leads are multiples of the window, so the values that a median keeps are few.
    pairs = a.join(b, "id").where(F.col("region_a") < F.col("region_b")).withColumn(
        "lead_hours", hours_between("_a", "_b")).groupBy("region_a", "region_b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(lead > 0).alias("a_first"), F.count_if(lead < 0).alias("b_first"),
        F.count_if(lead == 0).alias("together"), F.median(lead).alias("median_lead_hours"))
    sizes = entries.groupBy("region_code").agg(F.count(F.lit(1)).alias("_videos"))
    out = pairs.join(sizes.select(F.col("region_code").alias("region_a"), F.col("_videos").alias("_in_a")), "region_a").join(
        sizes.select(F.col("region_code").alias("region_b"), F.col("_videos").alias("_in_b")), "region_b")
    return out.select("region_a", "region_b", "shared", "a_first", "b_first", "together", "median_lead_hours",
                      share("shared", F.col("_in_a") + F.col("_in_b") - F.col("shared")).alias("overlap"))


# DuckDB statements of the same reports, used by the test suite as oracles.
TAG_TRENDS_SQL = pr.HISTORY_SQL + """
, t AS (SELECT region_code, id, channel_id, trending_rank,
          unnest(list_distinct(list_transform(tags, lambda x: lower(trim(x))))) AS tag FROM hist)
SELECT region_code, tag, count(DISTINCT id) AS videos, count(DISTINCT channel_id) AS channels, count(*) AS observations,
  avg(trending_rank) AS mean_rank, min(trending_rank) AS best_rank
FROM t WHERE tag <> '' GROUP BY region_code, tag
"""

TIME_TO_BOARD_SQL = pr.HISTORY_SQL + r"""
, s AS (SELECT id, region_code, min(fetch_timestamp) AS entered_at,
          arg_min_null(published_at, trending_observations) AS published,
          coalesce(arg_max(category_name, trending_observations) FILTER (WHERE trim(category_name) <> ''), 'Unknown')
            AS category_name
        FROM hist GROUP BY id, region_code),
f AS (SELECT region_code, min(fetch_timestamp) AS first_snapshot FROM hist GROUP BY region_code),
h AS (SELECT s.region_code, category_name, (epoch_us(entered_at) - epoch_us(CASE WHEN regexp_full_match(published,
          '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
        THEN try_cast(published AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) / 3600000000.0 AS hours
      FROM s JOIN f USING (region_code) WHERE entered_at > first_snapshot)
SELECT region_code, category_name, count(*) AS series, quantile_cont(hours, 0.5) AS median_hours,
  count(*) FILTER (WHERE hours <= 24) * 100.0 / count(*) AS within_day_pct
FROM h WHERE hours >= 0 GROUP BY region_code, category_name
"""

MARKET_SPREAD_SQL = pr.HISTORY_SQL + """
, e AS (SELECT id, region_code, time_bucket(INTERVAL 6 HOUR, min(fetch_timestamp)) AS entry FROM hist GROUP BY ALL),
n AS (SELECT region_code, count(*) AS videos FROM e GROUP BY region_code),
p AS (SELECT a.region_code AS region_a, b.region_code AS region_b, epoch_us(b.entry) - epoch_us(a.entry) AS lead
      FROM e a JOIN e b ON a.id = b.id AND a.region_code < b.region_code)
SELECT region_a, region_b, count(*) AS shared, count(*) FILTER (WHERE lead > 0) AS a_first,
  count(*) FILTER (WHERE lead < 0) AS b_first, count(*) FILTER (WHERE lead = 0) AS together,
  quantile_cont(lead / 3600000000.0, 0.5) AS median_lead_hours,
  count(*) / (any_value(na.videos) + any_value(nb.videos) - count(*))::DOUBLE AS overlap
FROM p JOIN n na ON na.region_code = region_a JOIN n nb ON nb.region_code = region_b GROUP BY region_a, region_b
"""
