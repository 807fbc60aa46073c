"""Data-quality reports: duplicates, missing fields, snapshot size, market coverage,
collection gaps and cadence, enrichment coverage, schema versions and lateness.

Reports that describe the raw archive read every ``board_entries`` row (typed by
``normalize_observations``); reports about collection read the board rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions import bround_long, exact_quantiles, hours_between, parse_iso_timestamp, share
from rankflow.functions.frames import top_k_per
from rankflow.operators.prepare import HISTORY_SQL

# Raw fields checked for missing values, in report order.
MISSING_FIELDS = [
    "id", "fetch_timestamp", "trending_rank", "snippet.title", "snippet.channelId", "snippet.publishedAt",
    "statistics.viewCount", "statistics.likeCount", "statistics.commentCount", "category_name", "channel_name",
    "channel_subscriber_count", "schema_version",
]
# Fields a legacy snapshot may lack, checked per schema version.
VERSIONED_FIELDS = ["category_name", "channel_name", "channel_subscriber_count", "channel_view_count",
                    "channel_video_count", "statistics", "snippet"]
CHANNEL_FIELDS = ["channel_name", "channel_subscriber_count", "channel_view_count", "channel_video_count"]
# Markets that the collector is meant to cover.
EXPECTED_MARKETS = ("US", "IN", "GB", "CA")
PROFILED_COLUMNS = ["trending_rank", "view_count", "like_count", "comment_count", "channel_subscriber_count"]


def _explode_cells(df: DataFrame, keys: Sequence[str], cells: list[Column]) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*cells)).alias("_cell")).select(*keys, "_cell.*")


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """Keys (id, market, capture text) occurring more than once, NULLs equal: copies and surplus."""
    key = ["id", "region_code", "fetch_timestamp"]
    counts = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    total = raw.agg(F.count(F.lit(1)).alias("_all"))
    return counts.where(F.col("copies") > 1).crossJoin(total).select(
        *key, "copies", (F.col("copies") - 1).alias("surplus"),
        share("copies", "_all", 100.0).alias("pct_of_rows"))


def duplicate_members(raw: DataFrame) -> DataFrame:
    """Every raw row whose observation key occurs more than once (a null-safe semi join)."""
    key = ["id", "region_code", "fetch_timestamp"]
    dups = raw.groupBy(*key).count().where(F.col("count") > 1).drop("count")
    cond = [raw[c].eqNullSafe(dups[c]) for c in key]
    return raw.join(dups, cond, "left_semi")


def repeated_items(hist: DataFrame, k: int | None = 10) -> DataFrame:
    """Videos with more than one board row, most observed first, and how many such videos exist."""
    counts = hist.groupBy("id").agg(F.count(F.lit(1)).alias("observations")).where(F.col("observations") > 1)
    total = counts.agg(F.count(F.lit(1)).alias("repeated_items"))
    top = counts.orderBy(F.col("observations").desc(), "id")
    if k is not None:
        top = top.limit(k)
    return top.crossJoin(total)


def missing_fields(raw: DataFrame, by_date: bool = False) -> DataFrame:
    """NULL count and percent per raw field (optionally per capture date).

    A blank string is not missing, except for the capture time, which is missing
    when blank or not ISO 8601.
    """
    def missing(field: str) -> Column:
        if field == "fetch_timestamp":
            return parse_iso_timestamp("fetch_timestamp").isNull()
        return F.col(field).isNull()

    keys = ["fetch_date"] if by_date else []
    grouped = raw.groupBy(*keys) if keys else raw
    counts = grouped.agg(F.count(F.lit(1)).alias("rows"),
                         *[F.count_if(missing(f)).alias(f"_m{i}") for i, f in enumerate(MISSING_FIELDS)])
    cells = [F.struct(F.lit(f).alias("field"), F.col(f"_m{i}").alias("missing")) for i, f in enumerate(MISSING_FIELDS)]
    out = _explode_cells(counts, [*keys, "rows"], cells)
    date = F.col("fetch_date") if by_date else F.lit(None).cast("string")
    return out.select(date.alias("fetch_date"), "field", "rows", "missing",
                      share("missing", "rows", 100.0).alias("missing_pct"))


def unparsed_timestamps(raw: DataFrame) -> DataFrame:
    """Raw rows whose capture time is blank or not ISO 8601."""
    return raw.where(parse_iso_timestamp("fetch_timestamp").isNull())


def snapshot_sizes(hist: DataFrame) -> DataFrame:
    """Board rows per snapshot (market and capture time), repeats counted."""
    return hist.groupBy("region_code", "fetch_timestamp").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_completeness(hist: DataFrame, expected: int = 100) -> DataFrame:
    """Rows per snapshot against ``expected`` with per-market statistics of snapshot size."""
    snaps = snapshot_sizes(hist)
    per_market = snaps.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("market_snapshots"), F.min("rows").alias("market_min"),
        F.max("rows").alias("market_max"), F.avg("rows").alias("market_mean"),
        F.median("rows").alias("market_median"))
    return snaps.join(per_market, "region_code").select(
        "region_code", "fetch_timestamp", "rows", (F.lit(expected) - F.col("rows")).alias("shortfall"),
        share("rows", F.lit(expected), 100.0).alias("pct"),
        F.when(F.col("rows") >= expected, "complete").otherwise("below_expected").alias("status"),
        "market_snapshots", "market_min", "market_max", "market_mean", "market_median")


def snapshot_status_summary(completeness: DataFrame) -> DataFrame:
    """Snapshots per completeness status."""
    return completeness.groupBy("status").agg(F.count(F.lit(1)).alias("snapshots"))


def smallest_snapshots(hist: DataFrame, k: int = 15, expected: int = 100) -> DataFrame:
    """The ``k`` snapshots with the fewest rows over all markets, to find captures that were cut short."""
    smallest = top_k_per(snapshot_sizes(hist), [], [F.col("rows"), F.col("region_code"), F.col("fetch_timestamp")], k)
    return smallest.select(
        "position", "region_code", "fetch_timestamp", "rows", (F.lit(expected) - F.col("rows")).alias("shortfall"),
        share("rows", F.lit(expected), 100.0).alias("pct"))


def market_completeness(hist: DataFrame, markets: Sequence[str] | None = None) -> DataFrame:
    """Per UTC date: markets present, their count, expected markets missing and a complete flag."""
    per_day = hist.groupBy("fetch_date").agg(F.sort_array(F.collect_set("region_code")).alias("present"))
    if markets is None:
        expected = hist.agg(F.sort_array(F.collect_set("region_code")).alias("_expected"))
    else:
        expected = hist.sparkSession.range(1).select(
            F.sort_array(F.array(*[F.lit(m) for m in markets])).alias("_expected"))
    out = per_day.crossJoin(expected).select(
        "fetch_date", "present", F.size("present").alias("present_count"),
        F.sort_array(F.array_except("_expected", "present")).alias("missing"))
    return out.withColumn("complete", F.size("missing") == 0)


def snapshot_gaps(hist: DataFrame) -> DataFrame:
    """Hours between consecutive distinct capture times of each market."""
    snaps = hist.select("region_code", "fetch_timestamp").distinct()
    w = Window.partitionBy("region_code").orderBy("fetch_timestamp")
    prev = F.lag("fetch_timestamp").over(w)
    return snaps.select("region_code", prev.alias("gap_start"), F.col("fetch_timestamp").alias("gap_end")).where(
        F.col("gap_start").isNotNull()).withColumn("gap_hours", hours_between("gap_start", "gap_end"))


def collection_gaps(hist: DataFrame, interval: float = 6.0, tolerance: float = 9.0) -> DataFrame:
    """Gaps over ``tolerance`` hours with the number of ``interval``-hour windows missed."""
    gaps = snapshot_gaps(hist).where(F.col("gap_hours") > tolerance)
    return gaps.select("region_code", "gap_start", "gap_end", "gap_hours",
                       F.greatest(F.lit(1), bround_long(F.col("gap_hours") / interval) - 1).alias("missing_windows"))


def gap_summary(gaps: DataFrame) -> DataFrame:
    """Per market: outages, windows missed and the longest gap."""
    return gaps.groupBy("region_code").agg(F.count(F.lit(1)).alias("gaps"),
                                            F.sum("missing_windows").alias("missing_windows"),
                                            F.max("gap_hours").alias("longest_gap_hours"))


def collection_cadence(hist: DataFrame) -> DataFrame:
    """Per market with two or more snapshots: gap count, mean, median and longest gap."""
    gaps = snapshot_gaps(hist)
    stats = gaps.groupBy("region_code").agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap_hours").alias("mean_gap"),
                                             F.max("gap_hours").alias("max_gap"))
    med = exact_quantiles(gaps, ["region_code"], "gap_hours", {"median_gap": 0.5})
    return stats.join(med, "region_code", "left").select("region_code", "gaps", "mean_gap", "median_gap", "max_gap")


def longest_gaps(hist: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest pauses between consecutive snapshots of a market, over all markets together."""
    return top_k_per(snapshot_gaps(hist), [], [F.col("gap_hours").desc(), F.col("region_code"), F.col("gap_start")],
                     k).select("position", "region_code", "gap_start", "gap_end", "gap_hours")


def market_coverage(hist: DataFrame, expected: Sequence[str] = EXPECTED_MARKETS) -> DataFrame:
    """Expected markets that have rows or lack them, and markets with rows that nobody expected."""
    seen = hist.groupBy("region_code").agg(F.countDistinct("fetch_date").alias("days"),
                                           F.count(F.lit(1)).alias("observations"))
    wanted = hist.sparkSession.createDataFrame([(m, True) for m in sorted(set(expected))],
                                               "region_code string, _expected boolean")
    status = (F.when(F.col("observations").isNull(), "missing").when(F.col("_expected"), "present")
              .otherwise("unexpected"))
    return seen.join(wanted, "region_code", "full").select(
        "region_code", status.alias("status"), F.coalesce("days", F.lit(0)).alias("days"),
        F.coalesce("observations", F.lit(0)).alias("observations"))


def collection_report(hist: DataFrame, expected: int = 100) -> DataFrame:
    """Per market: snapshots by completeness, their mean and least size, and what outages cost."""
    rows = F.col("rows")
    sizes = snapshot_sizes(hist).groupBy("region_code").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(rows >= expected).alias("complete"),
        F.count_if(rows < expected).alias("below_expected"),
        F.avg(share(rows, F.lit(expected), 100.0)).alias("mean_pct"), F.min(rows).alias("smallest"))
    outages = gap_summary(collection_gaps(hist))
    return sizes.join(outages, "region_code", "left").select(
        *sizes.columns, F.coalesce("gaps", F.lit(0)).alias("gap_events"),
        F.coalesce("missing_windows", F.lit(0)).alias("missing_windows"), "longest_gap_hours")


def enrichment_coverage(raw: DataFrame) -> DataFrame:
    """Category and full-channel enrichment by market, by schema version and overall.

    One pass: Spark's grouping sets expand each row into its three groupings.
    """
    rows = raw.select(
        "region_code",
        F.coalesce("schema_version", F.lit("legacy")).alias("_version"),
        (F.col("category_name").isNotNull() & (F.trim("category_name") != "")).alias("_cat"),
        F.reduce(F.array(*[F.col(c).isNotNull() for c in CHANNEL_FIELDS]), F.lit(True),
                 lambda acc, x: acc & x).alias("_enriched"),
        F.reduce(F.array(*[F.col(c).isNull() for c in CHANNEL_FIELDS]), F.lit(True),
                 lambda acc, x: acc & x).alias("_absent"),
    )
    agg = rows.groupingSets([["region_code"], ["_version"], []], "region_code", "_version").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("rows"), F.count_if("_cat").alias("category_present"),
        F.count_if("_enriched").alias("enriched"), F.count_if("_absent").alias("all_channel_absent"))
    grouping = F.when(F.col("_g") == 1, "market").when(F.col("_g") == 2, "version").otherwise("overall")
    value = F.when(F.col("_g") == 1, F.col("region_code")).when(F.col("_g") == 2, F.col("_version"))
    return agg.select(grouping.alias("grouping"), value.alias("value"), "rows", "category_present", "enriched",
                      "all_channel_absent", share("category_present", "rows", 100.0).alias("category_pct"),
                      share("enriched", "rows", 100.0).alias("enriched_pct"))


def schema_version_mix(raw: DataFrame) -> DataFrame:
    """Per schema version and versioned field: rows, NULL rows, and whether the field is absent."""
    rows = raw.select(F.coalesce("schema_version", F.lit("legacy")).alias("version"), *VERSIONED_FIELDS)
    counts = rows.groupBy("version").agg(F.count(F.lit(1)).alias("rows"),
                                          *[F.count_if(F.col(f).isNull()).alias(f"_n_{f}") for f in VERSIONED_FIELDS])
    cells = [F.struct(F.lit(f).alias("field"), F.col(f"_n_{f}").alias("null_rows")) for f in VERSIONED_FIELDS]
    out = _explode_cells(counts, ["version", "rows"], cells)
    return out.select("version", "field", "rows", "null_rows", (F.col("null_rows") == F.col("rows")).alias("absent"))


def late_arrivals(files: DataFrame, raw: DataFrame, late_hours: float = 6.0) -> DataFrame:
    """Per market: snapshots, how many landed more than ``late_hours`` after capture, max and median delay."""
    captured = raw.select("snapshot_id", parse_iso_timestamp("fetch_timestamp").alias("_ts")).where(
        F.col("_ts").isNotNull()).groupBy("snapshot_id").agg(F.min("_ts").alias("_captured"))
    snaps = files.join(captured, "snapshot_id").select(
        "region_code", hours_between("_captured", "landed_at").alias("delay_hours"))
    stats = snaps.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(F.col("delay_hours") > late_hours).alias("late_snapshots"),
        F.max("delay_hours").alias("max_delay_hours"))
    med = exact_quantiles(snaps, ["region_code"], "delay_hours", {"median_delay_hours": 0.5})
    return stats.join(med, "region_code", "left")


def dimension_values(hist: DataFrame) -> DataFrame:
    """Distinct non-NULL markets, categories and channels, exactly as stored."""
    parts = [hist.select(F.lit(d).alias("dimension"), F.col(d).alias("value")).where(F.col("value").isNotNull())
             for d in ("region_code", "category_name", "channel_name")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def content_history(hist: DataFrame) -> DataFrame:
    """Narrow per-row table for content analysis."""
    return hist.select("id", "region_code", "fetch_date", "category_name", "view_velocity", "engagement_rate",
                       "channel_name", "channel_id")


def profile_columns(hist: DataFrame, columns: Sequence[str] = tuple(PROFILED_COLUMNS)) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of numeric columns."""
    long = hist.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in columns
    ])).alias("_cell")).select("_cell.*")
    stats = long.groupBy("column_name").agg(
        F.count("_v").alias("count"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"), F.max("_v").alias("max"))
    quart = exact_quantiles(long, ["column_name"], "_v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = hist.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


# DuckDB statements of the quality reports, used by the test suite as oracles.
DUPLICATE_OBSERVATIONS_SQL = """
SELECT id, region_code, fetch_timestamp, count(*) AS copies, count(*) - 1 AS surplus,
  count(*) * 100.0 / (SELECT count(*) FROM board_entries) AS pct_of_rows
FROM board_entries GROUP BY id, region_code, fetch_timestamp HAVING count(*) > 1
"""

REPEATED_ITEMS_SQL = HISTORY_SQL + """
, c AS (SELECT id, count(*) AS observations FROM hist GROUP BY id HAVING count(*) > 1)
SELECT id, observations, (SELECT count(*) FROM c) AS repeated_items FROM c ORDER BY observations DESC, id LIMIT 10
"""

SNAPSHOT_COMPLETENESS_SQL = HISTORY_SQL + """
, s AS (SELECT region_code, fetch_timestamp, count(*) AS rows FROM hist GROUP BY ALL),
m AS (SELECT region_code, count(*) AS market_snapshots, min(rows) AS market_min, max(rows) AS market_max,
        avg(rows) AS market_mean, quantile_cont(rows, 0.5) AS market_median FROM s GROUP BY ALL)
SELECT region_code, fetch_timestamp, rows, 100 - rows AS shortfall, rows * 100.0 / 100 AS pct,
  CASE WHEN rows >= 100 THEN 'complete' ELSE 'below_expected' END AS status,
  market_snapshots, market_min, market_max, market_mean, market_median
FROM s JOIN m USING (region_code)
"""

MARKET_COMPLETENESS_SQL = HISTORY_SQL + """
, e AS (SELECT list_sort(list(DISTINCT region_code)) AS expected FROM hist),
d AS (SELECT fetch_date, list_sort(list(DISTINCT region_code)) AS present FROM hist GROUP BY 1)
SELECT fetch_date, present, CAST(len(present) AS INT) AS present_count,
  list_sort(list_filter(expected, lambda x: NOT list_contains(present, x))) AS missing,
  len(list_filter(expected, lambda x: NOT list_contains(present, x))) = 0 AS complete
FROM d, e
"""

COLLECTION_GAPS_SQL = HISTORY_SQL + """
, s AS (SELECT DISTINCT region_code, fetch_timestamp FROM hist),
g AS (SELECT region_code, lag(fetch_timestamp) OVER (PARTITION BY region_code ORDER BY fetch_timestamp) AS gap_start,
        fetch_timestamp AS gap_end FROM s)
SELECT region_code, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours,
  greatest(1, CAST(round_even((epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 / 6, 0) AS BIGINT) - 1)
    AS missing_windows
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 9
"""

COLLECTION_CADENCE_SQL = HISTORY_SQL + """
, s AS (SELECT DISTINCT region_code, fetch_timestamp FROM hist),
g AS (SELECT region_code, (epoch_us(fetch_timestamp)
        - epoch_us(lag(fetch_timestamp) OVER (PARTITION BY region_code ORDER BY fetch_timestamp))) / 3600000000.0 AS h
      FROM s)
SELECT region_code, count(h) AS gaps, avg(h) AS mean_gap, quantile_cont(h, 0.5) AS median_gap, max(h) AS max_gap
FROM g WHERE h IS NOT NULL GROUP BY region_code
"""

ENRICHMENT_COVERAGE_SQL = """
, r AS (SELECT region_code, coalesce(schema_version, 'legacy') AS version,
          category_name IS NOT NULL AND trim(category_name) <> '' AS cat,
          channel_name IS NOT NULL AND channel_subscriber_count IS NOT NULL AND channel_view_count IS NOT NULL
            AND channel_video_count IS NOT NULL AS enriched,
          channel_name IS NULL AND channel_subscriber_count IS NULL AND channel_view_count IS NULL
            AND channel_video_count IS NULL AS absent
        FROM board_entries),
g AS (SELECT 'market' AS grouping, region_code AS value, * EXCLUDE (region_code, version) FROM r
      UNION ALL SELECT 'version', version, * EXCLUDE (region_code, version) FROM r
      UNION ALL SELECT 'overall', NULL, * EXCLUDE (region_code, version) FROM r)
SELECT grouping, value, count(*) AS rows, count(*) FILTER (WHERE cat) AS category_present,
  count(*) FILTER (WHERE enriched) AS enriched, count(*) FILTER (WHERE absent) AS all_channel_absent,
  count(*) FILTER (WHERE cat) * 100.0 / count(*) AS category_pct,
  count(*) FILTER (WHERE enriched) * 100.0 / count(*) AS enriched_pct
FROM g GROUP BY grouping, value
""".replace(", r AS", "WITH r AS", 1)

SCHEMA_VERSION_MIX_SQL = """
WITH r AS (SELECT coalesce(schema_version, 'legacy') AS version, * FROM board_entries),
f AS (SELECT * FROM (VALUES ('category_name'), ('channel_name'), ('channel_subscriber_count'),
        ('channel_view_count'), ('channel_video_count'), ('statistics'), ('snippet')) t(field)),
c AS (SELECT version, count(*) AS rows,
        count(*) FILTER (WHERE category_name IS NULL) AS category_name,
        count(*) FILTER (WHERE channel_name IS NULL) AS channel_name,
        count(*) FILTER (WHERE channel_subscriber_count IS NULL) AS channel_subscriber_count,
        count(*) FILTER (WHERE channel_view_count IS NULL) AS channel_view_count,
        count(*) FILTER (WHERE channel_video_count IS NULL) AS channel_video_count,
        count(*) FILTER (WHERE statistics IS NULL) AS statistics,
        count(*) FILTER (WHERE snippet IS NULL) AS snippet FROM r GROUP BY version),
u AS (UNPIVOT c ON category_name, channel_name, channel_subscriber_count, channel_view_count, channel_video_count,
        statistics, snippet INTO NAME field VALUE null_rows)
SELECT version, field, rows, null_rows, null_rows = rows AS absent FROM u
"""

LATE_ARRIVALS_SQL = HISTORY_SQL + """
, cap AS (SELECT snapshot_id, min(fetch_ts) AS captured FROM obs WHERE fetch_ts IS NOT NULL GROUP BY 1),
d AS (SELECT f.region_code,
        (epoch_us(f.landed_at) - epoch_us(cap.captured::TIMESTAMPTZ)) / 3600000000.0 AS delay_hours
      FROM snapshot_files f JOIN cap USING (snapshot_id))
SELECT region_code, count(*) AS snapshots, count(*) FILTER (WHERE delay_hours > 6) AS late_snapshots,
  max(delay_hours) AS max_delay_hours, quantile_cont(delay_hours, 0.5) AS median_delay_hours
FROM d GROUP BY region_code
"""

DIMENSION_VALUES_SQL = HISTORY_SQL + """
SELECT DISTINCT 'region_code' AS dimension, region_code AS value FROM hist WHERE region_code IS NOT NULL
UNION SELECT DISTINCT 'category_name', category_name FROM hist WHERE category_name IS NOT NULL
UNION SELECT DISTINCT 'channel_name', channel_name FROM hist WHERE channel_name IS NOT NULL
"""

CONTENT_HISTORY_SQL = HISTORY_SQL + """
SELECT id, region_code, fetch_date, category_name, view_velocity, engagement_rate, channel_name, channel_id FROM hist
"""

MISSING_FIELDS_SQL = """
WITH r AS (SELECT * FROM board_entries),
c AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE id IS NULL) AS "id",
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(fetch_timestamp,
      '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
      AND try_cast(fetch_timestamp AS TIMESTAMPTZ) IS NOT NULL, false)) AS "fetch_timestamp",
  count(*) FILTER (WHERE trending_rank IS NULL) AS "trending_rank",
  count(*) FILTER (WHERE snippet.title IS NULL) AS "snippet.title",
  count(*) FILTER (WHERE snippet.channelId IS NULL) AS "snippet.channelId",
  count(*) FILTER (WHERE snippet.publishedAt IS NULL) AS "snippet.publishedAt",
  count(*) FILTER (WHERE statistics.viewCount IS NULL) AS "statistics.viewCount",
  count(*) FILTER (WHERE statistics.likeCount IS NULL) AS "statistics.likeCount",
  count(*) FILTER (WHERE statistics.commentCount IS NULL) AS "statistics.commentCount",
  count(*) FILTER (WHERE category_name IS NULL) AS "category_name",
  count(*) FILTER (WHERE channel_name IS NULL) AS "channel_name",
  count(*) FILTER (WHERE channel_subscriber_count IS NULL) AS "channel_subscriber_count",
  count(*) FILTER (WHERE schema_version IS NULL) AS "schema_version" FROM r),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (rows)) INTO NAME field VALUE missing)
SELECT CAST(NULL AS VARCHAR) AS fetch_date, field, rows, missing, missing * 100.0 / rows AS missing_pct FROM u
"""

DUPLICATE_MEMBERS_SQL = """
SELECT b.* FROM board_entries b WHERE EXISTS (
  SELECT 1 FROM (SELECT id, region_code, fetch_timestamp FROM board_entries GROUP BY ALL HAVING count(*) > 1) d
  WHERE b.id IS NOT DISTINCT FROM d.id AND b.region_code IS NOT DISTINCT FROM d.region_code
    AND b.fetch_timestamp IS NOT DISTINCT FROM d.fetch_timestamp)
"""

PROFILE_COLUMNS_SQL = HISTORY_SQL + """
, l AS (UNPIVOT (SELECT CAST(trending_rank AS DOUBLE) AS trending_rank, CAST(view_count AS DOUBLE) AS view_count,
          CAST(like_count AS DOUBLE) AS like_count, CAST(comment_count AS DOUBLE) AS comment_count,
          CAST(channel_subscriber_count AS DOUBLE) AS channel_subscriber_count FROM hist)
        ON trending_rank, view_count, like_count, comment_count, channel_subscriber_count
        INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY column_name
"""

LONGEST_GAPS_SQL = HISTORY_SQL + """
, s AS (SELECT DISTINCT region_code, fetch_timestamp FROM hist),
g AS (SELECT region_code, lag(fetch_timestamp) OVER (PARTITION BY region_code ORDER BY fetch_timestamp) AS gap_start,
        fetch_timestamp AS gap_end FROM s)
SELECT CAST(row_number() OVER (ORDER BY gap_end - gap_start DESC, region_code, gap_start) AS INT) AS position, region_code,
  gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g WHERE gap_start IS NOT NULL ORDER BY position LIMIT 20
"""

SMALLEST_SNAPSHOTS_SQL = HISTORY_SQL + """
, s AS (SELECT region_code, fetch_timestamp, count(*) AS rows FROM hist GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rows, region_code, fetch_timestamp) AS INT) AS position, region_code, fetch_timestamp,
  rows, 100 - rows AS shortfall, rows * 100.0 / 100 AS pct
FROM s ORDER BY position LIMIT 15
"""

MARKET_COVERAGE_SQL = HISTORY_SQL + """
, e AS (SELECT unnest(['US', 'IN', 'GB', 'CA']) AS market),
s AS (SELECT region_code, count(DISTINCT fetch_date) AS days, count(*) AS observations FROM hist GROUP BY region_code)
SELECT coalesce(region_code, market) AS region_code,
  CASE WHEN region_code IS NULL THEN 'missing' WHEN market IS NULL THEN 'unexpected' ELSE 'present' END AS status,
  coalesce(days, 0) AS days, coalesce(observations, 0) AS observations
FROM s FULL JOIN e ON market = region_code
"""

COLLECTION_REPORT_SQL = "WITH c AS (" + SNAPSHOT_COMPLETENESS_SQL + "), g AS (" + COLLECTION_GAPS_SQL + """)
SELECT region_code, count(*) AS snapshots, count(*) FILTER (WHERE status = 'complete') AS complete,
  count(*) FILTER (WHERE status = 'below_expected') AS below_expected, avg(pct) AS mean_pct, min(rows) AS smallest,
  (SELECT count(*) FROM g WHERE g.region_code = c.region_code) AS gap_events,
  (SELECT CAST(coalesce(sum(missing_windows), 0) AS BIGINT) FROM g WHERE g.region_code = c.region_code) AS missing_windows,
  (SELECT max(gap_hours) FROM g WHERE g.region_code = c.region_code) AS longest_gap_hours
FROM c GROUP BY region_code
"""
