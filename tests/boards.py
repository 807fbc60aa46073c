"""Build small board tables in the archive's raw shape for tests.

Every row here is made up for the tests: ids, titles and counters are invented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNIPPET = T.StructType([T.StructField(n, T.StringType()) for n in
                        ("title", "channelTitle", "channelId", "publishedAt", "categoryId", "description")]
                       + [T.StructField("tags", T.ArrayType(T.StringType()))])
STATS = T.StructType([T.StructField(n, T.StringType()) for n in ("viewCount", "likeCount", "commentCount")])
ENTRIES = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("region_code", T.StringType()), T.StructField("fetch_timestamp", T.StringType()),
    T.StructField("fetch_date", T.StringType()), T.StructField("trending_rank", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("etag", T.StringType()),
    T.StructField("snippet", SNIPPET), T.StructField("statistics", STATS),
    T.StructField("content_details", T.StructType([T.StructField("duration", T.StringType())])),
    T.StructField("category_name", T.StringType()), T.StructField("channel_name", T.StringType()),
    T.StructField("channel_subscriber_count", T.StringType()), T.StructField("channel_view_count", T.StringType()),
    T.StructField("channel_video_count", T.StringType()), T.StructField("schema_version", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def _text(v):
    return None if v is None else str(v)


def entries(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as dicts with keys market, time (``YYYY-MM-DD HH:MM`` UTC), id, rank, views, likes,
    comments and optionally snapshot, category, channel, subscribers, title, timestamp (raw text)."""
    snaps: dict = {}
    out = []
    for r in rows:
        when = dt.datetime.strptime(r["time"], "%Y-%m-%d %H:%M")
        key = (r["market"], r["time"], r.get("snapshot"))
        sid = r.get("snapshot") or snaps.setdefault(key, 1000 + len(snaps))
        ts = r.get("timestamp", when.strftime("%Y-%m-%dT%H:%M:%S+00:00"))
        out.append((
            sid, r["id"], r["market"], ts, when.strftime("%Y-%m-%d"), _text(r.get("rank")), "board#video", "e",
            (r.get("title", f"title {r['id']}"), r.get("channel", "chan"), r.get("channel_id", "UCx"),
             "2023-12-30T00:00:00Z", "10", "text", ["t"]),
            None if r.get("no_stats") else (_text(r.get("views")), _text(r.get("likes")), _text(r.get("comments"))),
            ("PT1M",), r.get("category", "Music"), r.get("channel", "chan"), _text(r.get("subscribers", 1000)),
            "50000", "10", "1.0", when + dt.timedelta(minutes=5),
        ))
    return spark.createDataFrame(out, ENTRIES)


# The hand-worked board: two markets, four snapshots in one, one in the other.
HAND_BOARD = [
    dict(market="US", time="2024-01-01 12:00", id="a", rank=1, views=100, likes=10, comments=0),
    dict(market="US", time="2024-01-01 12:00", id="b", rank=2, views=0, likes=0, comments=0),
    dict(market="US", time="2024-01-01 18:00", id="b", rank=1, views=600, likes=30, comments=30),
    dict(market="US", time="2024-01-01 18:00", id="c", rank=2, views=50, likes=None, comments=1),
    dict(market="US", time="2024-01-02 09:00", id="a", rank=1, views=520, likes=20, comments=6),
    dict(market="US", time="2024-01-02 09:00", id="b", rank=2, views=900, likes=45, comments=45),
    dict(market="US", time="2024-01-04 09:00", id="a", rank=1, views=1000, likes=40, comments=10),
    dict(market="CA", time="2024-01-01 12:01", id="a", rank=1, views=100, likes=10, comments=0),
]
