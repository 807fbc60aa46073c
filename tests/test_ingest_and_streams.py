"""Landed-file parsing, batch ingest reruns, and streams equal to their batch forms."""

from __future__ import annotations

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from rankflow.plans import boards, collection
from rankflow.sources.tables import board_entries
from rankflow.operators import prepare as pr
from rankflow.streaming import ingest, latest_state
from tests.oracle import normalized


def item(vid, rank, ts, market="US", **extra):
    base = {"id": vid, "snippet": {"title": "t", "channelId": "UCx"}, "statistics": {"viewCount": "10"},
            "fetch_timestamp": ts, "region_code": market, "trending_rank": rank}
    base.update(extra)
    return base


def landed_table(spark):
    """Made-up landed files: envelopes, a bare array, junk, an empty list, a repeated id, a late copy."""
    def env(items, version="1.0"):
        return json.dumps({"metadata": {"schema_version": version}, "items": items})

    bodies = [
        (1, env([item("a", 1, "2024-01-01T06:10:00Z"), item("b", 2, "2024-01-01T06:10:00Z")])),
        (2, json.dumps([item("c", 1, "2024-01-01T12:05:00+00:00")])),
        (3, "<html>503</html>"),
        (4, env([])),
        (5, env([item("a", 1, "2024-01-01T18:00:00Z"), item("a", 2, "2024-01-01T18:00:00Z")])),
        (6, env([item("d", 1, "2024-01-01T07:30:00Z")])),
        (7, '{"metadata": {"schema_version": "1.0"}, "items": [{"id": "x"'),
        (8, env([item("e", 1, "2024-01-01T06:05:00Z")])),
    ]
    rows = [(fid, f"landing/{fid}.json", None, body) for fid, body in bodies]
    return spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, body string").withColumn(
        "landed_at", F.timestamp_seconds(F.col("file_id") * 60 + 1704067200))


def test_exported_titles_survive(spark, odd, scratch_dir):
    from rankflow.operators import lifecycle as lc
    from rankflow.plans.common import load_lifecycles

    title = F.concat(F.lit(' a "b", '), F.coalesce("last_title", F.lit("")), F.lit("\n c "))
    rows = lc.export_lifecycles(load_lifecycles(spark, odd).withColumn("last_title", title), scratch_dir + "/csv")
    part = next(f for f in os.listdir(scratch_dir + "/csv") if f.endswith(".csv"))
    with open(os.path.join(scratch_dir, "csv", part), encoding="utf-8", newline="") as fh:
        titles = [r["last_title"] for r in csv.DictReader(fh)]
    assert sorted(titles) == sorted(r.last_title for r in rows.collect())


SNAPSHOT_FILES = "snapshot_id long, source_path string, region_code string, fetched_at string, landed_at timestamp"


def landed(spark, *bodies):
    """Made-up landed files, numbered from 1, one a minute."""
    rows = [(n, f"landing/{n}.json", body if isinstance(body, str) else json.dumps(body)) for n, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "file_id long, path string, body string").select(
        "file_id", "path", F.timestamp_seconds(F.col("file_id") * 60 + 1704067200).alias("landed_at"), "body")


def test_ingest_stream_reads_holders_from_its_index(spark, scratch_dir):
    files = landed(
        spark, [item("a", 1, "2024-01-01T07:00:00Z")], [item("b", 1, "2024-01-02T07:00:00Z")],
        [item("c", 1, "2024-01-01T06:30:00Z")],  # earlier than the first file, and late
        [item("d", 1, "2024-01-02T08:00:00Z")], "junk")  # later than the second file
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    none = spark.createDataFrame([], SNAPSHOT_FILES)
    for part in ("file_id <= 2", "file_id > 2"):
        files.where(part).coalesce(1).write.mode("append").parquet(landing)
        ingest.ingest_stream(spark, landing, none, out, ck).awaitTermination()
    assert sorted(r.file_id for r in ingest.archived_items(spark, out).collect()) == [2, 3]
    index = {(r.file_id, r.batch_id) for r in spark.read.parquet(f"{out}/index").collect()}
    assert index == {(1, 0), (2, 0), (3, 1)}
    audit = spark.read.parquet(f"{out}/audit").orderBy("batch_id").collect()
    assert [(a.records_fetched, a.records_written, a.error_type) for a in audit] == [(2, 2, None), (2, 1, "REJECTED_FILES")]


def test_latest_state_stream_equals_batch(spark, odd, scratch_dir):
    entries = board_entries(spark, odd)
    landing = os.path.join(scratch_dir, "landing")
    order = entries.select("landed_at").distinct().orderBy("landed_at").collect()
    cut = order[len(order) // 2].landed_at
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    for part in (entries.where(F.col("landed_at") < cut), entries.where(F.col("landed_at") >= cut)):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(entries.schema).parquet(landing)
        latest_state.latest_state_stream(spark, stream, state, ck).awaitTermination()
    got = latest_state.current_latest_state(spark, state)
    want = boards.latest_state(spark, odd).select(*got.columns)
    assert normalized(got.collect()) == normalized(want.collect())


def board_row(snapshot, vid, rank, ts, views="10"):
    """A made-up board row of the US market."""
    return (snapshot, vid, "US", ts, str(rank), (views, None, None), ts)


def run_latest(spark, schema, parts, scratch_dir):
    """The stream's result after each part of the rows has landed, with a restart between parts."""
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    for part in parts:
        rows = spark.createDataFrame(part, "snapshot_id long, id string, region_code string, fetch_timestamp string, "
                                           "trending_rank string, statistics struct<viewCount:string,likeCount:string,commentCount:string>, landed string")
        for field in schema:
            if field.name not in rows.columns:
                rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        rows.select(schema.names).coalesce(1).write.mode("append").parquet(landing)
        latest_state.latest_state_stream(spark, spark.readStream.schema(schema).parquet(landing), out, ck).awaitTermination()
        got = latest_state.current_latest_state(spark, out)
        yield got, pr.latest_state(pr.history(spark.read.schema(schema).parquet(landing))).select(*got.columns)


def test_late_captures_take_the_place_of_kept_ones(spark, odd, scratch_dir):
    schema = board_entries(spark, odd).schema
    parts = [
        [board_row(1, "a", 1, "2024-01-01T07:00:00Z"), board_row(2, "b", 3, "2024-01-01T13:00:00Z", "40"), board_row(2, "b", 3, "2024-01-01T13:00:00Z", "40")],
        [board_row(3, "b", 5, "2024-01-01T06:30:00Z")],  # an earlier capture of the first window, without series a
        [board_row(4, "a", 2, "2024-01-02T01:00:00Z", "x"), board_row(5, "b", 1, "2024-01-01T23:00:00Z", "90")],
    ]
    series = []
    for got, want in run_latest(spark, schema, parts, scratch_dir):
        rows = got.collect()
        assert normalized(rows) == normalized(want.collect())
        series.append(sorted(r.id for r in rows))
    assert series == [["a", "b"], ["b"], ["a", "b"]]
    out = os.path.join(scratch_dir, "out")
    before = normalized(rows)
    assert latest_state.fold_changes(spark, out) == 2 and latest_state.fold_changes(spark, out) == 2
    assert normalized(latest_state.current_latest_state(spark, out).collect()) == before
    assert latest_state.current_latest_state(spark, os.path.join(scratch_dir, "none")).collect() == []


def test_export_writes_one_csv_with_header(spark, sf001, scratch_dir):
    from rankflow.operators import lifecycle as lc
    from rankflow.plans.common import load_lifecycles

    path = os.path.join(scratch_dir, "export")
    rows = lc.export_lifecycles(load_lifecycles(spark, sf001), path, band="Top 10").count()
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[:3] == ["id", "region_code", "last_title"]
    assert rows > 0


def test_jobs_report_what_they_could_not_read(spark, odd, scratch_dir):
    entries, landed = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("board_entries", "landed_files"))
    counts, empty = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "empty")
    typed = collection.normalize_observations(spark, odd, count_path=counts)
    (row,) = spark.read.parquet(counts).collect()
    assert typed.count() == entries.count()
    assert row.unparseable_timestamps == typed.where("fetch_ts IS NULL").count()
    read = {r.file_id for r in collection.read_snapshot_files(spark, odd, empty_path=empty).select("file_id").collect()}
    listed = {r.file_id for r in spark.read.parquet(empty).collect()}
    assert not read & listed and read | listed == {r.file_id for r in landed.select("file_id").collect()}


def test_repeated_runs_tell_their_findings_apart(spark, odd, scratch_dir):
    target = os.path.join(scratch_dir, "quarantine")
    rejected = collection.validate_snapshots(spark, odd, quarantine_path=target).where("not accepted").count()
    once = spark.read.parquet(target).count()
    collection.validate_snapshots(spark, odd, quarantine_path=target)
    runs = spark.read.parquet(target).groupBy("run_id").agg(
        F.count("*").alias("rows"), F.countDistinct("snapshot_id").alias("snapshots"), F.countDistinct("found_at").alias("times"))
    assert [(r.rows, r.snapshots, r.times) for r in runs.collect()] == [(once, rejected, 1)] * 2 and rejected > 0
