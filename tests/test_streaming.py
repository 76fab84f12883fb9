"""Streaming jobs: stream equals batch, replay idempotence and restart from a checkpoint."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import functions as F
from botsieve.plans.common import click_event_rows
from botsieve.session import shared_folder
from botsieve.sources.tables import TOPIC_RECORD_SCHEMA

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def _folder(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _rows(df):
    return sorted((r.ip, r.ws, r.events, r.clicks, r.views, tuple(r.category_ids)) for r in df.select(
        "ip", F.unix_micros("window_start").alias("ws"), "events", "clicks", "views", "category_ids").collect())


def _topic_rows(spark, events, start_offset=0):
    rows = []
    for i, (t, cat, ip, typ) in enumerate(events):
        value = json.dumps({"unix_time": t, "category_id": cat, "ip": ip, "type": typ}).encode()
        rows.append((None, bytearray(value), "web-clicks", 0, start_offset + i, None))
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(T0) + F.col("offset")))


def _events(n):
    """Events in time order, except every tenth of the last hundred, which arrives an hour late."""
    out = [(T0 + 7 * i, 4100 + i % 9, f"10.0.0.{i % 4}", "click" if i % 3 == 0 else "view") for i in range(n)]
    for i in range(n - 100, n, 10):
        out[i] = (T0 + 7 * i - 3600, *out[i][1:])
    return out


def _click_stream(spark, folder):
    from botsieve.functions.events import to_events

    path = f"{folder.rstrip('/')}/click_events.parquet"
    schema = spark.read.parquet(path).schema
    raw = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", "click_events.parquet").load(folder)
    return to_events(raw, keep=("received_at",))


def test_wall_clock_idle_flush_emits_each_key_once(spark, sf0001):
    import time

    from botsieve.operators.profiles import bucket_profiles
    from botsieve.streaming.wall_clock import start_wall_clock_idle_flush

    base = _folder(spark, "wallclock")
    q = start_wall_clock_idle_flush(_click_stream(spark, sf0001), f"{base}/out", f"{base}/checkpoint",
                                    gap_minutes=0.05, run_mode="fixed", batch_seconds=1)
    want = bucket_profiles(click_event_rows(spark, sf0001)).select(
        "ip", F.unix_micros("bucket_start").alias("bs"), "events", "clicks", "views", "category_ids")
    expected = sorted((r.ip, r.bs, r.events, r.clicks, r.views, tuple(r.category_ids)) for r in want.collect())
    got = []
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            time.sleep(3)
            try:
                out = spark.read.schema("ip string, bucket_start timestamp, events long, clicks long, views long, "
                                        "category_ids array<long>").parquet(f"{base}/out")
            except Exception:
                continue
            got = sorted((r.ip, r.bs, r.events, r.clicks, r.views, tuple(r.category_ids)) for r in out.select(
                "ip", F.unix_micros("bucket_start").alias("bs"), "events", "clicks", "views", "category_ids").collect())
            if len(got) >= len(expected):
                break
    finally:
        q.stop()
    assert got == expected
