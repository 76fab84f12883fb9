"""Profiles, rules, buckets, sessions, lateness and expiry on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from botsieve.functions.events import hour_aligned_bucket, to_events
from botsieve.operators import blocklist as bl
from botsieve.operators import detection as det
from botsieve.operators import lateness, profiles, sessions
from botsieve.plans.detection import normalise_mode
from botsieve.settings import RuleLimits

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def ts(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc).replace(tzinfo=None)


def wire(spark, rows):
    return spark.createDataFrame(rows, "unix_time long, category_id long, ip string, type string")


RULE_EDGES = [
    # events, clicks, views, categories, high_rate, high_click_ratio, many_categories, score
    (1000, 250, 750, 5, False, False, False, 0),
    (1001, 250, 751, 5, True, False, False, 1),
    (4, 3, 1, 1, False, False, False, 0),
    (9, 7, 2, 1, False, False, False, 0),
    (10, 8, 2, 1, False, True, False, 1),
    (1, 1, 0, 1, False, True, False, 1),
    (6, 0, 6, 6, False, False, True, 1),
    (1500, 1400, 100, 20, True, True, True, 3),
]


def test_rule_edges(spark):
    rows = [(e, c, v, list(range(n))) for e, c, v, n, *_ in RULE_EDGES]
    df = spark.createDataFrame(rows, "events long, clicks long, views long, category_ids array<long>")
    got = [tuple(r) for r in det.score_profiles(df).select(
        "high_rate", "high_click_ratio", "many_categories", "score").collect()]
    assert got == [tuple(x[4:]) for x in RULE_EDGES]


def test_raising_a_limit_never_adds_a_bot(spark, sf0001):
    from botsieve.plans.common import click_event_rows

    prof = profiles.sliding_profiles(click_event_rows(spark, sf0001)).cache()
    def keys(limits):
        bots = det.detect_bots(prof, limits).select("ip", F.unix_micros("window_start").alias("w"))
        return {(r.ip, r.w) for r in bots.collect()}

    base = keys(RuleLimits(5, 1, 3))
    for looser in (RuleLimits(6, 1, 3), RuleLimits(5, 2, 3), RuleLimits(5, 1, 4), RuleLimits(1000, 3, 5)):
        assert keys(looser) <= base
    prof.unpersist()


def test_window_edges(spark):
    ev = to_events(wire(spark, [(T0 + s, 1, "a", "view") for s in (0, 299, 300)]))
    got = sorted((r.window_start, r.events) for r in profiles.sliding_profiles(ev).collect())
    assert got == [(ts(-300), 2), (ts(0), 3), (ts(300), 1)]


@pytest.mark.parametrize("clock,minutes,bucket", [
    ("00:09:59", 10, "00:00"), ("00:10:00", 10, "00:10"), ("01:03:20", 7, "01:00"), ("01:59:00", 90, "01:00"),
])
def test_hour_aligned_buckets(spark, clock, minutes, bucket):
    h, m, s = map(int, clock.split(":"))
    bh, bm = map(int, bucket.split(":"))
    df = spark.createDataFrame([(ts(h * 3600 + m * 60 + s),)], "t timestamp")
    got = df.select(hour_aligned_bucket("t", minutes).alias("b")).first().b
    assert got == ts(bh * 3600 + bm * 60)


def test_merge_unites_sets_and_adds_counters(spark):
    parts = spark.createDataFrame([("a", 2, 1, 1, [1000, 1001]), ("a", 3, 0, 3, [1001, 1002]), ("b", 1, 1, 0, [])],
                                  "ip string, events long, clicks long, views long, category_ids array<long>")
    got = {r.ip: (r.events, r.clicks, r.views, r.category_ids) for r in profiles.merge_profiles(parts, "ip").collect()}
    assert got == {"a": (5, 1, 4, [1000, 1001, 1002]), "b": (1, 1, 0, [])}


def test_merge_of_any_split_equals_the_whole(spark, sf0001):
    from botsieve.plans.common import click_event_rows

    e = profiles.with_bucket(click_event_rows(spark, sf0001, keep=("received_at",)))
    e = e.withColumn("bucket_start", F.unix_micros("bucket_start"))
    def rows(df):
        return {(r.ip, r.bucket_start, r.events, r.clicks, r.views, tuple(r.category_ids)) for r in df.collect()}

    whole = rows(profiles.profile_by(e, "ip", "bucket_start"))
    for cut in ("2026-03-02 06:00:00", "2026-03-03 00:00:00", "2030-01-01 00:00:00"):
        early = F.col("received_at") < F.to_timestamp(F.lit(cut))
        parts = profiles.profile_by(e.where(early), "ip", "bucket_start").unionByName(
            profiles.profile_by(e.where(~early), "ip", "bucket_start"))
        merged = profiles.merge_profiles(parts, "ip", "bucket_start").select(
            "ip", "bucket_start", "events", "clicks", "views", "category_ids")
        assert rows(merged) == whole


def test_idle_flush_splits_after_the_gap(spark):
    rows = [(T0 + 5, 1, "a", "click", ts(0)), (T0 + 6, 2, "a", "view", ts(600)), (T0 + 7, 1, "a", "view", ts(1201))]
    ev = to_events(spark.createDataFrame(rows, "unix_time long, category_id long, ip string, type string, received_at timestamp"),
                   keep=("received_at",))
    got = sorted((r.first_arrival, r.flushed_at, r.events) for r in sessions.idle_flush(ev, 10).collect())
    assert got == [(ts(0), ts(1200), 2), (ts(1201), ts(1801), 1)]


def test_lateness_in_arrival_order(spark):
    event_times = [60, 310, 120, 610, 30, 1300]
    rows = [(ts(i), "t", 0, i, ts(s), 1, "a", "view") for i, s in enumerate(event_times)]
    ev = spark.createDataFrame(rows, "timestamp timestamp, topic string, partition int, offset long, "
                                     "event_time timestamp, category_id long, ip string, type string")
    marked = lateness.with_arrival_watermark(ev, 10)
    got = sorted((r.window_start, r.events) for r in lateness.finalized_profiles(marked).collect())
    assert got == [(ts(-300), 1), (ts(0), 3), (ts(300), 2), (ts(600), 1)]
    audit = {r.ip: (r.late_events, r.dropped_events) for r in lateness.late_event_audit(marked).collect()}
    assert audit == {"a": (1, 1)}


def _writes(spark, seconds):
    return spark.createDataFrame([("k", "a", f"v{s}", ts(s)) for s in seconds],
                                 "key string, ip string, value string, write_time timestamp")


def test_first_write_wins(spark):
    got = sorted((r.blocked_at, r.expires_at) for r in bl.first_write_wins(_writes(spark, [0, 6, 12, 30]), 10).collect())
    assert got == [(ts(0), ts(10)), (ts(12), ts(22)), (ts(30), ts(40))]


def test_refresh_extends_live_entries(spark):
    got = sorted((r.blocked_at, r.expires_at) for r in bl.refreshed_entries(_writes(spark, [0, 6, 12, 30]), 10).collect())
    assert got == [(ts(0), ts(22)), (ts(30), ts(40))]


def test_existing_entries_block_new_writes(spark):
    existing = spark.createDataFrame([("k", "a", ts(-5), ts(3))], "key string, ip string, blocked_at timestamp, expires_at timestamp")
    got = sorted(r.blocked_at for r in bl.first_write_wins(_writes(spark, [0, 6, 12]), 10, existing).collect())
    assert got == [ts(6)]


def test_timeline_merges_touching_periods(spark):
    rows = [("bots_a", "a", "v", ts(0), ts(10)), ("blocked_a", "a", "v", ts(10), ts(20)),
            ("bots_a", "a", "v", ts(10), ts(20)), ("bots_a", "a", "v", ts(25), ts(30))]
    df = spark.createDataFrame(rows, "key string, ip string, value string, blocked_at timestamp, expires_at timestamp")
    got = sorted((r.blocked_from, r.blocked_until, r.entries) for r in bl.timeline(df).collect())
    assert got == [(ts(0), ts(20), 3), (ts(25), ts(30), 1)]


def test_mode_names():
    assert normalise_mode("  SStream ") == "sstream"
    assert normalise_mode("dstream") == "dstream"
    with pytest.raises(ValueError):
        normalise_mode("batch")


def test_no_presets_give_no_verdicts(spark, sf0001, tmp_path):
    from botsieve.plans.detection import multi_preset_detection

    for table, rows in (("click_events", None), ("rule_presets", 0)):
        stored = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (stored if rows is None else stored.limit(0)).write.parquet(f"{tmp_path}/{table}.parquet")
    assert multi_preset_detection(spark, str(tmp_path)).count() == 0
