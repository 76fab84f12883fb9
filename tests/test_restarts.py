"""Streams that keep their state in tables: the result must not depend on runs, batches or replays."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from botsieve.session import shared_folder
from botsieve.streaming import running
from botsieve.streaming.running import RunningProfiles, profile_table

from .test_streaming import T0

SECONDS = [0, 60, 500, 1100, 1105, 1750, 1800, 3000]


def _folder(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _events(spark, rows):
    events = spark.createDataFrame(rows, "s long, category_id long, ip string, type string")
    times = [F.timestamp_seconds(F.lit(T0) + F.col("s")).alias("received_at"), F.timestamp_seconds(F.lit(T0) + F.col("s") % 600).alias("event_time")]
    return events.select("category_id", "ip", "type", *times)


def _plain(rows, *times):
    return sorted(tuple(r) for r in rows.select(*(F.unix_seconds(c).alias(c) if c in times else c for c in rows.columns)).collect())


def test_running_profiles_carry_totals_over_many_batches(spark, monkeypatch):
    """One batch for each second, some of them run twice, give the rows of a single batch."""
    monkeypatch.setattr(running, "BATCHES_BETWEEN_TOTALS", 3)
    rows = [(s, 4100 + s % 7, ip, "click" if s % 2 else "view") for s in SECONDS for ip in ("10.0.0.1", "10.0.0.2")]
    one, many = _folder(spark, "one"), _folder(spark, "many")
    RunningProfiles(one)(_events(spark, rows), 0)
    for batch_id in range(len(SECONDS)):
        for _ in range(1 + (batch_id in (3, 4))):
            RunningProfiles(many)(_events(spark, rows[2 * batch_id:2 * batch_id + 2]), batch_id)
    found = [_plain(profile_table(path).read(spark).drop("batch_id"), "batch_start", "bucket_start") for path in (one, many)]
    assert found[0] == found[1] and len(found[0]) == len(rows)


def test_running_profiles_of_a_busy_address_are_added_up_before_its_task(spark):
    """A task gets one row for each second and category of a bucket, and no Python worker walks through them."""
    rows = [(s, 4100 + i % 2, "10.0.0.1", "view") for s in (0, 1) for i in range(500)]
    found = running.running_totals(_events(spark, rows))
    assert sorted((r["events"], r["category_ids"], r["is_last"]) for r in found.collect()) == [
        (500, [4100, 4101], False), (1000, [4100, 4101], True)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Python" not in plan and "Pandas" not in plan
