"""Jobs over click events: events, counters, buckets and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import events as ev
from ..functions import render
from ..operators import profiles as prof
from ..settings import BLOCKLIST_PREFIX, DEFAULT_BUCKET_MINUTES, SlidingWindow
from ..sources import tables
from .common import click_event_rows, prepare


def drop_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Click events whose four wire fields are all present, columns unchanged."""
    prepare(spark)
    return ev.drop_invalid(tables.click_events(spark, folder)).select(
        "unix_time", "category_id", "ip", "type", "received_at")


def epoch_to_timestamp(spark: SparkSession, folder: str, unit: str = "seconds") -> DataFrame:
    """Every click event's epoch time as a timestamp (seconds or milliseconds)."""
    prepare(spark)
    return tables.click_events(spark, folder).select(
        "unix_time", "received_at", ev.epoch_to_timestamp("unix_time", unit).alias("event_time"))


def action_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event as a counter row with 0/1 click and view flags."""
    return prof.action_counters(click_event_rows(spark, folder))


def unit_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event as a mergeable one-event profile."""
    return prof.unit_profiles(click_event_rows(spark, folder))


def time_bucket(spark: SparkSession, folder: str, minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Each valid event keyed by its hour-aligned bucket start."""
    e = click_event_rows(spark, folder)
    return e.select("ip", "event_time", ev.hour_aligned_bucket("event_time", minutes).alias("bucket_start"))


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, clicks and views per address over all valid events."""
    return prof.activity_counts(click_event_rows(spark, folder))


def category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Exact category set of each address."""
    return prof.category_sets(click_event_rows(spark, folder))


def sliding_profiles(spark: SparkSession, folder: str, window: SlidingWindow = SlidingWindow()) -> DataFrame:
    """One profile per address and sliding window."""
    return prof.sliding_profiles(click_event_rows(spark, folder), window)


def bucket_profiles(spark: SparkSession, folder: str, minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One profile per address and hour-aligned bucket."""
    return prof.bucket_profiles(click_event_rows(spark, folder), minutes)


def merge_profiles(spark: SparkSession, folder: str, cut: str = "2026-03-03 00:00:00",
                   minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Bucket profiles built separately from events received before and after ``cut``, then merged."""
    e = prof.with_bucket(click_event_rows(spark, folder, keep=("received_at",)), minutes)
    early = F.col("received_at") < F.to_timestamp(F.lit(cut))
    parts = [
        prof.profile_by(e.where(early), "ip", "bucket_start"),
        prof.profile_by(e.where(~early), "ip", "bucket_start"),
    ]
    return prof.merge_profiles(parts[0].unionByName(parts[1]), "ip", "bucket_start").select(
        "ip", "bucket_start", *prof.PROFILE_VALUES)


def rollup_bucket_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute bucket profiles rolled up to one profile per address and UTC day."""
    return prof.daily_rollup(prof.bucket_profiles(click_event_rows(spark, folder)))


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each sliding profile rendered as its stored summary text."""
    p = prof.sliding_profiles(click_event_rows(spark, folder))
    return p.select("ip", "window_start", render.profile_summary().alias("summary"))


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event rendered with its counters as one line."""
    e = ev.with_counters(click_event_rows(spark, folder))
    return e.select(render.event_summary("event_time").alias("summary"))


def lookup_key(spark: SparkSession, folder: str, prefix: str | None = BLOCKLIST_PREFIX) -> DataFrame:
    """Blocklist key of every distinct address."""
    prepare(spark)
    ips = tables.click_events(spark, folder).where(F.col("ip").isNotNull()).select("ip").distinct()
    return ips.select("ip", render.lookup_key(prefix).alias("lookup_key"))


# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names.  Valid events and their two 10/5-minute windows:
EVENTS_CTE = """
ev AS (
    SELECT unix_time, to_timestamp(unix_time) AS event_time, category_id, ip, type,
           CASE WHEN type = 'click' THEN 1 ELSE 0 END::BIGINT AS clicks
    FROM click_events
    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND type IS NOT NULL
)"""

SLIDING_CTE = EVENTS_CTE + """,
win AS (
    SELECT ip, (unix_time // 300 - i) * 300 AS ws, clicks, category_id
    FROM ev, range(2) AS r(i)
),
prof AS (
    SELECT ip, to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end,
           count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
           list_sort(list_distinct(list(category_id))) AS category_ids
    FROM win GROUP BY ip, ws
)"""

BUCKET_CTE = EVENTS_CTE + """,
bk AS (
    SELECT *, (unix_time - unix_time % 60) - (((unix_time - unix_time % 60) // 60) % 60 % 10) * 60 AS bs
    FROM ev
)"""

DROP_INVALID_SQL = """
SELECT unix_time, category_id, ip, type, received_at FROM click_events
WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND type IS NOT NULL"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT unix_time, received_at, to_timestamp(unix_time) AS event_time FROM click_events"""

ACTION_COUNTERS_SQL = "WITH" + EVENTS_CTE + """
SELECT event_time AS unix_time, ip, 1::BIGINT AS events, clicks, 1 - clicks AS views, category_id FROM ev"""

UNIT_PROFILES_SQL = "WITH" + EVENTS_CTE + """
SELECT ip, event_time, 1::BIGINT AS events, clicks, 1 - clicks AS views, [category_id] AS category_ids FROM ev"""

TIME_BUCKET_SQL = "WITH" + BUCKET_CTE + """
SELECT ip, event_time, to_timestamp(bs) AS bucket_start FROM bk"""

ACTIVITY_COUNTS_SQL = "WITH" + EVENTS_CTE + """
SELECT ip, count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views
FROM ev GROUP BY ip"""

CATEGORY_SETS_SQL = "WITH" + EVENTS_CTE + """
SELECT ip, list_sort(list_distinct(list(category_id))) AS category_ids,
       count(DISTINCT category_id)::BIGINT AS n_categories
FROM ev GROUP BY ip"""

SLIDING_PROFILES_SQL = "WITH" + SLIDING_CTE + """
SELECT * FROM prof"""

BUCKET_PROFILES_SQL = "WITH" + BUCKET_CTE + """
SELECT ip, to_timestamp(bs) AS bucket_start, to_timestamp(least(bs + 600, bs - bs % 3600 + 3600)) AS bucket_end,
       count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
       list_sort(list_distinct(list(category_id))) AS category_ids
FROM bk GROUP BY ip, bs"""

MERGE_PROFILES_SQL = "WITH" + BUCKET_CTE + """
SELECT ip, to_timestamp(bs) AS bucket_start,
       count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
       list_sort(list_distinct(list(category_id))) AS category_ids
FROM bk GROUP BY ip, bs"""

ROLLUP_BUCKET_PROFILES_SQL = "WITH" + EVENTS_CTE + """
SELECT ip, (event_time AT TIME ZONE 'UTC')::DATE AS day,
       count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
       list_sort(list_distinct(list(category_id))) AS category_ids
FROM ev GROUP BY ip, (event_time AT TIME ZONE 'UTC')::DATE"""

PROFILE_SUMMARY_SQL = "WITH" + SLIDING_CTE + """
SELECT ip, window_start,
       'ip: ' || ip || ', event rate: ' || events || ', clicks: ' || clicks || ', views: ' || views
       || ', categories: ' || len(category_ids) AS summary
FROM prof"""

LOOKUP_KEY_SQL = """
SELECT DISTINCT ip, 'bots_' || ip AS lookup_key FROM click_events WHERE ip IS NOT NULL"""

EVENT_SUMMARY_SQL = "WITH" + EVENTS_CTE + """
SELECT 'ip: ' || ip || ', unix_time: ' || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0'
       || ', event rate: 1, clicks: ' || clicks || ', views: ' || (1 - clicks) || ', categories: ' || category_id
       AS summary
FROM ev"""
