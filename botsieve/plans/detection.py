"""Bot detection jobs over click events and collector logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import events as ev
from ..functions import render
from ..functions.rules import FLAG_COLUMNS
from ..operators import detection as det
from ..operators import profiles as prof
from ..operators import sessions
from ..operators.sets import expiring_set
from ..session import run_folder
from ..settings import (
    BOTS_SET,
    DEFAULT_BUCKET_MINUTES,
    DEFAULT_IDLE_MINUTES,
    DEFAULT_TTL_SECONDS,
    LOGS_SET,
    RuleLimits,
    SlidingWindow,
)
from ..sinks import registry as registry_sink
from ..sources import logs, tables
from .common import click_event_rows, prepare
from .profiles import BUCKET_CTE, SLIDING_CTE

PROFILE_COLUMNS = ("ip", "window_start", "window_end", "events", "clicks", "views", "category_ids")
VERDICT_COLUMNS = (*PROFILE_COLUMNS, *FLAG_COLUMNS, "score")


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return prof.sliding_profiles(click_event_rows(spark, folder))


def rule_event_rate(spark: SparkSession, folder: str, limit: int = RuleLimits().event_limit) -> DataFrame:
    """Sliding profiles with more events than ``limit``."""
    return det.rule_event_rate(_profiles(spark, folder), limit)


def rule_click_view(spark: SparkSession, folder: str, limit: int = RuleLimits().ratio_limit) -> DataFrame:
    """Sliding profiles that click too much relative to views."""
    return det.rule_click_view(_profiles(spark, folder), limit)


def rule_category_spread(spark: SparkSession, folder: str, limit: int = RuleLimits().category_limit) -> DataFrame:
    """Sliding profiles touching more than ``limit`` categories."""
    return det.rule_category_spread(_profiles(spark, folder), limit)


def detect_bots(spark: SparkSession, folder: str, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Sliding profiles that break any rule, with the reasons and score."""
    return det.detect_bots(_profiles(spark, folder), limits).select(*VERDICT_COLUMNS)


def multi_preset_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Bot profiles under every stored rule preset, side by side, from one scan of the events."""
    presets = det.load_presets(tables.rule_presets(spark, folder))
    events = click_event_rows(spark, folder)
    if not presets:  # no settings, no verdicts: any preset gives the columns
        presets, events = [det.Preset(0, 10, 5, 0, 0, 0)], events.limit(0)
    profiles = det.multi_preset_profiles(events, presets)
    scored = det.score_per_preset(profiles, presets)
    return scored.where(F.col("score") > 0).select(
        F.col("preset_id").cast("long"), "ip", "window_start", "window_end",
        "events", "clicks", "views", "n_categories", "score")


def idle_flush(spark: SparkSession, folder: str, gap_minutes: int = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Address-and-bucket profiles flushed after ``gap_minutes`` without arrivals."""
    e = click_event_rows(spark, folder, keep=("received_at",))
    return sessions.idle_flush(e, gap_minutes)


def event_time_idle_flush(spark: SparkSession, folder: str, gap_minutes: int = DEFAULT_IDLE_MINUTES,
                          bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Address-and-bucket profiles split at pauses of event time longer than the gap."""
    return sessions.event_time_idle_flush(click_event_rows(spark, folder), gap_minutes, bucket_minutes)


def flushed_verdicts(events: DataFrame, gap_minutes: int, limits: RuleLimits) -> DataFrame:
    """Idle-flushed bucket profiles with flags and score."""
    flushed = sessions.idle_flush(events, gap_minutes)
    return det.score_profiles(flushed, limits)


def bucket_bot_detection(spark: SparkSession, folder: str, gap_minutes: int = DEFAULT_IDLE_MINUTES,
                         limits: RuleLimits = RuleLimits(), ttl_seconds: int = DEFAULT_TTL_SECONDS,
                         target: str | None = None) -> DataFrame:
    """Bucket detection: idle-flushed bucket profiles, bots flagged, texts added to expiring sets.

    The flushed profiles are written once (``<target>/flushed``); the summary
    text of every flushed profile goes to set ``logs`` and that of every bot
    to set ``bots``, each written at the profile's flush time, and the sets'
    member lives are stored at ``<target>/sets``.  Returns the bot profiles.
    """
    base = target or run_folder(spark, "bucket_bot_detection")
    e = click_event_rows(spark, folder, keep=("received_at",))
    flushed_verdicts(e, gap_minutes, limits).write.mode("overwrite").parquet(f"{base}/flushed")
    verdicts = spark.read.parquet(f"{base}/flushed")
    text = render.profile_summary()
    writes = verdicts.select(F.lit(LOGS_SET).alias("set_name"), text.alias("member"), F.col("flushed_at").alias("added_at")) \
        .unionByName(verdicts.where(F.col("score") > 0).select(
            F.lit(BOTS_SET).alias("set_name"), text.alias("member"), F.col("flushed_at").alias("added_at")))
    expiring_set(writes, ttl_seconds).write.mode("overwrite").parquet(f"{base}/sets")
    return verdicts.where(F.col("score") > 0).select(
        "ip", "bucket_start", "flushed_at", "events", "clicks", "views", "category_ids", *FLAG_COLUMNS, "score")


RUN_MODES = {"sstream": "sliding", "dstream": "bucket"}


def normalise_mode(mode: str) -> str:
    """Trimmed, lower-case mode name; raises for any unknown mode."""
    name = (mode or "").strip().lower()
    if name not in RUN_MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {sorted(RUN_MODES)}")
    return name


def run_detection(spark: SparkSession, folder: str, mode: str = "sstream",
                  limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Run the sliding (``sstream``) or the bucket (``dstream``) detection by mode name."""
    name = normalise_mode(mode)
    if name == "sstream":
        bots = det.detect_bots(_profiles(spark, folder), limits)
    else:
        e = click_event_rows(spark, folder, keep=("received_at",))
        bots = flushed_verdicts(e, DEFAULT_IDLE_MINUTES, limits).where(F.col("score") > 0).select(
            "ip", F.col("bucket_start").alias("window_start"),
            ev.hour_aligned_bucket_end("bucket_start", DEFAULT_BUCKET_MINUTES).alias("window_end"),
            "events", "clicks", "views", "category_ids", "score")
    return bots.select(F.lit(name).alias("mode"), "ip", "window_start", "window_end",
                       "events", "clicks", "views", "category_ids", "score")


def file_log_detection(spark: SparkSession, folder: str, limits: RuleLimits = RuleLimits(),
                       registry_path: str | None = None) -> DataFrame:
    """Bots from collector log files of both formats; all profiles appended to the registry."""
    prepare(spark)
    wire = logs.log_events(tables.log_lines(spark, folder))
    events = ev.to_events(wire)
    profiles = prof.sliding_profiles(events, SlidingWindow())
    path = registry_path or f"{run_folder(spark, 'file_log_detection')}/registry"
    registry_sink.write_profiles(profiles, path, batch_id=0)
    stored = registry_sink.read_profiles(spark, path)
    return det.detect_bots(stored, limits).select(*VERDICT_COLUMNS)


# DuckDB statements of what the jobs above return (default limits).

_FLAGS = """
    events > 1000 AS high_rate,
    (views = 0 OR clicks >= 4 * views) AS high_click_ratio,
    len(category_ids) > 5 AS many_categories"""

SCORED_CTE = SLIDING_CTE + """,
scored AS (
    SELECT *, high_rate::INT + high_click_ratio::INT + many_categories::INT AS score
    FROM (SELECT *,""" + _FLAGS + """ FROM prof)
)"""

RULE_EVENT_RATE_SQL = "WITH" + SLIDING_CTE + "\nSELECT * FROM prof WHERE events > 1000"
RULE_CLICK_VIEW_SQL = "WITH" + SLIDING_CTE + "\nSELECT * FROM prof WHERE views = 0 OR clicks // views > 3"
RULE_CATEGORY_SPREAD_SQL = "WITH" + SLIDING_CTE + "\nSELECT * FROM prof WHERE len(category_ids) > 5"
DETECT_BOTS_SQL = "WITH" + SCORED_CTE + "\nSELECT * FROM scored WHERE score > 0"

RUN_DETECTION_SQL = "WITH" + SCORED_CTE + """
SELECT 'sstream' AS mode, ip, window_start, window_end, events, clicks, views, category_ids, score
FROM scored WHERE score > 0"""

SESSIONS_CTE = """,
ordered AS (
    SELECT *, lag({clock}) OVER (PARTITION BY ip, bs ORDER BY {clock}) AS prev_clock FROM bk
),
parts AS (
    SELECT *, sum(CASE WHEN prev_clock IS NULL OR {clock} - prev_clock > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip, bs ORDER BY {clock} RANGE UNBOUNDED PRECEDING) AS part
    FROM ordered
),
flushed AS (
    SELECT ip, to_timestamp(bs) AS bucket_start, min({clock}) AS first_clock,
           max(event_time) AS last_event, max({clock}) + INTERVAL 10 MINUTE AS flushed_at,
           count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
           list_sort(list_distinct(list(category_id))) AS category_ids
    FROM parts GROUP BY ip, bs, part
)"""

EVENT_TIME_IDLE_FLUSH_SQL = "WITH" + BUCKET_CTE + SESSIONS_CTE.format(clock="event_time") + """
SELECT ip, bucket_start, first_clock AS first_event, last_event, flushed_at, events, clicks, views, category_ids
FROM flushed"""

ARRIVAL_BUCKET_CTE = BUCKET_CTE.replace(
    "SELECT unix_time, to_timestamp(unix_time) AS event_time,",
    "SELECT unix_time, to_timestamp(unix_time) AS event_time, received_at,")

FLUSHED_CTE = ARRIVAL_BUCKET_CTE + SESSIONS_CTE.format(clock="received_at")

IDLE_FLUSH_SQL = "WITH" + FLUSHED_CTE + """
SELECT ip, bucket_start, first_clock AS first_arrival, flushed_at, events, clicks, views, category_ids
FROM flushed"""

BUCKET_BOT_DETECTION_SQL = "WITH" + FLUSHED_CTE + """
SELECT * FROM (
    SELECT ip, bucket_start, flushed_at, events, clicks, views, category_ids,
           events > 1000 AS high_rate, (views = 0 OR clicks >= 4 * views) AS high_click_ratio,
           len(category_ids) > 5 AS many_categories,
           (events > 1000)::INT + (views = 0 OR clicks >= 4 * views)::INT + (len(category_ids) > 5)::INT AS score
    FROM flushed
) WHERE score > 0"""

MULTI_PRESET_DETECTION_SQL = """
WITH ev AS (
    SELECT unix_time, category_id, ip, CASE WHEN type = 'click' THEN 1 ELSE 0 END::BIGINT AS clicks
    FROM click_events
    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND type IS NOT NULL
),
win AS (
    SELECT p.preset_id, ev.ip, ev.clicks, ev.category_id, ev.unix_time AS t,
           (ev.unix_time // (p.slide_minutes * 60) - i) * (p.slide_minutes * 60) AS ws,
           p.window_minutes * 60 AS size, p.event_limit, p.ratio_limit, p.category_limit
    FROM ev, rule_presets p, range(1000) AS r(i)
    WHERE i < (p.window_minutes + p.slide_minutes - 1) // p.slide_minutes
),
prof AS (
    SELECT preset_id, ip, to_timestamp(ws) AS window_start, to_timestamp(ws + size) AS window_end,
           count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
           count(DISTINCT category_id)::BIGINT AS n_categories,
           any_value(event_limit) AS el, any_value(ratio_limit) AS rl, any_value(category_limit) AS cl
    FROM win WHERE t < ws + size GROUP BY preset_id, ip, ws, size
)
SELECT * FROM (
    SELECT preset_id, ip, window_start, window_end, events, clicks, views, n_categories,
           (events > el)::INT + (views = 0 OR clicks // CASE WHEN views = 0 THEN NULL ELSE views END > rl)::INT
           + (n_categories > cl)::INT AS score
    FROM prof
) WHERE score > 0"""
