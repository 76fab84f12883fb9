"""Reports on how single addresses behave over time, for incident reviews and new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import behaviour
from ..operators import detection as det
from ..operators import profiles as prof
from ..operators.monitoring import latest_labels
from ..settings import RuleLimits
from ..sources import tables
from .common import click_event_rows
from .detection import SCORED_CTE
from .profiles import EVENTS_CTE


def bot_attacks(spark: SparkSession, folder: str, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Each bot's adjoining flagged windows as one attack, with the events it sent in that time."""
    events = click_event_rows(spark, folder)
    return behaviour.bot_attacks(events, det.detect_bots(prof.sliding_profiles(events), limits))


def detection_delay(spark: SparkSession, folder: str, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """How long each reviewed bot was active, and how much it sent, before it was first flagged, if ever."""
    reviewed = latest_labels(tables.ip_labels(spark, folder)).where("is_bot").select("ip")
    events = click_event_rows(spark, folder).join(reviewed, "ip", "left_semi")
    return behaviour.detection_delay(events, det.detect_bots(prof.sliding_profiles(events), limits))


def steady_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's longest stretch of requests at equal intervals, the mark of a script."""
    return behaviour.steady_requests(click_event_rows(spark, folder))


def blind_clicks(spark: SparkSession, folder: str, within_seconds: int = 600) -> DataFrame:
    """Per address, the clicks on categories that it had not viewed shortly before."""
    return behaviour.blind_clicks(click_event_rows(spark, folder), within_seconds)


# DuckDB statements of what the jobs above return (default limits).

BOT_ATTACKS_SQL = "WITH" + SCORED_CTE + """,
flagged AS (
    SELECT *, lag(window_end) OVER (PARTITION BY ip ORDER BY window_start) AS last_end FROM scored WHERE score > 0
),
numbered AS (
    SELECT *, sum(CASE WHEN last_end >= window_start THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY window_start) AS n
    FROM flagged
),
attack AS (
    SELECT ip, min(window_start) AS attack_start, max(window_end) AS attack_end,
           count(*)::BIGINT AS bot_windows, max(events)::BIGINT AS peak_events
    FROM numbered GROUP BY ip, n
)
SELECT a.ip, attack_start, attack_end, bot_windows, peak_events,
       count(*)::BIGINT AS events, sum(clicks)::BIGINT AS clicks, (count(*) - sum(clicks))::BIGINT AS views,
       list_sort(list_distinct(list(category_id))) AS category_ids
FROM attack a JOIN ev ON ev.ip = a.ip AND event_time >= attack_start AND event_time < attack_end
GROUP BY a.ip, attack_start, attack_end, bot_windows, peak_events"""

DETECTION_DELAY_SQL = "WITH" + SCORED_CTE + """,
lab AS (
    SELECT ip, arg_max(is_bot, (labeled_at, label_id)) AS is_bot
    FROM ip_labels WHERE is_bot IS NOT NULL GROUP BY ip
),
found AS (SELECT ip, min(window_end) + INTERVAL 10 SECOND AS detected_at FROM scored WHERE score > 0 GROUP BY ip)
SELECT ev.ip, min(event_time) AS first_event, detected_at,
       (epoch(detected_at) - min(unix_time))::BIGINT AS delay_seconds,
       count(*) FILTER (WHERE detected_at IS NULL OR event_time < detected_at)::BIGINT AS events_before
FROM ev JOIN lab ON lab.ip = ev.ip AND is_bot LEFT JOIN found ON found.ip = ev.ip
GROUP BY ev.ip, detected_at"""

STEADY_REQUESTS_SQL = "WITH" + EVENTS_CTE + """,
times AS (SELECT DISTINCT ip, unix_time AS t FROM ev),
steps AS (SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS step, row_number() OVER (PARTITION BY ip ORDER BY t) AS i FROM times),
numbered AS (SELECT *, i - row_number() OVER (PARTITION BY ip, step ORDER BY t) AS run FROM steps WHERE step IS NOT NULL),
runs AS (
    SELECT ip, step, count(*)::BIGINT + 1 AS requests, min(t) - step AS run_start, max(t) AS run_end
    FROM numbered GROUP BY ip, step, run
)
SELECT ip, step::BIGINT AS interval_seconds, requests, to_timestamp(run_start) AS run_start, to_timestamp(run_end) AS run_end
FROM runs WHERE ip IN (SELECT ip FROM times GROUP BY ip HAVING count(*) >= 3)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY requests DESC, step, run_start) = 1"""

BLIND_CLICKS_SQL = "WITH" + EVENTS_CTE + """,
viewed AS (SELECT DISTINCT ip, category_id, unix_time AS v FROM ev WHERE clicks = 0),
led AS (
    SELECT c.ip, c.unix_time - v AS since
    FROM (SELECT * FROM ev WHERE clicks = 1) c ASOF LEFT JOIN viewed
      ON viewed.ip = c.ip AND viewed.category_id = c.category_id AND c.unix_time >= v
)
SELECT ip, count(*)::BIGINT AS clicks, count(*) FILTER (WHERE since IS NULL OR since > 600)::BIGINT AS blind_clicks,
       avg(since) FILTER (WHERE since <= 600) AS avg_delay_seconds
FROM led GROUP BY ip"""
