"""Idle flush: split an address-and-bucket profile at long pauses.

A key ``(ip, bucket_start)`` collects events until its clock shows no new
input for ``gap``; the profile is then emitted (``flushed_at`` = last clock
value + gap) and forgotten, and a later event starts a new, partial profile.
Consecutive clock values exactly ``gap`` apart stay in one part.

The clock is the arrival time when the source has one, else the event time.
Stored events are first summed up in tiles of the clock as wide as the gap.  No
pause inside a tile is long enough to split it, so only the tiles of a key, a
few however busy its address is, are put in order to find the pauses.
Streams use Spark's ``session_window``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.events import MICROS_PER_MINUTE, with_counters
from ..settings import DEFAULT_BUCKET_MINUTES, DEFAULT_IDLE_MINUTES
from .profiles import PROFILE_VALUES, profile_aggregates, with_bucket


def enable_local_session_merge(spark: SparkSession) -> None:
    """Let streams merge session windows within each partition before shuffling them."""
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")


def idle_sessions(
    events: DataFrame,
    clock: str,
    gap_minutes: int = DEFAULT_IDLE_MINUTES,
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """One profile per ``(ip, bucket_start)`` and idle-closed part of its clock.

    Returns ``ip, bucket_start, session_start, session_end, last_event_time``
    and the profile values; ``session_end`` is the flush time.
    """
    gap = f"{gap_minutes} minutes"
    keyed = with_counters(with_bucket(events, bucket_minutes))
    if not events.isStreaming:
        return _tiled_sessions(keyed, clock, gap_minutes * MICROS_PER_MINUTE)
    return (
        keyed.groupBy("ip", "bucket_start", F.session_window(F.col(clock), gap).alias("s"))
        .agg(*profile_aggregates(), F.max("event_time").alias("last_event_time"))
        .select(
            "ip", "bucket_start",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "last_event_time",
            *PROFILE_VALUES,
        )
    )


def _tiled_sessions(keyed: DataFrame, clock: str, gap: int) -> DataFrame:
    time = F.unix_micros(clock)
    tiles = keyed.groupBy("ip", "bucket_start", (time - F.pmod(time, F.lit(gap))).alias("tile"), "category_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
        F.min(time).alias("first"), F.max(time).alias("last"), F.max("event_time").alias("last_event_time"))
    in_order = Window.partitionBy("ip", "bucket_start").orderBy("tile")
    before = F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    begin = F.min("first").over(in_order.rangeBetween(0, 0))
    tiles = tiles.withColumn("opens", F.when(before.isNull() | (begin - before > gap), F.col("tile")))
    part = F.max("opens").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    return tiles.withColumn("part", part).groupBy("ip", "bucket_start", "part").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last") + gap).alias("session_end"),
        F.max("last_event_time").alias("last_event_time"),
        *(F.sum(c).alias(c) for c in ("events", "clicks", "views")),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"),
    ).drop("part")


def idle_flush(events: DataFrame, gap_minutes: int = DEFAULT_IDLE_MINUTES,
               bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Idle flush on arrival time (``received_at``)."""
    s = idle_sessions(events, "received_at", gap_minutes, bucket_minutes)
    return s.select(
        "ip", "bucket_start",
        F.col("session_start").alias("first_arrival"),
        F.col("session_end").alias("flushed_at"),
        *PROFILE_VALUES,
    )


def event_time_idle_flush(events: DataFrame, gap_minutes: int = DEFAULT_IDLE_MINUTES,
                          bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Idle flush on event time, for sources without arrival times."""
    s = idle_sessions(events, "event_time", gap_minutes, bucket_minutes)
    return s.select(
        "ip", "bucket_start",
        F.col("session_start").alias("first_event"),
        F.col("last_event_time").alias("last_event"),
        F.col("session_end").alias("flushed_at"),
        *PROFILE_VALUES,
    )
