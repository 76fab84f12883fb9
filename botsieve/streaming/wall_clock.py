"""Idle flush on the wall clock, for live streams.

A key ``(ip, bucket_start)`` accumulates its profile in the state store while
events keep arriving; when no event has arrived for ``gap`` of processing
time, the profile is emitted once and its state removed, so a later event
starts a new, partial profile.  This is ``applyInPandasWithState`` with a
processing-time timeout: each call handles one key's new events as pandas
frames (vectorised sums and set union), and the state holds only the running
counters and the key's category set.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.events import with_counters
from ..operators.profiles import with_bucket
from ..settings import DEFAULT_BUCKET_MINUTES, DEFAULT_IDLE_MINUTES
from .runner import with_trigger

# Bucket starts travel as epoch microseconds: pandas cannot hold every instant Spark can.
OUTPUT_SCHEMA = (
    "ip string, bucket_micros long, first_seen timestamp, flushed_at timestamp, "
    "events long, clicks long, views long, category_ids array<long>"
)
STATE_SCHEMA = "events long, clicks long, views long, category_ids array<long>, first_seen timestamp"


def _flush_after(gap_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ip, bucket_micros = key
        if state.hasTimedOut:
            events, clicks, views, categories, first_seen = state.get
            state.remove()
            yield pd.DataFrame({
                "ip": [ip], "bucket_micros": [bucket_micros], "first_seen": [first_seen],
                "flushed_at": [pd.Timestamp.now(tz="UTC").tz_localize(None)],
                "events": [events], "clicks": [clicks], "views": [views],
                "category_ids": [sorted(categories)],
            })
            return
        if state.exists:
            events, clicks, views, categories, first_seen = state.get
            categories = set(categories)
        else:
            events, clicks, views, categories = 0, 0, 0, set()
            first_seen = pd.Timestamp.now(tz="UTC").tz_localize(None)
        for batch in batches:
            events += len(batch)
            clicks += int(batch["clicks"].sum())
            views += int(batch["views"].sum())
            categories.update(int(c) for c in batch["category_id"].unique())
        state.update((events, clicks, views, sorted(categories), first_seen))
        state.setTimeoutDuration(gap_ms)
        yield from ()

    return step


def start_wall_clock_idle_flush(
    events: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    gap_minutes: float = DEFAULT_IDLE_MINUTES,
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    run_mode: str = "fixed",
    batch_seconds: int = 1,
) -> StreamingQuery:
    """Start the wall-clock idle flush of an event stream; flushed profiles are appended as Parquet."""
    keyed = with_counters(with_bucket(events, bucket_minutes)).select(
        "ip", F.unix_micros("bucket_start").alias("bucket_micros"), "clicks", "views", "category_id")
    flushed = keyed.groupBy("ip", "bucket_micros").applyInPandasWithState(
        _flush_after(int(gap_minutes * 60_000)), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    ).select("ip", F.timestamp_micros("bucket_micros").alias("bucket_start"), "first_seen", "flushed_at",
             "events", "clicks", "views", "category_ids")
    writer = (flushed.writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, run_mode, batch_seconds).start()


__all__ = ["start_wall_clock_idle_flush"]
