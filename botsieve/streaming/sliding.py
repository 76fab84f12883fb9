"""Sliding detection that accounts for late events.

Spark's own watermark drops late events without a trace.  Here a micro-batch sorts
its events itself: an event is late for a window that ends no later than the
largest event time of earlier batches minus the lateness bound.  Late events go to
a side table with their window and batch; all others count.

Windows still open are kept in a table with a partition for each batch, see
:class:`~botsieve.sinks.batches.BatchTable`.  Closed ones go to the registry and
the blocklist, each once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.events import MICROS_PER_SECOND
from ..operators.detection import score_profiles
from ..operators.lateness import explode_windows
from ..operators.profiles import PROFILE_VALUES, merge_profiles, profile_by
from ..settings import DEFAULT_LATENESS_SECONDS, DEFAULT_TTL_SECONDS, RuleLimits, SlidingWindow
from ..sinks import registry as registry_sink
from ..sinks.batches import BatchTable
from .detection import ProfileFanOut
from .runner import with_trigger

_KEY = ("ip", "window_start", "window_end")
_WINDOW = "ip string, window_start timestamp, window_end timestamp"


@dataclass(frozen=True)
class SlidingDetection:
    """``foreachBatch`` handler for events; its tables lie below ``base``."""

    base: str
    window: SlidingWindow = field(default_factory=SlidingWindow)
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS
    limits: RuleLimits = field(default_factory=RuleLimits)
    ttl_seconds: int = DEFAULT_TTL_SECONDS

    @property
    def open(self) -> BatchTable:
        return BatchTable(f"{self.base}/open", f"{_WINDOW}, events long, clicks long, views long, category_ids array<long>")

    @property
    def clock(self) -> BatchTable:
        return BatchTable(f"{self.base}/clock", "latest long")

    @property
    def late(self) -> BatchTable:
        return BatchTable(f"{self.base}/late", f"{_WINDOW}, event_time timestamp, category_id long, type string")

    @property
    def registry(self) -> str:
        return f"{self.base}/registry"

    @property
    def blocklist(self) -> str:
        return f"{self.base}/blocklist"

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark, end = events.sparkSession, F.unix_micros("window_end")
        lateness = self.lateness_seconds * MICROS_PER_SECOND
        before = self.clock.of_batch(spark, batch_id - 1).first()
        known = before[0] if before else None
        events = events.persist()
        try:
            latest = max((t for t in (known, events.agg(F.max(F.unix_micros("event_time"))).first()[0]) if t is not None), default=None)
            windowed = explode_windows(events, self.window)
            late = F.lit(False) if known is None else end <= known - lateness
            self.late.write(windowed.where(late).select(*_KEY, "event_time", "category_id", "type"), batch_id)
            counted = profile_by(windowed.where(~late), *_KEY)
            profiles = merge_profiles(self.open.of_batch(spark, batch_id - 1).unionByName(counted), *_KEY).persist()
            try:
                closed = F.lit(False) if latest is None else end <= latest - lateness
                self.open.write(profiles.where(~closed), batch_id)
                ProfileFanOut(self.registry, self.blocklist, self.limits, self.ttl_seconds)(profiles.where(closed), batch_id)
            finally:
                profiles.unpersist()
        finally:
            events.unpersist()
        self.clock.write(spark.createDataFrame([(latest,)], "latest long").coalesce(1), batch_id)

    def report(self, spark: SparkSession) -> DataFrame:
        """Closed windows with what they counted, their score, and the ``dropped_events`` they lost."""
        kept = score_profiles(registry_sink.read_profiles(spark, self.registry).select(*_KEY, *PROFILE_VALUES), self.limits)
        lost = self.late.read(spark).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("dropped_events"))
        both = kept.join(lost, [*_KEY], "full")
        zero = {c: 0 for c in ("events", "clicks", "views", "dropped_events", "score")}
        return both.fillna(zero).select(
            *_KEY, "events", "clicks", "views", F.coalesce("category_ids", F.array().cast("array<long>")).alias("category_ids"),
            "dropped_events", "score")

    def start(self, events: DataFrame, run_mode: str = "available_now", batch_seconds: int = 1) -> StreamingQuery:
        """Start the detection over an event stream, or go on where an earlier run stopped."""
        writer = events.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.base}/checkpoint")
        return with_trigger(writer, run_mode, batch_seconds).start()
