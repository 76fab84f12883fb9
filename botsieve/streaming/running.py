"""Running bucket profiles of an event stream.

Each profile of an address and hour-aligned bucket is written again for every second
of arrivals that changes it.  A micro-batch may hold many such seconds, as after a
pause or over stored events; its rows are the same as if each second had been a
micro-batch of its own.

Within a micro-batch, events are first added up by second and category, then each
profile runs through its seconds in order.  So a busy address costs one task no more
than the seconds and categories of a bucket, however many events it sends.

What earlier batches counted is read from the rows they wrote: the last row of a
profile in a batch holds all that was received until then.  So that a batch need not
read the whole history, every :data:`BATCHES_BETWEEN_TOTALS` batches the totals of all
profiles are written together.  A batch reads only what came before it, and one that
runs again replaces its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.events import MICROS_PER_SECOND, floor_to, with_counters
from ..operators.profiles import PROFILE_VALUES, with_bucket
from ..settings import DEFAULT_BUCKET_MINUTES
from ..sinks.batches import BatchTable
from .runner import with_trigger

_KEY = ("ip", "bucket_start")
_PROFILE = "ip string, bucket_start timestamp, events long, clicks long, views long, category_ids array<long>"
TABLE_SCHEMA = f"batch_start timestamp, {_PROFILE}"

BATCHES_BETWEEN_TOTALS = 100


def running_totals(events: DataFrame, before: DataFrame | None = None, bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                   slice_seconds: int = 1) -> DataFrame:
    """The profiles of events with ``received_at`` after each slice of arrivals that changed them.

    ``batch_start`` is the slice; the values are the totals up to its end, on top of
    the profiles ``before``.  ``is_last`` marks the latest row of each profile.
    """
    counts = with_counters(with_bucket(events, bucket_minutes)).groupBy(
        *_KEY, floor_to("received_at", slice_seconds * MICROS_PER_SECOND).alias("batch_start"), "category_id",
    ).agg(F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
    if before is not None:
        # Earlier totals take part as a slice before all others, their counts with the first category.
        known = before.join(counts.select(*_KEY).distinct(), [*_KEY], "left_semi").select(
            *_KEY, "events", "clicks", F.posexplode("category_ids").alias("pos", "category_id"))
        once = [F.when(F.col("pos") == 0, F.col(c)).otherwise(0).alias(c) for c in ("events", "clicks")]
        counts = counts.unionByName(known.select(*_KEY, F.lit(None).cast("timestamp").alias("batch_start"), "category_id", *once))
    in_order = Window.partitionBy(*_KEY).orderBy("batch_start")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.select(
        "batch_start", *_KEY, F.sum("events").over(so_far).alias("events"), F.sum("clicks").over(so_far).alias("clicks"),
        F.collect_set("category_id").over(so_far).alias("category_ids"), F.lead("batch_start").over(in_order).alias("following"))
    # Of the rows of a slice, one for each category, the last stands for all.
    changed = totals.where(F.col("batch_start").isNotNull() & ~F.col("batch_start").eqNullSafe(F.col("following")))
    return changed.select(
        "batch_start", *_KEY, "events", "clicks", (F.col("events") - F.col("clicks")).alias("views"),
        F.sort_array("category_ids").alias("category_ids"), F.col("following").isNull().alias("is_last"))


@dataclass(frozen=True)
class RunningProfiles:
    """``foreachBatch`` handler for events with ``received_at``; writes their running profiles below ``path``."""

    path: str
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES
    slice_seconds: int = 1

    @property
    def changes(self) -> BatchTable:
        return BatchTable(self.path, f"{TABLE_SCHEMA}, is_last boolean")

    @property
    def totals(self) -> BatchTable:
        return BatchTable(f"{self.path}/_totals", _PROFILE)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        before = self._before(events.sparkSession, batch_id)
        self.changes.write(running_totals(events, before, self.bucket_minutes, self.slice_seconds), batch_id)

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """All profiles as they are when a batch begins; none before the first."""
        if batch_id == 0:
            return None
        start = (batch_id - 1) // BATCHES_BETWEEN_TOTALS * BATCHES_BETWEEN_TOTALS
        rows = self.changes.of_batches(spark, range(start, batch_id)).where("is_last").drop("batch_start", "is_last")
        if start > 0:
            rows = rows.unionByName(self.totals.of_batch(spark, start).withColumn("batch_id", F.lit(-1).cast("long")))
        latest = rows.groupBy(*_KEY).agg(F.max_by(F.struct(*PROFILE_VALUES), "batch_id").alias("latest")).select(*_KEY, "latest.*")
        if batch_id % BATCHES_BETWEEN_TOTALS:
            return latest
        self.totals.write(latest, batch_id)
        return self.totals.of_batch(spark, batch_id)


def profile_table(path: str) -> BatchTable:
    """The table that :func:`start_running_profiles` writes at ``path``."""
    return BatchTable(path, TABLE_SCHEMA)


def start_running_profiles(events: DataFrame, output_path: str, checkpoint: str, *,
                           bucket_minutes: int = DEFAULT_BUCKET_MINUTES, run_mode: str = "fixed",
                           batch_seconds: int = 1) -> StreamingQuery:
    """Start writing every changed profile, one partition for each micro-batch."""
    writer = (events.writeStream.outputMode("update")
              .foreachBatch(RunningProfiles(output_path, bucket_minutes, batch_seconds)).option("checkpointLocation", checkpoint))
    return with_trigger(writer, run_mode, batch_seconds).start()
