"""Expiring blocklist entries and their history.

Every bot verdict writes the key ``<prefix>_<ip>`` at its write time (the end
of the profile's window).  An entry lives during ``[blocked_at, expires_at)``
with ``expires_at = blocked_at + ttl``.  A write is accepted only if no entry
of its key is alive at that instant - the first write wins, and a repeat
verdict neither replaces nor extends a live entry.  With ``refresh`` each
write instead extends the live entry to ``write + ttl``.

Acceptance depends on the previous *accepted* write, so it is a fold over a
key's writes in time order.  The writes of a key are first cut into islands:
an item starts an island when every earlier item of the key has ended, and
such an item is always free of live entries.  The fold then runs only inside
islands, which are short (one item each when the lifetime is shorter than the
gap between writes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import plus_seconds
from ..settings import DEFAULT_TTL_SECONDS

ENTRY_COLUMNS = ("key", "ip", "value", "blocked_at", "expires_at")


def _items(writes: DataFrame, ttl_seconds: int, existing: DataFrame | None) -> DataFrame:
    # Repeated writes at one instant need no de-duplication: in time order
    # the first is accepted and the others fall inside its lifetime.
    w = writes.select(
        "key", "ip", "value",
        F.col("write_time").alias("t"),
        plus_seconds("write_time", ttl_seconds).alias("end"),
        F.lit(1).alias("kind"),
    )
    if existing is None:
        return w
    e = existing.select(
        "key", "ip", F.lit(None).cast("string").alias("value"),
        F.col("blocked_at").alias("t"), F.col("expires_at").alias("end"), F.lit(0).alias("kind"),
    )
    return w.unionByName(e)


def _with_islands(items: DataFrame) -> DataFrame:
    by_key = Window.partitionBy("key").orderBy("t", "kind", "end", "ip", "value")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("end").over(before)
    starts = (prev_end.isNull() | (F.col("t") >= prev_end)).cast("int")
    return items.withColumn("_start", starts).withColumn(
        "island", F.sum("_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))


def first_write_wins(
    writes: DataFrame,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Accepted entries among ``writes``.

    ``writes`` has ``key, ip, value, write_time``; ``existing`` optionally holds
    entries already in the store (``key, ip, blocked_at, expires_at``), which
    block writes while alive and are not returned.
    """
    islands = _with_islands(_items(writes, ttl_seconds, existing))
    item = F.struct("t", "kind", "end", "ip", "value")
    folded = islands.groupBy("key", "island").agg(F.sort_array(F.collect_list(item)).alias("items"))
    empty = F.array().cast("array<struct<t:timestamp,kind:int,end:timestamp,ip:string,value:string>>")
    init = F.struct(F.lit(None).cast("timestamp").alias("exp"), empty.alias("acc"))

    def step(state, x):
        blocked = state["exp"].isNotNull() & (x["t"] < state["exp"])
        return F.when(x["kind"] == 0, F.struct(F.greatest(state["exp"], x["end"]).alias("exp"), state["acc"].alias("acc"))) \
            .when(blocked, state) \
            .otherwise(F.struct(x["end"].alias("exp"), F.array_append(state["acc"], x).alias("acc")))

    accepted = folded.select("key", F.explode(F.aggregate("items", init, step)["acc"]).alias("x"))
    return accepted.select(
        "key", F.col("x.ip").alias("ip"), F.col("x.value").alias("value"),
        F.col("x.t").alias("blocked_at"), F.col("x.end").alias("expires_at"),
    )


def refreshed_entries(writes: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Entries when each write extends a live entry to ``write + ttl``."""
    islands = _with_islands(_items(writes, ttl_seconds, None))
    return islands.groupBy("key", "island").agg(
        F.min("ip").alias("ip"),
        F.min_by("value", "t").alias("value"),
        F.min("t").alias("blocked_at"),
        F.max("end").alias("expires_at"),
    ).drop("island")


def verdict_writes(verdicts: DataFrame, prefix: str) -> DataFrame:
    """Blocklist writes of bot profiles: key ``<prefix>_<ip>`` at ``window_end``."""
    from ..functions.render import lookup_key, profile_summary

    return verdicts.select(
        lookup_key(prefix).alias("key"), "ip",
        profile_summary().alias("value"),
        F.col("window_end").alias("write_time"),
    )


def live_at(entries: DataFrame, as_of) -> DataFrame:
    """Distinct entries alive at ``as_of``: ``blocked_at <= as_of < expires_at``."""
    t = F.lit(as_of).cast("timestamp")
    return entries.where((F.col("blocked_at") <= t) & (t < F.col("expires_at"))).distinct()


def timeline(entries: DataFrame) -> DataFrame:
    """Per address, maximal periods on any list; overlapping or touching intervals merge."""
    d = entries.distinct()
    by_ip = Window.partitionBy("ip").orderBy("blocked_at", "expires_at")
    prev_end = F.max("expires_at").over(by_ip.rowsBetween(Window.unboundedPreceding, -1))
    starts = (prev_end.isNull() | (F.col("blocked_at") > prev_end)).cast("int")
    grouped = d.withColumn("_start", starts).withColumn(
        "_period", F.sum("_start").over(by_ip.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("ip", "_period").agg(
        F.min("blocked_at").alias("blocked_from"),
        F.max("expires_at").alias("blocked_until"),
        F.count(F.lit(1)).alias("entries"),
    ).drop("_period")


def blocked_arrivals(events: DataFrame, periods: DataFrame, clock: str = "received_at",
                     bucket_seconds: int = 60) -> DataFrame:
    """Per address: its events, those that arrived while it was blocked, and their share.

    ``periods`` holds non-overlapping ``ip, blocked_from, blocked_until`` (see
    :func:`timeline`), so an event lies in at most one period.  The interval
    join is an equi-join on ``(ip, time bucket)``: each period is listed under
    every bucket it touches (a number bounded by its length), each event under
    its one bucket, and the interval test runs on those pairs - at most two
    periods share an address and bucket.
    """
    from ..functions.events import MICROS_PER_SECOND

    unit = F.lit(bucket_seconds * MICROS_PER_SECOND)

    def bucket(micros):
        return micros - F.pmod(micros, unit)

    listed = periods.select(
        "ip", "blocked_from", "blocked_until",
        F.explode(F.sequence(bucket(F.unix_micros("blocked_from")), bucket(F.unix_micros("blocked_until")), unit))
        .alias("_bucket"),
    )
    keyed = events.select("ip", clock, bucket(F.unix_micros(clock)).alias("_bucket"))
    blocked = (
        keyed.join(listed, ["ip", "_bucket"])
        .where((F.col(clock) >= F.col("blocked_from")) & (F.col(clock) < F.col("blocked_until")))
        .groupBy("ip").agg(F.count(F.lit(1)).alias("blocked_events"))
    )
    totals = events.groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    return totals.join(blocked, "ip", "left").select(
        "ip", "events",
        F.coalesce("blocked_events", F.lit(0)).alias("blocked_events"),
        (F.coalesce("blocked_events", F.lit(0)) / F.col("events")).alias("blocked_share"),
    )
