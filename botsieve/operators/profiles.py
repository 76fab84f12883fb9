"""Profiles: per-address activity over a key (window, bucket, day, ...).

A profile holds ``events``, ``clicks``, ``views`` (all bigint counts, with
``events = clicks + views``) and ``category_ids``, the exact, ascending,
duplicate-free list of categories seen.  Profiles are mergeable: counters add
up and category sets unite, so partial profiles of disjoint inputs combine
into the profile of the whole.

All aggregations here are partial-then-final hash aggregations: each map
task folds its rows per key before the shuffle, so one very busy address
moves at most one partial row per key per task across the network.

Profiles of raw events are built in two levels: first counts per key and
category (a code-generated, spillable hash aggregation), then per key the
sums and the list of its categories, which are already distinct.  The
second level only sees one row per key and category, so the object-based
collection aggregate never faces the raw event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.events import (
    hour_aligned_bucket,
    hour_aligned_bucket_end,
    utc_day,
    with_counters,
)
from ..settings import DEFAULT_BUCKET_MINUTES, SlidingWindow

PROFILE_VALUES = ("events", "clicks", "views", "category_ids")


def profile_aggregates() -> list[Column]:
    """Aggregates that build a profile from counter rows."""
    return [
        F.count(F.lit(1)).alias("events"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"),
    ]


def unit_profiles(events: DataFrame) -> DataFrame:
    """Each event as a one-event profile: ``ip, event_time, events, clicks, views, category_ids``."""
    return with_counters(events).select(
        "ip", "event_time", "events", "clicks", "views",
        F.array(F.col("category_id")).alias("category_ids"),
    )


def action_counters(events: DataFrame) -> DataFrame:
    """Each event as a counter row: ``unix_time`` (event time), ``ip``, 0/1 counters, ``category_id``."""
    return with_counters(events).select(
        F.col("event_time").alias("unix_time"), "ip", "events", "clicks", "views", "category_id"
    )


def profile_by(events: DataFrame, *keys: str, largest: tuple[str, ...] = ()) -> DataFrame:
    """One profile per distinct value of the key columns over events.

    ``largest`` names columns of which each profile also gets the largest value.
    """
    most = [F.max(c).alias(c) for c in largest]
    per_category = with_counters(events).groupBy(*keys, "category_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("clicks").alias("clicks"), *most)
    return per_category.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        (F.sum("events") - F.sum("clicks")).alias("views"),
        F.sort_array(F.collect_list("category_id")).alias("category_ids"),
        *most,
    )


def sliding_profiles(events: DataFrame, window: SlidingWindow = SlidingWindow(), largest: tuple[str, ...] = ()) -> DataFrame:
    """One profile per address and epoch-aligned window ``[start, start + size)``.

    Windows start every ``slide``; with the default 10/5 minutes each event
    lies in two windows.  Only windows holding events appear.  ``largest`` is that
    of :func:`profile_by`.
    """
    windowed = events.withColumn("w", F.window("event_time", window.size, window.slide))
    return profile_by(windowed, "ip", "w", largest=largest).select(
        "ip",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *PROFILE_VALUES,
        *largest,
    )


def tumbling_profiles(events: DataFrame, minutes: int) -> DataFrame:
    """One profile per address and epoch-aligned tumbling window."""
    return sliding_profiles(events, SlidingWindow(minutes, minutes))


def with_bucket(events: DataFrame, minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Adds ``bucket_start``, the hour-aligned bucket of the event time."""
    return events.withColumn("bucket_start", hour_aligned_bucket("event_time", minutes))


def bucket_profiles(events: DataFrame, minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One profile per address and hour-aligned bucket, with ``bucket_end``."""
    return (
        profile_by(with_bucket(events, minutes), "ip", "bucket_start")
        .withColumn("bucket_end", hour_aligned_bucket_end("bucket_start", minutes))
        .select("ip", "bucket_start", "bucket_end", *PROFILE_VALUES)
    )


def merge_profiles(partials: DataFrame, *keys: str, also: tuple[Column, ...] = ()) -> DataFrame:
    """Merge partial profiles per key: counters add up, category sets unite.

    ``also`` takes further aggregates that repeated rows do not change, such as a largest value.

    The category lists are exploded and re-collected as a set, so the merge
    stays a partial-then-final aggregation; the counters are taken once per
    partial row (from its first list element, or from the row itself when the
    list is empty).
    """
    exploded = partials.drop("pos", "category_id").select("*", F.posexplode_outer("category_ids").alias("pos", "category_id"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return exploded.groupBy(*keys).agg(
        F.sum(F.when(first, F.col("events")).otherwise(0)).alias("events"),
        F.sum(F.when(first, F.col("clicks")).otherwise(0)).alias("clicks"),
        F.sum(F.when(first, F.col("views")).otherwise(0)).alias("views"),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"),
        *also,
    )


def daily_rollup(bucket_profiles_df: DataFrame) -> DataFrame:
    """Roll hour-aligned bucket profiles up to one profile per address and UTC day.

    Buckets never cross an hour, so each lies in exactly one day and the
    merge of a day's disjoint buckets equals profiling the day directly.
    """
    with_day = bucket_profiles_df.withColumn("day", utc_day("bucket_start"))
    return merge_profiles(with_day, "ip", "day").select("ip", "day", *PROFILE_VALUES)


def activity_counts(events: DataFrame) -> DataFrame:
    """Events, clicks and views per address over all events."""
    return with_counters(events).groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views")
    )


def category_sets(events: DataFrame) -> DataFrame:
    """Exact ascending set of categories per address, and its size."""
    distinct_pairs = events.select("ip", "category_id").distinct()
    return distinct_pairs.groupBy("ip").agg(
        F.sort_array(F.collect_list("category_id")).alias("category_ids"),
        F.count(F.lit(1)).alias("n_categories"),
    )
