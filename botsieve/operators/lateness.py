"""Lateness under an event-time watermark, decided per record in arrival order.

Records arrive one by one in arrival order.  When a record arrives, the
watermark is the largest event time seen in earlier records minus the
lateness bound (no watermark before the first event).  An event still counts
in a window whose end lies after that watermark; a window at or behind it is
closed and the event is lost to it.

The running maximum over arrival order is a prefix scan.  It is computed in
two levels so that no task sees more than one slice of arrival time:

1. per arrival tile (``tile_seconds`` of arrival time) the largest event time,
   then a prefix maximum over the tiles (one row per tile, so the table grows
   with the time span, not with the data; Spark broadcasts it when small);
2. inside each tile, a running maximum over the tile's records in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import MICROS_PER_SECOND, floor_to, plus_seconds
from ..settings import DEFAULT_LATENESS_SECONDS, SlidingWindow
from .profiles import PROFILE_VALUES, profile_by

ARRIVAL_ORDER = ("timestamp", "topic", "partition", "offset")


def with_arrival_watermark(
    events: DataFrame,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    tile_seconds: int = 1,
    order: tuple[str, ...] = ARRIVAL_ORDER,
) -> DataFrame:
    """Adds ``watermark`` (at arrival, may be null) and ``final_watermark``.

    ``events`` holds ``event_time`` and the arrival-order columns ``order``,
    whose first column is the arrival timestamp.
    """
    arrival = order[0]
    tiled = events.withColumn("_tile", floor_to(arrival, tile_seconds * MICROS_PER_SECOND))
    tiles = tiled.groupBy("_tile").agg(F.max("event_time").alias("_tile_max"))
    over_tiles = Window.orderBy("_tile")
    tiles = tiles.select(
        "_tile",
        F.max("_tile_max").over(over_tiles.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_tile"),
        F.max("_tile_max").over(Window.partitionBy()).alias("_latest"),
    )
    in_tile = Window.partitionBy("_tile").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = tiled.withColumn("_before_in_tile", F.max("event_time").over(in_tile))
    latest_before = F.greatest(F.col("_before_tile"), F.col("_before_in_tile"))
    return (
        scanned.join(tiles, "_tile")
        .withColumn("watermark", plus_seconds(latest_before, -lateness_seconds))
        .withColumn("final_watermark", plus_seconds("_latest", -lateness_seconds))
        .drop("_tile", "_before_tile", "_before_in_tile", "_latest")
    )


def _window_items(window: SlidingWindow) -> Column:
    """Array of ``(window_start, window_end)`` structs of the windows holding ``event_time``."""
    size = window.size_minutes * 60 * MICROS_PER_SECOND
    slide = window.slide_minutes * 60 * MICROS_PER_SECOND
    n = -(-window.size_minutes // window.slide_minutes)
    t = F.unix_micros("event_time")
    last_start = t - F.pmod(t, F.lit(slide))
    items = []
    for k in range(n):
        s = last_start - F.lit(k * slide)
        items.append(F.when(t < s + F.lit(size), F.struct(
            F.timestamp_micros(s).alias("window_start"), F.timestamp_micros(s + F.lit(size)).alias("window_end"))))
    return F.array_compact(F.array(*items))


def explode_windows(df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Each event once for each window that holds it, with ``window_start`` and ``window_end``."""
    return (
        df.withColumn("w", F.explode(_window_items(window)))
        .withColumn("window_start", F.col("w.window_start"))
        .withColumn("window_end", F.col("w.window_end"))
        .drop("w")
    )


def counted_in_window() -> Column:
    """True when the event still counts in its window under its watermark."""
    return F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))


def watermarked_profiles(marked: DataFrame, window: SlidingWindow = SlidingWindow()) -> DataFrame:
    """Profiles of counted events, open windows included."""
    rows = explode_windows(marked, window).where(counted_in_window())
    return profile_by(rows, "ip", "window_start", "window_end").select(
        "ip", "window_start", "window_end", *PROFILE_VALUES)


def finalized_profiles(marked: DataFrame, window: SlidingWindow = SlidingWindow()) -> DataFrame:
    """Profiles of windows closed by the final watermark, each emitted once."""
    rows = explode_windows(marked, window).where(
        counted_in_window() & (F.col("window_end") <= F.col("final_watermark")))
    return profile_by(rows, "ip", "window_start", "window_end").select(
        "ip", "window_start", "window_end", *PROFILE_VALUES)


def late_event_audit(marked: DataFrame, window: SlidingWindow = SlidingWindow()) -> DataFrame:
    """Per address, events lost to some but not all of their windows, and to all."""
    size = window.size_minutes * 60 * MICROS_PER_SECOND
    slide = window.slide_minutes * 60 * MICROS_PER_SECOND
    n = -(-window.size_minutes // window.slide_minutes)
    t = F.unix_micros("event_time")
    wm = F.unix_micros("watermark")
    last_start = t - F.pmod(t, F.lit(slide))
    windows = F.lit(0)
    lost = F.lit(0)
    for k in range(n):
        end = last_start - F.lit(k * slide) + F.lit(size)
        holds = t < end
        windows = windows + holds.cast("int")
        lost = lost + (holds & wm.isNotNull() & (end <= wm)).cast("int")
    per_event = marked.select("ip", windows.alias("windows"), lost.alias("lost"))
    return (
        per_event.where(F.col("lost") > 0)
        .groupBy("ip")
        .agg(
            F.count_if(F.col("lost") < F.col("windows")).alias("late_events"),
            F.count_if(F.col("lost") == F.col("windows")).alias("dropped_events"),
        )
    )
