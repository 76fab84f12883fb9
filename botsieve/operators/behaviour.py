"""How single addresses behave over time: attacks, detection delay, even ticking, clicks without a view.

Events are first added up by second or by window step, so what a busy address
brings to its own group is bounded by the time span and not by its traffic.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import MICROS_PER_MINUTE, floor_to, plus_seconds, with_counters
from ..settings import DEFAULT_LATENESS_SECONDS, SlidingWindow


def bot_attacks(events: DataFrame, bots: DataFrame, window: SlidingWindow = SlidingWindow()) -> DataFrame:
    """Flagged windows of an address that overlap or touch as one attack, with its events counted once.

    ``bots`` are flagged profiles over ``window``.  Events are profiled in steps so
    short that every window is a number of whole ones, and each step of an attack counts once.
    """
    minutes = gcd(window.size_minutes, window.slide_minutes)
    step = F.expr(f"make_dt_interval(0, 0, {minutes})")
    by_start = Window.partitionBy("ip").orderBy("window_start")
    flagged = bots.select("ip", "window_start", "window_end", F.col("events").alias("_events"))
    flagged = flagged.withColumn("_apart", F.coalesce(F.lag("window_end").over(by_start) < F.col("window_start"), F.lit(True)))
    attacks = flagged.withColumn("_attack", F.sum(F.col("_apart").cast("long")).over(by_start)).groupBy("ip", "_attack").agg(
        F.min("window_start").alias("attack_start"), F.max("window_end").alias("attack_end"),
        F.count(F.lit(1)).alias("bot_windows"), F.max("_events").alias("peak_events"))
    steps = attacks.withColumn("_step", F.explode(F.sequence("attack_start", F.col("attack_end") - step, step)))
    seen = with_counters(events).withColumn("_step", floor_to("event_time", minutes * MICROS_PER_MINUTE)) \
        .groupBy("ip", "_step", "category_id").agg(F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
    keys = ["ip", "attack_start", "attack_end", "bot_windows", "peak_events"]
    return steps.join(seen, ["ip", "_step"]).groupBy(*keys).agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
        (F.sum("events") - F.sum("clicks")).alias("views"),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"))


def detection_delay(events: DataFrame, bots: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Per address with events, how long it was active and how much it sent before its first verdict.

    A verdict comes ``lateness_seconds`` after the end of the flagged window.
    Addresses never flagged have no verdict, and all their events count.
    """
    verdicts = bots.groupBy("ip").agg(plus_seconds(F.min("window_end"), lateness_seconds).alias("detected_at"))
    seconds = events.groupBy("ip", "event_time").agg(F.count(F.lit(1)).alias("n"))
    unseen = F.col("detected_at").isNull() | (F.col("event_time") < F.col("detected_at"))
    delays = seconds.join(verdicts, "ip", "left").groupBy("ip", "detected_at").agg(
        F.min("event_time").alias("first_event"), F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("events_before"))
    return delays.select(
        "ip", "first_event", "detected_at",
        (F.unix_seconds("detected_at") - F.unix_seconds("first_event")).alias("delay_seconds"), "events_before")


def steady_requests(events: DataFrame) -> DataFrame:
    """Each address's longest run of event times at equal intervals; ties go to the smaller interval, then the earlier run.

    Events of one second are one request.  Addresses with fewer than three event times give no row.
    """
    by_time = Window.partitionBy("ip").orderBy("at")
    times = events.select("ip", F.unix_seconds("event_time").alias("at")).distinct()
    # One order serves all windows and the final aggregation.  A run's length and start follow from its
    # last row, so the runs, nearly as many as the times, are never grouped.
    steps = times.withColumn("place", F.row_number().over(by_time)).withColumn("step", F.col("at") - F.lag("at").over(by_time))
    opens = F.when(~F.col("step").eqNullSafe(F.lag("step").over(by_time)), F.col("place"))
    lasts = ~F.col("step").eqNullSafe(F.lead("step").over(by_time))
    marked = steps.withColumns({"opens": opens, "lasts": lasts}).withColumn("first", F.max("opens").over(by_time))
    runs = marked.where(F.col("lasts") & F.col("step").isNotNull()).withColumn("steps", (F.col("place") - F.col("first") + 1).cast("long"))
    best = runs.groupBy("ip").agg(
        F.sum("steps").alias("steps"),
        F.max(F.struct("steps", (-F.col("step")).alias("less"), (F.col("steps") * F.col("step") - F.col("at")).alias("earlier"), F.col("at").alias("end")))
        .alias("best"))
    return best.where(F.col("steps") >= 2).select(
        "ip", (-F.col("best.less")).alias("interval_seconds"), (F.col("best.steps") + 1).alias("requests"),
        F.timestamp_seconds(-F.col("best.earlier")).alias("run_start"), F.timestamp_seconds("best.end").alias("run_end"))


def blind_clicks(events: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Per address, its clicks and those on a category that it had not viewed in the ``within_seconds`` before.

    ``avg_delay_seconds`` is the mean time from the latest view to the click over
    the other clicks.  A view in the same second leads to the click.
    """
    so_far = Window.partitionBy("ip", "category_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    seconds = with_counters(events).groupBy("ip", "category_id", F.unix_seconds("event_time").alias("at")).agg(
        F.sum("clicks").alias("clicks"), F.sum("views").alias("views"))
    since = F.col("at") - F.max(F.when(F.col("views") > 0, F.col("at"))).over(so_far)
    clicked = seconds.withColumn("since", since).where(F.col("clicks") > 0)
    led = F.col("since") <= within_seconds
    return clicked.groupBy("ip").agg(
        F.sum("clicks").alias("clicks"),
        F.sum(F.when(led, 0).otherwise(F.col("clicks"))).alias("blind_clicks"),
        F.try_divide(F.sum(F.when(led, F.col("since") * F.col("clicks"))), F.sum(F.when(led, F.col("clicks"))))
        .alias("avg_delay_seconds"))
