"""Scoring profiles against the bot rules, for one or many rule presets."""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.events import MICROS_PER_MINUTE, floor_to, with_counters
from ..functions.rules import (
    FLAG_COLUMNS,
    high_click_ratio,
    high_rate,
    many_categories,
    score_of,
    with_flags,
)
from ..settings import RuleLimits


def score_profiles(profiles: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Adds ``high_rate``, ``high_click_ratio``, ``many_categories`` and ``score``."""
    return with_flags(profiles, limits)


def detect_bots(profiles: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Profiles breaking at least one rule, with the reasons."""
    return score_profiles(profiles, limits).where(F.col("score") > 0)


def rule_event_rate(profiles: DataFrame, limit: int) -> DataFrame:
    return profiles.where(high_rate(limit))


def rule_click_view(profiles: DataFrame, limit: int) -> DataFrame:
    return profiles.where(high_click_ratio(limit))


def rule_category_spread(profiles: DataFrame, limit: int) -> DataFrame:
    return profiles.where(many_categories(limit))


@dataclass(frozen=True)
class Preset:
    """One stored rule preset."""

    preset_id: int
    window_minutes: int
    slide_minutes: int
    event_limit: int
    ratio_limit: int
    category_limit: int


def load_presets(presets: DataFrame) -> list[Preset]:
    """Read a presets table into settings objects (a row for each setting that people keep)."""
    rows = presets.select(
        "preset_id", "window_minutes", "slide_minutes", "event_limit", "ratio_limit", "category_limit"
    ).collect()
    out = []
    for r in rows:
        if r.window_minutes <= 0 or r.slide_minutes <= 0:
            raise ValueError(f"preset {r.preset_id}: window and slide must be positive")
        out.append(Preset(int(r.preset_id), int(r.window_minutes), int(r.slide_minutes),
                          int(r.event_limit), int(r.ratio_limit), int(r.category_limit)))
    return sorted(out, key=lambda p: p.preset_id)


def _spec_windows(spec_id: int, window_minutes: int, slide_minutes: int) -> list:
    """The windows of one window shape holding ``event_time``, as struct expressions."""
    size = window_minutes * MICROS_PER_MINUTE
    slide = slide_minutes * MICROS_PER_MINUTE
    n = -(-window_minutes // slide_minutes)
    t = F.unix_micros("event_time")
    last_start = t - F.pmod(t, F.lit(slide))
    starts = [last_start - F.lit(k * slide) for k in range(n)]
    return [
        F.when(t < s + F.lit(size), F.struct(F.lit(spec_id).alias("spec_id"), s.alias("start")))
        for s in starts
    ]


def multi_preset_profiles(events: DataFrame, presets: list[Preset]) -> DataFrame:
    """Profiles of every preset's windows from one scan of the events.

    Events are first added up in panes, the longest steps of which every window
    is a number of whole ones.  Presets that share a window shape (size and slide)
    share its profiles: each pane is expanded once per distinct shape, all profiles
    are built in a single grouping, and only then is each profile repeated for the
    presets of its shape (the preset list is a handful of settings rows).
    """
    shapes = sorted({(p.window_minutes, p.slide_minutes) for p in presets})
    items = [item for i, (w, s) in enumerate(shapes) for item in _spec_windows(i, w, s)]
    pane = floor_to("event_time", gcd(*(minutes for shape in shapes for minutes in shape)) * MICROS_PER_MINUTE)
    panes = with_counters(events).groupBy("ip", "category_id", pane.alias("event_time")).agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
    expanded = panes.select(
        "ip", "events", "clicks", "category_id",
        F.explode(F.array_compact(F.array(*items))).alias("w"),
    )
    keys = ("spec_id", "ip", "start")
    per_category = expanded.select("w.*", "ip", "events", "clicks", "category_id").groupBy(*keys, "category_id").agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
    profiles = per_category.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        (F.sum("events") - F.sum("clicks")).alias("views"),
        F.count(F.lit(1)).alias("n_categories"),
    )
    size_of_shape = F.create_map(*[x for i, (w, _) in enumerate(shapes)
                                   for x in (F.lit(i), F.lit(w * MICROS_PER_MINUTE))])
    profiles = profiles.select(
        "spec_id", "ip",
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + size_of_shape[F.col("spec_id")]).alias("window_end"),
        "events", "clicks", "views", "n_categories",
    )
    ids_of_shape = F.create_map(*[
        x for i, shape in enumerate(shapes)
        for x in (F.lit(i), F.array(*[F.lit(p.preset_id) for p in presets
                                      if (p.window_minutes, p.slide_minutes) == shape]))
    ])
    return profiles.withColumn("preset_id", F.explode(ids_of_shape[F.col("spec_id")])).drop("spec_id")


def score_per_preset(profiles: DataFrame, presets: list[Preset], n_categories=None) -> DataFrame:
    """Adds each row's ``score`` under the limits of its ``preset_id``."""
    limits = profiles.sparkSession.createDataFrame(
        [(p.preset_id, p.event_limit, p.ratio_limit, p.category_limit) for p in presets],
        "preset_id long, _event_limit long, _ratio_limit long, _category_limit long",
    )
    flags = [
        high_rate(F.col("_event_limit")),
        high_click_ratio(F.col("_ratio_limit")),
        many_categories(F.col("_category_limit"), n_categories if n_categories is not None else F.col("n_categories")),
    ]
    # The limits were read into this process as settings, so they are small enough for every task.
    return profiles.join(F.broadcast(limits), "preset_id").withColumn("score", score_of(*flags)).drop(
        "_event_limit", "_ratio_limit", "_category_limit")


__all__ = [
    "FLAG_COLUMNS", "Preset", "detect_bots", "load_presets", "multi_preset_profiles",
    "rule_category_spread", "rule_click_view", "rule_event_rate", "score_per_preset", "score_profiles",
]
