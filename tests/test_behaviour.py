"""Reports on single addresses, on small tables with ties, repeats and touching windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from botsieve.operators import behaviour
from botsieve.operators.detection import detect_bots
from botsieve.operators.profiles import sliding_profiles
from botsieve.settings import RuleLimits

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def _events(spark, rows):
    events = spark.createDataFrame(rows, "s long, category_id long, ip string, type string")
    return events.select(F.timestamp_seconds(F.lit(T0) + F.col("s")).alias("event_time"), "category_id", "ip", "type")


def _since_start(rows, *times):
    return sorted(tuple(r) for r in rows.select(*((F.unix_seconds(c) - T0).alias(c) if c in times else c for c in rows.columns)).collect())


def test_attacks_join_touching_windows_and_count_events_once(spark):
    # Only clicks, so every window that holds them is flagged: [-300, 900), then a pause, then [2700, 3600).
    events = _events(spark, [(0, 1, "a", "click"), (0, 1, "a", "click"), (310, 2, "a", "click"), (3000, 3, "a", "click")])
    attacks = behaviour.bot_attacks(events, detect_bots(sliding_profiles(events), RuleLimits()))
    assert _since_start(attacks, "attack_start", "attack_end") == [
        ("a", -300, 900, 3, 3, 3, 3, 0, [1, 2]), ("a", 2700, 3600, 2, 1, 1, 1, 0, [3])]


def test_delay_of_flagged_and_unflagged_addresses(spark):
    events = _events(spark, [(0, 1, "a", "view"), (700, 1, "a", "click"), (1300, 1, "a", "click"), (1300, 1, "a", "click"), (0, 1, "b", "view")])
    delays = behaviour.detection_delay(events, detect_bots(sliding_profiles(events), RuleLimits()))
    # The window from 300 to 900 is the first without a view.
    assert _since_start(delays, "first_event", "detected_at") == [("a", 0, 910, 910, 2), ("b", 0, None, None, 1)]


def test_longest_steady_run_and_its_ties(spark):
    times = {"a": [0, 5, 5, 10, 15, 100], "tie": [0, 9, 18, 20, 22], "earlier": [0, 3, 6, 50, 53, 56], "two": [0, 1]}
    events = _events(spark, [(t, 1, ip, "view") for ip, at in times.items() for t in at])
    assert _since_start(behaviour.steady_requests(events), "run_start", "run_end") == [
        ("a", 5, 4, 0, 15), ("earlier", 3, 3, 0, 6), ("tie", 2, 3, 18, 22)]


def test_clicks_led_by_a_view_and_blind_ones(spark):
    events = _events(spark, [
        (0, 1, "a", "view"), (0, 1, "a", "click"), (600, 1, "a", "click"), (601, 1, "a", "click"), (10, 2, "a", "click"),
        (0, 1, "b", "click"), (1, 1, "b", "view"), (0, 1, "c", "view")])
    assert _since_start(behaviour.blind_clicks(events)) == [("a", 4, 2, 300.0), ("b", 1, 1, None)]


def test_steady_requests_order_the_times_once(spark):
    steady = behaviour.steady_requests(_events(spark, [(s, 1, "a", "view") for s in (0, 5, 10, 11, 12, 20)]))
    assert _since_start(steady, "run_start", "run_end") == [("a", 1, 3, 10, 12)]
    assert steady._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
