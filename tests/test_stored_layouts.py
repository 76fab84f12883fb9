"""Tables of several files, restarts, strict JSON, and values at the edge of what a table can hold."""

from __future__ import annotations

import json
import uuid

import pytest

from botsieve.functions.decode import decode_valid_events
from botsieve.functions.events import epoch_to_timestamp, to_events
from botsieve.operators import detection as det
from botsieve.plans import stores
from botsieve.session import shared_folder
from botsieve.sinks.blocklist import read_entries
from botsieve.sources.logs import read_log_array, read_log_lines

EVENT = '{"unix_time": 1772409600, "category_id": 7, "ip": "10.0.0.1", "type": "click"}'


@pytest.fixture
def folder(spark):
    return f"{shared_folder(spark)}/layouts-{uuid.uuid4().hex}"


def _as_four_files(spark, source, folder, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")


def test_text_after_a_json_value_is_rejected_in_every_form(spark):
    envelope = json.dumps({"schema": {}, "payload": EVENT})
    good = [EVENT, f"  {EVENT} ", json.dumps(EVENT), envelope]
    bad = [f"{EVENT} x", f"{EVENT},1", f"{EVENT}]", json.dumps(f"{EVENT} {{}}"), f"{envelope} junk", json.dumps({"payload": f"{EVENT} 1"})]
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(good + bad)], "n int, value binary")
    assert sorted(r["n"] for r in decode_valid_events(df, keep=("n",)).collect()) == list(range(len(good)))


def test_log_files_lose_and_invent_no_event(spark):
    lines = [
        ("a.log", 1, EVENT), ("a.log", 2, f"{EVENT} junk"),
        ("b.json", 1, f"[{EVENT},{EVENT},"), ("b.json", 2, f"{EVENT}]"),
        ("c.json", 1, f"[{json.dumps(EVENT)},"), ("c.json", 2, '{"unix_time": 1,'), ("c.json", 3, '"category_id": 2, "ip": "x", "type": "view"}]'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert [(r["file_name"], r["line_no"]) for r in read_log_lines(df).collect()] == [("a.log", 1)]
    assert sorted((r["file_name"], r["position"]) for r in read_log_array(df).collect()) == [("b.json", 1), ("b.json", 2), ("b.json", 3), ("c.json", 2)]


def test_merged_blocklist_keeps_its_history(spark, sf0001, folder):
    added = stores.blocklist_merge(spark, sf0001, target=folder).count()
    history = spark.read.parquet(f"{sf0001}/blocklist_entries.parquet").distinct().count()
    merged = read_entries(spark, folder)
    assert (merged.where("batch_id = 0").count(), merged.where("batch_id = 1").count()) == (history, added)
    assert spark.read.parquet(folder).count() == history + added


def test_times_that_no_timestamp_holds(spark):
    df = spark.createDataFrame([(1772409600,), (10**13,), (-(10**13),), (2**63 - 1,)], "unix_time long").selectExpr(
        "*", "1L as category_id", "'10.0.0.1' as ip", "'click' as type")
    assert df.where(epoch_to_timestamp("unix_time").isNotNull()).count() == 1
    assert to_events(df).count() == 1


def test_hundreds_of_presets(spark):
    presets = [det.Preset(i, 10, 5, i, 3, 5) for i in range(300)]
    events = spark.range(150).selectExpr("timestamp_seconds(1772409600) as event_time", "1L as category_id", "'10.0.0.1' as ip", "if(id % 2 = 0, 'click', 'view') as type")
    scored = det.score_per_preset(det.multi_preset_profiles(events, presets), presets)
    assert scored.where("score > 0").select("preset_id").distinct().count() == 150
