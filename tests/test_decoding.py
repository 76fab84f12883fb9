"""Wire formats, decoding edge cases and log-file reading on hand-made rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from botsieve.functions import decode
from botsieve.sinks.topic import log_messages
from botsieve.sources import logs

EVENT = '{"unix_time": 1704067200, "category_id": 1003, "ip": "172.10.0.7", "type": "click"}'
QUOTED = json.dumps(EVENT)
ENVELOPED = json.dumps({"schema": {"type": "string", "optional": False}, "payload": EVENT})


def _records(spark, values):
    rows = [(None if v is None else bytearray(v if isinstance(v, bytes) else v.encode("utf-8")), i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset long")


def _decoded(spark, values):
    df = decode.decode_events(_records(spark, values), keep=("offset",))
    return {r.offset: (r.unix_time, r.category_id, r.ip, r.type) for r in df.collect()}


def test_three_forms_give_the_same_event(spark):
    got = _decoded(spark, [EVENT, QUOTED, ENVELOPED])
    want = (1704067200, 1003, "172.10.0.7", "click")
    assert got == {0: want, 1: want, 2: want}


def test_bad_records_yield_nothing(spark):
    values = [
        "not json", "", None,
        '{"unix_time": 1, "category_id": 2, "ip": "a"}',
        '{"unix_time": 1, "category_id": "x", "ip": "a", "type": "click"}',
        '{"unix_time": "2024-01-01T00:00:00", "category_id": 2, "ip": "a", "type": "click"}',
        '{"unix_time": 1.5, "category_id": 2, "ip": "a", "type": "click"}',
        '{"unix_time": 1, "category_id": 2, "ip": 7, "type": "click"}',
        '{"unix_time": 1, "category_id": 2, "ip": null, "type": "click"}',
        '{"unix_time": 1, "category_id": 2, "ip": "a", "type": "click"',
        b"\xffA",
        "[1, 2]",
        json.dumps(json.dumps(EVENT)),
    ]
    got = _decoded(spark, values)
    assert all(v == (None, None, None, None) or None in v for v in got.values())
    assert len(got) == len(values)


def test_large_category_and_odd_types_are_kept(spark):
    big = '{"unix_time": 5, "category_id": 3000000000, "ip": " 10.0.0.1", "type": "CLICK", "extra": {"a": [1]}}'
    got = _decoded(spark, [big])
    assert got[0] == (5, 3000000000, " 10.0.0.1", "CLICK")


def test_invalid_utf8_becomes_replacement_character(spark):
    df = _records(spark, [b"\xffA", b"", None]).select("offset", decode.decode_value("value").alias("t"))
    got = {r.offset: r.t for r in df.collect()}
    assert got == {0: "�A", 1: "", 2: None}


def test_rejection_reasons(spark):
    values = [None, b"\xffA", "not json", json.dumps({"payload": "{broken"}), '{"a": 1}', EVENT]
    d = decode.with_decoded(_records(spark, values))
    d = d.select("*", *decode.event_fields(F.col("event"), F.col("event_is_object")))
    got = {r.offset: r.reason for r in d.select("offset", decode.rejection_reason("value").alias("reason")).collect()}
    assert [got[i] for i in range(5)] == ["null_value", "bad_utf8", "not_json", "not_json", "bad_event"]


def test_forms(spark):
    d = decode.with_decoded(_records(spark, [EVENT, QUOTED, ENVELOPED, "junk"]))
    d = d.select("*", *decode.event_fields(F.col("event"), F.col("event_is_object")))
    got = {r.offset: r.form for r in d.select("offset", decode.record_form(d).alias("form")).collect()}
    assert got == {0: "bare", 1: "quoted", 2: "enveloped", 3: "invalid"}


def test_payload_and_bare_parsers_keep_to_their_forms(spark):
    recs = _records(spark, [EVENT, QUOTED, ENVELOPED])
    payload = {r.offset: r.ip for r in decode.parse_payload(recs, keep=("offset",)).collect()}
    bare = {r.offset: r.ip for r in decode.parse_bare_events(recs, keep=("offset",)).collect()}
    unwrapped = {r.offset: r.payload for r in decode.unwrap_envelope(recs, keep=("offset",)).collect()}
    assert payload == {0: None, 1: None, 2: "172.10.0.7"}
    assert bare == {0: "172.10.0.7", 1: "172.10.0.7", 2: None}
    assert unwrapped == {0: None, 1: None, 2: EVENT}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_log_lines_strip_bom_and_carriage_returns(spark):
    rows = [("a.log", 1, "﻿" + EVENT + "\r"), ("a.log", 2, ""), ("a.log", 3, "junk"),
            ("a.log", 4, EVENT[:30]), ("a.log", 5, EVENT + "  ")]
    got = sorted((r.line_no, r.ip) for r in logs.read_log_lines(_lines(spark, rows)).collect())
    assert got == [(1, "172.10.0.7"), (5, "172.10.0.7")]


def test_array_file_keeps_first_and_last_element(spark):
    e = [EVENT.replace("1003", str(1000 + i)) for i in range(3)]
    rows = [("b.json", 1, "[" + e[0] + ","), ("b.json", 2, e[1] + ","), ("b.json", 3, e[2] + "]")]
    got = sorted((r.position, r.category_id) for r in logs.read_log_array(_lines(spark, rows)).collect())
    assert got == [(1, 1000), (2, 1001), (3, 1002)]


def test_array_file_with_elements_over_several_lines(spark):
    rows = [("c.json", 1, "["), ("c.json", 2, '{"unix_time": 1, "category_id": 2,'),
            ("c.json", 3, '"ip": "x", "type": "view"},'), ("c.json", 4, '{"bad": true},'),
            ("c.json", 5, EVENT), ("c.json", 6, "]")]
    got = sorted((r.position, r.ip) for r in logs.read_log_array(_lines(spark, rows)).collect())
    assert got == [(1, "x"), (3, "172.10.0.7")]


def test_published_messages_round_trip(spark):
    # Made-up log lines with quotes, backslashes, Unicode and a carriage return.
    lines = ['{"a": "b"}', 'x "quoted" \\ back', "ünïcødé ☃", "ends with cr\r", "[", ""]
    rows = [("f.log", i + 1, s) for i, s in enumerate(lines)]
    for envelope in (False, True):
        got = {r.line_no: r.value for r in log_messages(_lines(spark, rows), envelope).collect()}
        assert len(got) == len(lines) - 1
        for no, value in got.items():
            parsed = json.loads(value)
            text = parsed["payload"] if envelope else parsed
            assert text == lines[no - 1]


def test_log_folder_reads_both_formats(spark):
    import uuid

    from botsieve.session import shared_folder

    folder = f"{shared_folder(spark)}/tests/logs-{uuid.uuid4().hex}"
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    import os

    os.makedirs(os.path.join(path, "collector-00"), exist_ok=True)
    e = [EVENT.replace("1003", str(1000 + i)) for i in range(3)]
    with open(os.path.join(path, "collector-00", "a.log"), "w", encoding="utf-8") as fh:
        fh.write("﻿" + e[0] + "\r\njunk\n" + e[1] + "\n")
    with open(os.path.join(path, "collector-00", "b.json"), "w", encoding="utf-8") as fh:
        fh.write("[" + ",\n".join(e) + "]")
    lines = logs.read_log_folder(spark, folder)
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("collector-00/a.log", 1), ("collector-00/a.log", 2), ("collector-00/a.log", 3),
                   ("collector-00/b.json", 1), ("collector-00/b.json", 2), ("collector-00/b.json", 3)]
    events = logs.log_events(lines)
    assert sorted(r.category_id for r in events.collect()) == [1000, 1000, 1001, 1001, 1002]


def test_each_field_of_a_record_is_decoded_once(spark):
    records = spark.range(1).select(F.col("id").cast("string").cast("binary").alias("value"))
    plan = decode.decode_valid_events(records)._jdf.queryExecution().optimizedPlan().toString()
    for name in ("unix_time", "category_id", "ip", "type"):
        assert plan.count(f"$.{name}, VariantType") == 1
