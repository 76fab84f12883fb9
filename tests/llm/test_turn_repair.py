"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from botsieve.llm.turn_repair import repair_conversations, repair_report

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Least cost, then least letters, over every way to edit ``rows`` of (initial, fault) that gives a sound pattern."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(rows) + 1):
        for kept in itertools.product("DKR", repeat=len(rows)):
            if any(k != "D" and fault in ("blank", "duplicate") for k, (_, fault) in zip(kept, rows)):
                continue
            letters = "".join("I" * n + k for n, k in zip(inserts, [*kept, ""]))
            cost = sum(COSTS[x] for x in letters) + sum(k != "D" and fault == "truncated" for k, (_, fault) in zip(kept, rows))
            if best and (cost, letters) >= best:
                continue
            free = [""]  # I and R may be either role
            for n, k, (initial, _) in zip(inserts, [*kept, "D"], [*rows, ("", "")]):
                for choices in ["ua"] * n + {"D": [], "K": [initial], "R": ["ua"]}[k]:
                    free = [a + b for a in free for b in choices]
            if any(SOUND.fullmatch(roles) for roles in free):
                best = cost, letters
    return best


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = (text or "").strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def test_edits_are_the_cheapest_and_first_in_order(spark):
    # Made up for the test: short chats with odd roles, blanks, repeats and cut-off texts.
    chance = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    chats = {n: [(chance.choice(roles), chance.choice(["Yes.", "no", f"So {i}!", f"Is it {i}?", " \n"])) for i in range(n % 5)]
             for n in range(120)}
    rows = [(n, i, role, text, "x") for n, chat in chats.items() for i, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(5)
    report = {r["conv_id"]: r for r in repair_report(repair_conversations(turns)).collect()}
    assert set(report) == {n for n, chat in chats.items() if chat}
    for n, row in report.items():
        found = faults(chats[n])
        assert (row["cost"], row["audit"]) == cheapest([(role[:1], fault) for (role, _), fault in zip(chats[n], found)]), chats[n]
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chats[n], chats[n][1:]))


def test_repaired_turns_of_odd_rows(spark):
    big = 2**60 + 1
    rows = [
        (big, 7, "assistant", "Well."), (big, 2, "user", "Why?"), (big, None, "system", "Be kind."), (big, 2, "user", "Why?"),
        (None, None, None, None), (None, 1, "user", "x" * 200_000 + "."), (3, 1, "assistant", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    edits = repair_conversations(turns)
    got = {}
    for r in sorted(edits.collect(), key=lambda r: r["place"]):
        got.setdefault(r["conv_id"], []).append((r["edit"], r["turn"], r["role"], r["text"]))
    assert got[big] == [("K", None, "system", "Be kind."), ("K", 2, "user", "Why?"), ("D", 2, None, "Why?"), ("K", 7, "assistant", "Well.")]
    assert got[None] == [("D", None, None, ""), ("K", 1, "user", "x" * 200_000 + "."), ("I", None, "assistant", "")]
    assert got[3] == [("D", 1, None, "")]
    report = {r["conv_id"]: r for r in repair_report(edits).collect()}
    assert report[big]["gaps"] == 4 and report[None]["gaps"] == 0 and report[3]["audit"] == "D"
    assert report[big]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Why?\nassistant:Well.").hexdigest()
    assert report[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_a_long_conversation_spans_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(5001).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
        row = repair_report(repair_conversations(turns)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (row["cost"], row["audit"]) == (2, "K" * 5001 + "I")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(repair_conversations(empty)).count() == 0
