"""Benchmark decontamination against plain Python."""

from __future__ import annotations

import re

import pytest

from botsieve.llm import benchmark_leaks
from botsieve.llm.benchmark_leaks import find_leaks, remove_leaks

from .rows import documents, prose, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def leaks(text, items, n=10):
    found, held, hit, ids = split(text), {}, set(), set()
    for item, body in items:
        parts = split(body)
        for i in range(max(len(parts) - n + 1, 1)):
            if parts:
                held.setdefault(tuple(parts[i : i + n]), set()).add(str(item or ""))
    for length in {len(w) for w in held}:
        for i in range(len(found) - length + 1):
            if held.get(tuple(found[i : i + length])):
                hit |= set(range(i, i + length))
                ids |= held[tuple(found[i : i + length])]
    return len(found), sorted(hit), sorted(ids)


# Made up for the tests: benchmark items, some with few or no words.
LONG_ITEMS = [(1, prose(99, 30)), (2, prose(99, 12) + " Zwölf"), (3, None), (4, ""), (5, prose(8, 20_000)[500:1500]), (6, "?!"), (6, prose(4, 60).upper())]
SHORT_ITEMS = [*LONG_ITEMS, (7, "a b c"), (8, "Grüße"), (9, " ".join(prose(14, 80).split()[3:9])), (10, " ".join(prose(15, 70).split()[:8])), (None, "x spam")]


def benchmark(spark, items):
    return spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")


@pytest.mark.parametrize("most_sent", [0, 10**6])
@pytest.mark.parametrize("items", [LONG_ITEMS, SHORT_ITEMS, [(1, None)], []])
def test_leaks_equal_those_of_a_plain_search(spark, monkeypatch, items, most_sent):
    monkeypatch.setattr(benchmark_leaks, "MOST_SENT_BLOCKS", most_sent)
    monkeypatch.setattr(benchmark_leaks, "MOST_SENT_WINDOWS", most_sent)
    rows = texts() + [(40, prose(41, 7) + " " + " ".join(prose(99, 30).split()[3 + i : 13 + i]) + " end.") for i in range(6)]
    got = find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    want = [(i, *leaks(t, items)) for i, t in rows]
    assert sorted(map(repr, ((r["doc_id"], r["n_words"], r["hit_words"], r["item_ids"]) for r in got))) == sorted(map(repr, want))


def test_removal_takes_the_passages_or_the_documents(spark):
    rows = texts() + [(50, "... One, two! " + prose(99, 30) + " (the end) ...")]
    kept = remove_leaks(documents(spark, rows), benchmark(spark, LONG_ITEMS))
    assert kept.columns == documents(spark, []).columns
    got = {(r["doc_id"], r["row"]): r["text"] for r in kept.collect()}
    assert len(got) == len(rows)
    for n, (i, text) in enumerate(rows):
        _, hit, _ = leaks(text, LONG_ITEMS)
        if hit:
            assert split(got[i, n]) == [w for k, w in enumerate(split(text)) if k not in set(hit)]
        else:
            assert got[i, n] == text
    assert got[50, len(rows) - 1].startswith("... One, two") and got[50, len(rows) - 1].endswith(" (the end) ...")
    clean = remove_leaks(documents(spark, rows), benchmark(spark, LONG_ITEMS), whole_documents=True)
    assert sorted(r["row"] for r in clean.collect()) == [n for n, (_, t) in enumerate(rows) if not leaks(t, LONG_ITEMS)[1]]


def test_no_documents(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, LONG_ITEMS)).count() == 0
