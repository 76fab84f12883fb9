"""Exact, near and passage duplicates against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from botsieve.llm import components, exact_dedup, near_dedup, suffix_dedup

from .rows import documents, prose, texts


def _order(doc_id):
    return -1 if doc_id is None else doc_id


def test_exact_duplicates(spark):
    groups = defaultdict(list)
    for doc_id, text in texts():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), _order(doc_id), doc_id))
    want = sorted(
        (_order(doc_id), _order(min(group)[2]), len(group), hashlib.sha256(bare.encode()).hexdigest())
        for bare, group in groups.items() for _, _, doc_id in group)
    # Small blocks, so that texts need many levels of names.
    rows = exact_dedup.exact_duplicates(documents(spark), block_bytes=64).collect()
    assert sorted((_order(r["doc_id"]), _order(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == len(groups)


def _runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else None


def _classes(rows):
    """Smallest id of each document's class, by comparing all pairs."""
    sets, top = [_runs(t) for _, t in rows], list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                old, new = top[i], top[j]
                top = [new if x == old else x for x in top]
    least = {}
    for number, (doc_id, _) in zip(top, rows):
        least[number] = min(least.get(number, 10**9), _order(doc_id))
    return [least[number] for number in top], len(least)


def test_near_duplicates(spark):
    # Made up: a chain of texts that differ by one more word each, longer than one bucket takes.
    words, chain = prose(50, 120).split(" "), []
    for i in range(60):
        words[2 * i] = f"new{i}"
        chain.append((100 + i, " ".join(words)))
    rows = texts() + chain
    want, classes = _classes(rows)
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert sorted((_order(r["doc_id"]), _order(r["class_id"])) for r in found) == sorted(zip([_order(i) for i, _ in rows], want))
    assert sum(r["kept"] for r in found) == classes
    kept = near_dedup.drop_near_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == _classes(texts())[1]


def _without_repeats(rows, size=200):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(t[k : k + size] for t in data for k in range(len(t) - size + 1))
    out = []
    for (doc_id, _), t in zip(rows, data):
        gone = bytearray(len(t) + 1)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((_order(doc_id), len(t), sum(gone), bytes(gone).count(b"\1\0"), kept))
    return sorted(out)


def test_near_duplicates_in_a_large_group(spark):
    """More copies than a small bucket holds, each with one word of its own."""
    words = prose(50, 200).split()
    copies = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1:]])) for i in range(10, 110)]
    found = near_dedup.near_duplicates(documents(spark, [*copies, (200, prose(51, 200))])).collect()
    assert {(r["doc_id"], r["class_id"], r["class_size"]) for r in found} == {*((i, 10, 100) for i, _ in copies), (200, 200, 1)}


def test_near_duplicates_on_one_form(spark):
    """Letters on a long form are 0.79 similar to each other; each has one near copy, 0.83 similar."""
    form, rows = prose(52, 180), []
    for i in range(0, 1600, 2):
        both = " ".join(f"both{i}x{k}" for k in range(6))
        rows += [(j, f"{form} {both} " + " ".join(f"own{j}x{k}" for k in range(18))) for j in (i, i + 1)]
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["class_size"]) for r in found) == [(i, i - i % 2, 2) for i in range(1600)]


@pytest.mark.parametrize("held", [4, 1 << 20])
def test_components(spark, monkeypatch, held):
    """Chains, stars and rings, also when no task holds a whole component."""
    monkeypatch.setattr(components, "TASK_LINKS", held)
    chain = [(i, i + 1) for i in range(0, 12)]
    star = [(50, i) for i in range(40, 60)]
    ring = [(i, 100 + (i - 99) % 7) for i in range(100, 107)]
    links = spark.createDataFrame([*chain, *star, *ring, (7, 6), (70, 70)], "a long, b long").repartition(5)
    found = sorted(tuple(r) for r in components.components(links).collect())
    assert found == [*((i, 0) for i in range(13)), *((i, 40) for i in range(40, 60)), *((i, 100) for i in range(100, 107))]


def test_repeated_passages(spark, monkeypatch):
    rows = [(i, t if i != 8 else t[:9000]) for i, t in texts()]
    want = _without_repeats(rows)
    for most_together in (suffix_dedup.MOST_TOGETHER, 2):
        monkeypatch.setattr(suffix_dedup, "MOST_TOGETHER", most_together)
        found = suffix_dedup.remove_repeats(documents(spark, rows)).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
        assert sorted((_order(r[0]), r[1], r[2], r[3], bytes(r[4])) for r in found) == want
    cut = suffix_dedup.cut_repeats(documents(spark, rows))
    assert cut.columns == documents(spark).columns and cut.where("n_chars = char_length(text)").count() == len(rows)


def test_empty_table(spark):
    none = documents(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
