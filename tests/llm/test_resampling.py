"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from botsieve.llm.resampling import join_crcs, resample

from .rows import documents, prose, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest, buckets, share):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in rows for f in features(t, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for i, text in rows:
        words, runs = features(text, longest)
        weight = sum(gain[bucket(f)] for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)])
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] or -1))
    ranks = {id(r): n for n, r in enumerate(able[: math.floor(share * len(able))], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in out]


@pytest.mark.parametrize("longest,buckets,share", [(1, 10_000, 0.1), (3, 70_000, 0.5), (2, 50, 1.0)])
def test_draws_equal_those_of_plain_python(spark, longest, buckets, share):
    rows = texts() + [(100 + i, prose(100 + i, 15 + i)) for i in range(60)]
    target = [prose(1, 300)[:400], None, "", "Grüße, 東京"]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, n_words int")
    got = resample(documents(spark, rows).repartition(3), wanted, longest=longest, buckets=buckets, share=share).collect()
    found = sorted(map(repr, ((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in got)))
    assert found == sorted(map(repr, plain(rows, target, longest, buckets, share)))


def test_crcs_of_joined_strings():
    pairs = [(b"", b""), (b"a", b""), (b"", b"bc"), (b"one", b" two"), ("é".encode() * 9, b"x" * 1000)]
    left, right = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    joined = join_crcs(left, right, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_nothing_to_draw_from(spark):
    nothing = documents(spark, [])
    assert resample(nothing, nothing).count() == 0
    assert [r["rank"] for r in resample(documents(spark, [(1, None), (2, "too short")]), nothing).collect()] == [None, None]
