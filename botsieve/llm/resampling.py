"""Importance resampling: draw the documents that look most like a target corpus.

Both corpora are counted as hashed runs of words: a run's bucket is the CRC-32 of
its bytes modulo the number of buckets.  A bucket's gain is the log ratio of its
shares in the target and in the documents, and a document's weight the mean gain
of its runs.  Random Gumbel noise added to the weights turns "take the highest"
into drawing without replacement in proportion to likelihood.

Words become buckets through an Aho-Corasick automaton.  Its dictionary is the
distinct words of one slice of text, each between two spaces, and each carries its
CRC and its length.  One scan of the slice gives these payloads in text order, and
the CRC of a longer run is put together from those of its words.  So each distinct
word is hashed once for each slice, and memory is bounded by the slice.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .stored import written

BUCKETS, SEED, SHARE, LEAST_WORDS = 10_000, 2024, 0.1, 20

_SLICE_BYTES = 1 << 20

#: Digits, letters (A-Z in lower case) and bytes outside ASCII stay; every other byte parts words.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
    for b in range(256)
)


@lru_cache(maxsize=100_000)
def _shift_columns(length: int) -> tuple[int, ...]:
    """What ``length`` further bytes do to each bit of a CRC-32 before they are added themselves."""
    zeros = bytes(length)
    return tuple(zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32))


def join_crcs(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from those of both parts and the byte length of the right one."""
    distinct, each = np.unique(length, return_inverse=True)
    columns = np.array([_shift_columns(int(n)) for n in distinct], np.uint32).reshape(-1, 32)
    joined = right.astype(np.uint32)
    for bit in range(32):
        joined ^= columns[each, bit] * (left >> np.uint32(bit) & np.uint32(1))
    return joined


def _automaton(text: bytes) -> ahocorasick.Automaton | None:
    """The distinct words of ``text`` with CRC and length in one number, or None if it has no words."""
    words = set(text.split())
    if not words:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    for word in words:
        # Latin-1 gives one character for each byte, whatever the text's language.
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    return automaton


def run_crcs(crcs: np.ndarray, lengths: np.ndarray, longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` neighbouring words, joined by a space."""
    runs, found = crcs, [crcs]
    space = np.full(len(crcs), zlib.crc32(b" "), np.uint32)
    spaced = join_crcs(space, crcs, lengths) if longest > 1 else crcs
    for words in range(2, longest + 1):
        if len(crcs) < words:
            break
        runs = join_crcs(runs[:-1], spaced[words - 1 :], lengths[words - 1 :] + 1)
        found.append(runs)
    return np.concatenate(found)


def _bucket_rows(longest: int, buckets: int):
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", _SLICE_BYTES):
            data, bounds = ta.flat_bytes(batch.column("text"))
            plain = data.tobytes().translate(_PLAIN)
            texts = [plain[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            automaton = _automaton(b" ".join(texts))
            counts, rows = [], []
            for text in texts:
                spaced = f" {b' '.join(text.split()).decode('latin-1')} "
                found = np.fromiter((payload for _, payload in automaton.iter(spaced)), np.int64) if automaton else np.zeros(0, np.int64)
                crcs = run_crcs((found & 0xFFFFFFFF).astype(np.uint32), found >> 32, longest)
                counts.append(len(found))
                rows.append((crcs % np.uint32(buckets)).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(rows, pa.binary())], ["doc_id", "n_words", "buckets"])

    return run


def with_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets``: the bucket of each run of words, in two bytes each (four above 65,536 buckets)."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(_bucket_rows(longest, buckets), f"doc_id {kind}, n_words long, buckets binary")


def _numbers(rows: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ta.flat_bytes(rows)
    kind = np.dtype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    return data.view(kind) if len(data) else np.zeros(0, kind), bounds // kind.itemsize


def bucket_counts(bucketed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs.  Tasks send one row for each bucket, so the result is as small for any corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column("buckets"), buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in bucketed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(documents.tolist(), target.tolist())
    ], np.int64)


def weigh(bucketed: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's runs (0 if it has none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bounds = _numbers(batch.column("buckets"), len(gain))
            sums = np.concatenate([[0], np.cumsum(gain[at])])[bounds]
            features = np.diff(bounds)
            weight = np.diff(sums) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    kind = bucketed.schema["doc_id"].dataType.simpleString()
    return bucketed.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_rank(scored: DataFrame, share: float, least_words: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the highest scores of documents with enough words, null for those not drawn.

    Scores are whole numbers within a few ten thousand of 0, so a table of how
    many documents have each score is small.  It says where each score's ranks
    begin; only documents of equal score are put in order among themselves.
    """
    able = F.col("n_words") >= least_words
    levels = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect()
    drawn, before, starts = math.floor(round(share * sum(r["n"] for r in levels), 6)), 0, []
    for level in levels:
        if before >= drawn:
            break
        starts.append((level["score"], before))
        before += level["n"]
    starts = scored.sparkSession.createDataFrame(starts, "score long, before long")
    high = scored.join(F.broadcast(starts), "score", "left").withColumn("high", able & F.col("before").isNotNull())
    in_level = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = high.where("high").withColumn("rank", (F.col("before") + in_level).cast("long"))
    rest = high.where("not high").withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest).drop("before", "high")


def resample(documents: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = BUCKETS, share: float = SHARE,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh all documents against ``target`` and draw ``share`` of those with at least ``least_words`` words.

    Both tables have ``text``; ``documents`` also has ``doc_id``.  Runs are of 1 to
    ``longest`` words.  Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (null if not drawn), one row for each document.  Of equal
    scores, the smaller ``doc_id`` comes first.  Null and empty texts have no words
    and weight 0.  Repeated rows are drawn each on their own, with equal scores.
    """
    bucketed = written(with_buckets(documents, longest, buckets), "word-buckets")
    wanted = with_buckets(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    weighed = weigh(bucketed, gains(bucket_counts(bucketed, buckets), bucket_counts(wanted, buckets)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    return with_rank(written(scored, "resampling-scores"), share, least_words)
