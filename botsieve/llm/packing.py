"""Packing documents into training sequences with a controlled mixture of sources.

Every source has a queue of tokens.  A round takes one window's worth of tokens
from all queues, each in its target share, and carries what a queue was short
or over (its deficit) to the next round.  The carried deficit of round r is the
rounding error of ``share * window * r``, so where a token goes follows from its
place in its queue alone: all partitions pack at once and agree.  When a queue
runs dry, the others go on in their own proportions.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .stored import written
from .token_cache import TokenCache

WINDOW = 4096
END_ID = 2

_SLICE_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _word_encoder(tokenizer_json: str) -> TokenCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode_batch_fast([s.decode() for s in strings], add_special_tokens=False)
        ids = [x.ids for x in found]
        count = np.array([len(x) for x in ids], np.int64)
        return np.fromiter((i for x in ids for i in x), np.int32, int(count.sum())), count

    return TokenCache(encode)


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text, ``end_id`` last, and the document's place in its task's part of the queue.

    The tokenizer must drop white space, so that words can be encoded one by
    one.  A null or empty text has the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = _word_encoder(tokenizer_json), TaskContext.get().partitionId()
        before: dict[int, int] = {}
        for batch in ta.slices(batches, "text", _SLICE_BYTES):
            data, bounds = ta.flat_bytes(batch.column("text"))
            start, end, doc = ta.words(data, bounds)
            ids, count = cache.ids_of(data, start, end)
            ends = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(doc, np.arange(1, len(bounds)))]
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(bounds))
            length = np.diff(ends, prepend=0)
            places = []
            for queue, n in zip(batch.column("queue").to_pylist(), length.tolist()):
                places.append(before.get(queue, 0))
                before[queue] = places[-1] + n
            raw = ids.astype("<u2").tobytes() if ids.max() < 65536 else None
            width = 2 if raw is not None else 4
            raw = raw if raw is not None else ids.tobytes()
            cuts = [0, *(ends * width).tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("queue"), pa.array([part] * len(length), pa.int32()), pa.array(places, pa.int64()),
                pa.array(length, pa.int64()), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
            ], ["doc_id", "queue", "part", "place", "doc_tokens", "packed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, queue int, part int, place long, doc_tokens long, packed binary")


@dataclass(frozen=True)
class Phase:
    """A stretch of the output in which the same queues run: ``marks`` are running sums of their token counts."""

    begin: int
    marks: np.ndarray


class Mixture:
    """Where each token of each queue goes."""

    def __init__(self, totals: Mapping[int, int], weights: Mapping[int, float] | None = None, window: int = WINDOW):
        self.window, self.total = window, sum(totals.values())
        self.queues = [q for q in sorted(totals) if totals[q]]
        self.phases: list[Phase] = []
        self.starts: dict[int, list[int]] = {q: [] for q in self.queues}
        self.number = {q: i for i, q in enumerate(self.queues)}
        left, begin = {q: totals[q] for q in self.queues}, 0
        while any(left.values()):
            live = {q: (weights or totals).get(q, 0) or 1e-9 for q in self.queues if left[q]}
            # A share below one token a window cannot be kept in whole tokens; it is raised to that.
            least = 2 * sum(live.values()) / window
            live = {q: max(w, least) for q, w in live.items()} if weights else {q: left[q] for q in live}
            rounds = 1 if not weights else min(left[q] / w for q, w in live.items())
            took = {q: min(left[q], int(np.ceil(w * rounds))) for q, w in live.items()}
            marks = [0]
            for q in self.queues:
                self.starts[q].append(totals[q] - left[q])
                marks.append(marks[-1] + took.get(q, 0))
                left[q] -= took.get(q, 0)
            self.phases.append(Phase(begin, np.array(marks, np.int64)))
            begin += marks[-1]
        # The last tokens fill sequences whose lengths are powers of two, which need no padding.
        self.tail, rest = [begin // window * window], begin % window
        while rest:
            self.tail.append(self.tail[-1] + (1 << rest.bit_length() - 1))
            rest -= 1 << rest.bit_length() - 1

    def pieces(self, queue: int, place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut ``length`` tokens from ``place`` of a queue: (start, length, sequence, offset) of each piece."""
        i, start = self.number[queue], 0
        while start < length:
            n = bisect_right(self.starts[queue], place + start) - 1
            phase = self.phases[n]
            low, high, total = (int(phase.marks[j]) for j in (i, i + 1, -1))  # their products outgrow 64 bits
            at = place + start - self.starts[queue][n]

            def taken(rounds: int) -> tuple[int, int]:
                """Tokens that the queues before this one, and this one, have given after so many rounds."""
                done = min(rounds * self.window, total)
                before = done * low // total
                return before, done * high // total - before

            turn = at * total // ((high - low) * self.window)
            while taken(turn)[1] > at:
                turn -= 1
            while taken(turn + 1)[1] <= at:
                turn += 1
            (before, own), (before_next, own_next) = taken(turn), taken(turn + 1)
            where = phase.begin + turn * self.window + before_next - before + at - own
            if where < self.tail[0]:
                sequence, offset = divmod(where, self.window)
                room = self.window - offset
            else:
                j = bisect_right(self.tail, where) - 1
                sequence, offset, room = self.tail[0] // self.window + j, where - self.tail[j], self.tail[j + 1] - where
            take = min(length - start, own_next - at, room)
            yield start, take, sequence, offset
            start += take


def _queues(documents: DataFrame, weights: Mapping[str, float] | None, window: int) -> dict[str, int]:
    """Numbers of the sources that have a queue of their own: those given a weight, else the largest.

    A queue gives at least one token to each window, so there is no room for more queues than ``window``.
    """
    if weights:
        return {source: i for i, source in enumerate(sorted(weights), 1)}
    named = documents.groupBy("source").count().where("source is not null")
    return {r["source"]: i for i, r in enumerate(named.orderBy(F.desc("count"), "source").limit(window).collect(), 1)}


def pack(documents: DataFrame, tokenizer: str, weights: Mapping[str, float] | None = None,
         window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` in the document's ids, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  ``weights`` gives target shares by source; by default each
    source keeps its own share of the corpus, so all queues last to the end.
    Documents without a source, or without a weight where there are weights, share
    a queue.  Every id is in one piece, and no sequence is padded.  Repeated rows
    are packed each on their own.  ``tokenizer`` is the path of a ``tokenizers`` file.
    """
    with open(tokenizer, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spark = documents.sparkSession
    if "source" not in documents.columns:
        documents = documents.withColumn("source", F.lit(None).cast("string"))
    queues = _queues(documents, weights, window)
    number = spark.createDataFrame([(k, v) for k, v in queues.items()], "source string, queue int")
    rows = documents.select("doc_id", "text", F.col("source").cast("string").alias("source"))
    if queues:
        rows = rows.join(F.broadcast(number), "source", "left")  # a row for each queue
    else:
        rows = rows.withColumn("queue", F.lit(None).cast("int"))
    tokens = written(tokenize(rows.select("doc_id", "text", F.coalesce("queue", F.lit(0)).alias("queue")), tokenizer_json, end_id), "tokens")

    parts = written(tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n")), "queue-parts")
    totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    by_queue = {queues[s]: float(w) for s, w in weights.items()} if weights else None
    begin = parts.select("queue", "part", (
        F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")
    ).alias("begin"))
    merged = _merge_small(totals, window) if not weights else {q: (q, 0) for q in totals}
    mixture = Mixture(_merged_totals(totals, merged), by_queue, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "packed", _SLICE_BYTES):
            out: list[list] = [[] for _ in range(7)]
            for doc_id, queue, place, begin, n, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "queue", "place", "begin", "doc_tokens", "packed"))):
                ids = np.frombuffer(packed, "<u2" if len(packed) == 2 * n else "<u4").astype("<u4")
                own, shift = merged[queue]
                for start, length, sequence, offset in mixture.pieces(own, shift + begin + place, n):
                    for column, value in zip(out, (doc_id, start, length, ids[start : start + length].tobytes(), n, sequence, offset)):
                        column.append(value)
            arrays = [pa.array(out[0], batch.column("doc_id").type), *(pa.array(x, pa.binary() if i == 2 else pa.int64()) for i, x in enumerate(out[1:]))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    placed = tokens.join(begin, ["queue", "part"])
    return placed.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _merge_small(totals: Mapping[int, int], window: int) -> dict[int, tuple[int, int]]:
    """Queue and shift for each source: those too small for a token in every window line up behind one another."""
    total, order = sum(totals.values()), sorted(totals, key=lambda q: (totals[q], q))
    merged, own, length = {}, None, 0
    for q in order:
        if own is None or length * window >= total:
            own, length = q, 0
        merged[q] = (own, length)
        length += totals[q]
    return merged


def _merged_totals(totals: Mapping[int, int], merged: Mapping[int, tuple[int, int]]) -> dict[int, int]:
    sums: dict[int, int] = {}
    for q, (own, _) in merged.items():
        sums[own] = sums.get(own, 0) + totals[q]
    return sums
