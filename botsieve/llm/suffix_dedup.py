"""Passages that occur more than once, found by difference-cover suffix sorting.

A difference cover is a set of residues such that any two positions in the
corpus, moved on by the same small step, both fall on sampled positions.  So if
two suffixes agree in their first 200 bytes, some sampled pair near them agrees
in the 68 bytes that are certain to follow.

1. Sampled suffixes are named by those bytes and sorted by name.  Names that
   stand alone are dropped: nothing near them repeats.
2. Only suffixes next to a shared name are left to merge.  They travel as
   stretches of text, cut where the least 24-byte string inside the 200 bytes
   changes, so that equal prefixes meet in one group.
3. In each group the suffixes are sorted by their 200-byte prefixes; equal
   neighbours are repeats.

Names decide only what is looked at in the third step, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .array_groups import collect, deal
from .stored import text_key, written

PREFIX = 200

#: Every difference modulo 133 is the difference of two of these.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

NAME_BYTES = PREFIX - PERIOD + 1
GRAM = 24

#: Text that one group stands for on average.
GROUP_BYTES = 8 << 20

#: Stretches that may share one least string before their suffixes are spread one by one.
MOST_TOGETHER = 20_000

#: Passage tables up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_SLICE_BYTES = 4 << 20
_RANGES = "part int, texts binary, lows binary, highs binary"  # one row for each group of texts and task


def _distinct_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """At most two rows of each text: a second copy shows that all of it repeats, a third adds nothing."""
    keys = batch.column("text_key").to_numpy()
    order = np.argsort(keys, kind="stable")
    same = keys[order]
    third = np.zeros(len(keys), bool)
    third[order[2:]] = same[2:] == same[:-2]
    return batch.filter(pa.array(~third)) if third.any() else batch


def _shared(values: np.ndarray) -> np.ndarray:
    """True where another element has the same value."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _merge(parts: DataFrame, gap: int, name: str) -> DataFrame:
    """Unite the ranges of each text; ranges at most ``gap`` apart become one."""
    def run(table: pa.Table) -> pa.Table:
        texts, low, high = collect(table, "texts", np.int64), collect(table, "lows", np.int32), collect(table, "highs", np.int32)
        order = np.lexsort((low, texts))
        texts, low, high = texts[order], low[order].astype(np.int64), high[order].astype(np.int64)
        if not len(texts):
            return pa.table({"text_key": pa.array([], pa.int64()), "lows": pa.array([], pa.binary()), "highs": pa.array([], pa.binary())})
        first = np.diff(texts, prepend=texts[0] - 1) != 0
        # Running maximum of the ends within a text: each text's ends are lifted above those before it.
        lift = np.cumsum(first) << 32
        reach = np.maximum.accumulate(high + lift)
        new = first.copy()
        new[1:] |= low[1:] + lift[1:] > reach[:-1] + gap
        start = np.flatnonzero(new)
        stop = np.append(start[1:], len(new)) - 1
        low, high = low[start].astype(np.int32), (reach[stop] - lift[stop]).astype(np.int32)
        texts = texts[start]
        cuts = np.flatnonzero(np.diff(texts, prepend=texts[0] - 1, append=texts[-1] - 1)).tolist()
        spread = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (low, high)]
        return pa.table({"text_key": pa.array(texts[cuts[:-1]]), "lows": spread[0], "highs": spread[1]})

    return written(parts.groupBy("part").applyInArrow(run, "text_key long, lows binary, highs binary"), name)


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join ranges to texts; they are broadcast only if they are known to be small."""
    size = ranges.agg(F.sum(F.length("lows") + F.length("highs") + 64)).first()[0] or 0
    return texts.join(F.broadcast(ranges) if size <= BROADCAST_BYTES else ranges, "text_key", how)


def _documents_with_keys(documents: DataFrame) -> DataFrame:
    return documents.select("text", text_key(F.col("text")).alias("text_key"))


def shared_names(texts: DataFrame, groups: int) -> DataFrame:
    """For each text, the starts of suffixes that reach a sampled suffix whose name is shared."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(PERIOD, bool)
        marks[list(COVER)] = True
        for batch in ta.slices(batches, "text", _SLICE_BYTES):
            batch = _distinct_texts(batch)
            data, bounds = ta.flat_bytes(batch.column("text"))
            size = np.diff(bounds)
            count = np.where(size >= PREFIX, size - NAME_BYTES + 1, 0)
            start = np.flatnonzero(np.tile(marks, int(count.max()) // PERIOD + 1))
            number = np.searchsorted(start, count)
            at = ta.gather(start, np.zeros(len(number), np.int64), number)
            doc = np.repeat(np.arange(len(number)), number)
            names = ta.stretch_hash(ta.prefix_sums(data), bounds[doc] + at, bounds[doc] + at + NAME_BYTES)
            texts, at = batch.column("text_key").to_numpy()[doc], at.astype(np.int32)
            # Of a name that is frequent here, two samples tell the other tasks; the rest is known to repeat.
            order = np.argsort(names)
            known = np.zeros(len(names), bool)
            known[order[2:]] = names[order[2:]] == names[order[:-2]]
            sent = ~known
            yield deal((names[sent] % np.uint64(groups)).astype(np.int64), texts=texts[sent], ats=at[sent],
                        names=(names[sent] >> np.uint64(32)).astype(np.uint32))
            if known.any():
                yield deal(texts[known] % groups, texts=texts[known], ats=at[known], names=np.zeros(known.sum(), "V0"))

    def compare(table: pa.Table) -> pa.Table:
        open_ = pc.greater(pc.binary_length(table.column("names")), 0)
        known, sent = table.filter(pc.invert(open_)), table.filter(open_)
        again = _shared(collect(sent, "names", np.uint32))
        texts = np.concatenate([collect(known, "texts", np.int64), collect(sent, "texts", np.int64)[again]])
        at = np.concatenate([collect(known, "ats", np.int32), collect(sent, "ats", np.int32)[again]])
        return pa.Table.from_batches([deal(texts % groups, texts=texts, lows=np.maximum(at - PERIOD + 1, 0), highs=at)])

    samples = texts.mapInArrow(sample, "part int, texts binary, ats binary, names binary")
    return _merge(samples.groupBy("part").applyInArrow(compare, _RANGES), PERIOD // 2, "shared-names")


def _stretches(texts: DataFrame, starts: DataFrame, groups: int) -> DataFrame:
    """The suffixes to merge, as stretches of text whose 200-byte prefixes share their least 24-byte string."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", _SLICE_BYTES // 2):
            batch = _distinct_texts(batch)
            data, bounds = ta.flat_bytes(batch.column("text"))
            low, cuts = ta.flat_bytes(batch.column("lows"))
            low, high = low.view(np.int32).astype(np.int64), ta.flat_bytes(batch.column("highs"))[0].view(np.int32)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(cuts) // 4)
            high = np.minimum(high, np.diff(bounds)[doc] - PREFIX)
            low, high, doc = low[high >= low], high[high >= low], doc[high >= low]
            if not len(low):
                continue
            count = high - low + 1
            near = ta.gather(data, bounds[doc] + low, count + PREFIX - 1)
            sums, place = ta.prefix_sums(near), np.arange(len(near) - GRAM + 1)
            least, span = ta.stretch_hash(sums, place, place + GRAM), 1
            whole = PREFIX - GRAM + 1
            while span < whole:
                step = min(span, whole - span)
                least, span = np.minimum(least[:-step], least[step:]), span + step
            begin = np.cumsum(count + PREFIX - 1) - (count + PREFIX - 1)
            part = np.repeat(np.arange(len(count)), count)
            inside = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
            start = begin[part] + inside
            least = least[start]
            new = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(least, prepend=least[:1]) != 0))
            end = start[np.append(new[1:], len(start)) - 1] + PREFIX
            raw, key = near.tobytes(), least[new]
            yield pa.RecordBatch.from_arrays([
                pa.array((key % np.uint64(groups)).astype(np.int32)), pa.array(key.view(np.int64)),
                pa.array(batch.column("text_key").to_numpy()[doc[part[new]]]), pa.array((low[part] + inside)[new].astype(np.int32)),
                pa.array([raw[a:b] for a, b in zip(start[new].tolist(), end.tolist())], pa.binary()),
            ], ["part", "least", "text_key", "at", "stretch"])

    return _with_ranges(texts, starts, "inner").select("text", "text_key", "lows", "highs").mapInArrow(
        cut, "part int, least long, text_key long, at int, stretch binary")


def _prefixes(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and start of the 200-byte prefix of every suffix that begins in the stretches."""
    column = table.column("stretch")
    data, bounds = ta.flat_bytes(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    count = np.diff(bounds) - PREFIX + 1
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[row] + inside
    hashes = ta.stretch_hash(ta.prefix_sums(data), start, start + PREFIX)
    return hashes, table.column("text_key").to_numpy()[row], table.column("at").to_numpy()[row] + inside


def _runs(texts: np.ndarray, at: np.ndarray, groups: int) -> pa.RecordBatch:
    """Bytes that the prefixes at these ascending starts cover, as ranges of each text."""
    new = np.ones(len(at), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return deal(texts[first] % groups, texts=texts[first], lows=at[first].astype(np.int32), highs=(at[last] + PREFIX).astype(np.int32))


def _spread(stretches: DataFrame, groups: int) -> DataFrame:
    """Compare the suffixes of very common stretches one by one, spread over all tasks."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "stretch", _SLICE_BYTES // 4):
            hashes, texts, at = _prefixes(batch)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(texts), pa.array(at.astype(np.int32))], ["prefix", "text_key", "at"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _runs(batch.column("text_key").to_numpy(), batch.column("at").to_numpy().astype(np.int64), groups)

    each = stretches.mapInArrow(split, "prefix long, text_key long, at int")
    again = each.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    return each.join(again, "prefix", "left_semi").select("text_key", "at").mapInArrow(join, _RANGES)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """For each text with repeats (by ``text_key``), the byte ranges that repeated 200-byte strings cover."""
    texts = _documents_with_keys(documents)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(8, size // GROUP_BYTES + 1)
    starts = shared_names(texts, groups)
    stretches = written(_stretches(texts, starts, groups), "stretches")
    common = stretches.groupBy("least").agg(F.count("*").alias("n")).where(F.col("n") > MOST_TOGETHER).select("least")
    apart = None
    if not common.isEmpty():
        common = written(common, "common-strings")
        apart = _spread(stretches.join(common, "least", "left_semi"), groups)
        stretches = stretches.join(common, "least", "left_anti")

    def compare(table: pa.Table) -> pa.Table:
        hashes, texts, at = _prefixes(table)
        again = _shared(hashes)
        return pa.Table.from_batches([_runs(texts[again], at[again], groups)])

    found = stretches.groupBy("part").applyInArrow(compare, _RANGES)
    return _merge(found if apart is None else found.unionAll(apart), 0, "repeated-ranges")


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts elsewhere in the corpus.

    One row per input row: ``row`` (its columns but the text), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes).  Strings are judged on the input, and all their copies
    go.  With ``whole_characters``, what is left of a cut character goes too.
    Null equals empty; texts under 200 bytes stay whole.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).alias("text"), text_key(F.col("text")).alias("text_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", _SLICE_BYTES):
            data, bounds = ta.flat_bytes(batch.column("text"))
            low, cuts = ta.flat_bytes(batch.column("lows"))
            shift = np.repeat(bounds[:-1], np.diff(cuts) // 4)
            edges = np.zeros(len(data) + 1, np.int8)
            edges[low.view(np.int32) + shift] = 1
            edges[ta.flat_bytes(batch.column("highs"))[0].view(np.int32) + shift] -= 1
            gone = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
            if whole_characters and gone.any():
                lead = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
            left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            raw, ends = data[~gone].tobytes(), left.tolist()
            size = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(size), pa.array(size - np.diff(left)), pa.array(np.diff(cuts) // 4),
                pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
            ], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = _with_ranges(rows, repeated_ranges(documents), "left").select("row", "text", "lows", "highs")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages; ``n_chars``, if there, counts what is left."""
    left = remove_repeats(documents, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns]
    out = left.select(*columns)
    return out.withColumn("n_chars", F.char_length("text").cast(out.schema["n_chars"].dataType)) if "n_chars" in out.columns else out
