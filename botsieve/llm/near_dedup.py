"""Near-duplicate documents by dart-throwing MinHash signatures and banded joins.

A document is the set of its five-word runs.  Every element throws the same
darts wherever it occurs: each dart has an arrival time and hits one coordinate
of the signature, and a coordinate keeps its earliest dart.  Two sets agree in
a coordinate with the probability of their Jaccard similarity.  Darts are drawn
only up to the time by which a document of that size has surely filled its
coordinates, so a signature costs about as much as reading the text.

Documents that agree in a whole band of coordinates are candidates; candidate
pairs are checked on their full sets.  Where very many agree in a band, a few
comparisons each join up the copies of one text; what is left apart, such as
letters on one form, is joined on the rarest word runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .components import components
from .stored import rows_of, text_key, written

RUN_WORDS = 5
SIMILARITY = 0.8

#: 25 bands of 5 coordinates: of pairs with similarity 0.8, one in 20,000 shares no band.
BANDS, BAND_ROWS = 25, 5

#: All pairs are compared in buckets up to this size.
SMALL_BUCKET = 32


def word_runs(data: np.ndarray, bounds: np.ndarray, size: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``size`` words, ascending in each document, and each document's bounds.

    A text of fewer words is one run; a text without words has none.
    """
    start, end, doc = ta.words(data, bounds)
    word = ta.stretch_hash(ta.prefix_sums(data), start, end)
    n = len(word)
    count = np.bincount(doc, minlength=len(bounds) - 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        near = np.zeros(n, np.uint64)
        near[: max(n - i, 0)] = np.where(doc[i:] == doc[: n - i], word[i:], 0)
        runs = ta.mix(runs * np.uint64(3) + near)
    first = np.cumsum(count) - count
    place = np.arange(n) - first[doc]
    whole = (place <= np.maximum(count[doc] - size, 0))
    runs, doc = runs[whole], doc[whole]
    order = np.lexsort((runs, doc))
    runs, doc = runs[order], doc[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
    return runs[new], np.searchsorted(doc[new], np.arange(len(bounds)))


def dart_signatures(elements: np.ndarray, bounds: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """A signature of ``size`` darts for each set; ``weights`` are whole numbers, 1 by default.

    An element of weight w owns w regions, each with its own darts, so sets
    agree in a coordinate with their weighted Jaccard similarity.  An empty set
    has a signature of zeros.
    """
    n_sets = len(bounds) - 1
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    if weights is not None:
        elements, owner = np.repeat(elements, weights), np.repeat(owner, weights)
        region = np.arange(len(elements)) - np.repeat(np.cumsum(weights) - weights, weights)
        elements = ta.mix(elements + region.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    total = np.bincount(owner, minlength=n_sets)
    signature = np.zeros((n_sets, size), np.uint64)
    waiting = total > 0
    until = size * (np.log(size) + 2) / np.maximum(total, 1)
    while waiting.any():
        earliest = np.full(n_sets * size, np.inf)
        thrown = []
        live = np.flatnonzero(waiting[owner])
        seed, who, time = elements[live], owner[live], np.zeros(len(live))
        while len(seed):
            seed = ta.mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            early = time <= until[who]
            seed, who, time = seed[early], who[early], time[early]
            dart = ta.mix(seed ^ np.uint64(0xA0761D6478BD642F))
            cell = who * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, cell, time)
            thrown.append((cell, time, dart))
        for cell, time, dart in thrown:
            won = earliest[cell] == time
            signature.reshape(-1)[cell[won]] = dart[won]
        waiting &= np.isinf(earliest.reshape(n_sets, size)).any(axis=1)
        until = until * 2
    return signature


def _set_key(runs: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two sums over each set, equal for equal sets."""
    keys = []
    for salt in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(ta.mix(runs + np.uint64(salt)), dtype=np.uint64)])
        keys.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return keys


def sketches(documents: DataFrame) -> DataFrame:
    """For each row: the key of its set of word runs and a hash of each band; null for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            runs, bounds = word_runs(*ta.flat_bytes(batch.column("text")))
            darts = dart_signatures(runs, bounds, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
            band = np.zeros(darts.shape[:2], np.uint64)
            for i in range(BAND_ROWS):
                band = ta.mix(band * np.uint64(3) + darts[:, :, i])
            none = np.diff(bounds) == 0
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, BANDS), pa.int32()), pa.array(band.ravel().view(np.int64)))
            key, more = _set_key(runs, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(key, mask=none), pa.array(more, mask=none), bands],
                ["doc_id", "text_key", "set_key", "set_more", "bands"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, set_key long, set_more long, bands array<bigint>")


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to compare from rows sorted by bucket; the last rows of a batch are met again by the next one."""
    last = None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("band", "key", "node", "small")]
        old = 0 if last is None else len(last[0])
        rows = rows if last is None else [np.concatenate(x) for x in zip(last, rows)]
        band, key, node, small = rows
        own = batch.column("centre").drop_null().to_numpy()
        pairs = [(node[old:][batch.column("centre").is_valid().to_numpy(zero_copy_only=False)], own)]
        for back in range(1, SMALL_BUCKET):
            same = (band[back:] == band[:-back]) & (key[back:] == key[:-back])
            if back > 1:
                same &= small[back:]
            same[: max(old - back, 0)] = False
            if not same.any():
                break
            pairs.append((node[back:][same], node[:-back][same]))
        last = [x[-SMALL_BUCKET + 1 :] for x in rows]
        one, two = (np.concatenate(x) for x in zip(*pairs))
        found = np.unique(np.stack([np.minimum(one, two), np.maximum(one, two)], axis=1)[one != two], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of sets to compare first, and the members ``(band, key, node)`` of large buckets.

    In a small bucket all pairs are compared.  In a larger one each member is
    compared with the most central member, the one that shares most buckets,
    and with its neighbour when the bucket is sorted by the bands that follow,
    which brings the closest documents together; its other pairs are left to
    ``rare_run_pairs``.  Large buckets are dealt out over many tasks.
    """
    after = [F.expr(f"get(bands, (band + {i}) % {BANDS})").alias(f"next{i}") for i in (1, 2)]
    rows = sets.select("node", "bands", F.posexplode("bands").alias("band", "key")).select("node", "band", "key", *after)
    sizes = rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(rows.join(sizes, ["band", "key"]).withColumn("weight", F.sum("n").over(Window.partitionBy("node"))), "buckets")
    small = F.col("n") <= SMALL_BUCKET
    centres = shared.where(~small).groupBy("band", "key").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    place = [F.when(~small, F.col(c)).alias(c) for c in ("next1", "next2")]
    members = written(shared.join(centres, ["band", "key"], "left").select(
        "band", "key", "node", small.alias("small"), "centre", *place, F.when(~small, F.col("node")).alias("last")), "members")
    order = ["band", "key", "next1", "next2", "last"]
    dealt = members.repartitionByRange(*order).sortWithinPartitions(*order).select("band", "key", "node", "small", "centre")
    pairs = written(dealt.mapInArrow(_bucket_pairs, "a long, b long").distinct(), "candidates")
    return pairs, members.where("not small").select("band", "key", "node")


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(iter([batch]), "runs"):
            raw, bounds = ta.flat_bytes(part.column("runs"))
            size = np.diff(bounds) // 8
            node, top = (np.repeat(part.column(c).to_numpy(), size) for c in ("node", "component"))
            run = np.frombuffer(raw.tobytes(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, top, np.repeat(size, size), run)], ["node", "component", "size", "run"])


def rare_run_pairs(members: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` from different components that can be similar enough; ``members`` have ``node``, ``component`` and ``runs``.

    Put the runs of every set in one common order, the rarest first.  Sets of x
    and y runs that are similar enough have at least c = s / (1 + s) * (x + y)
    in common, so the first x - c + 1 runs of one and the first y - c + 1 of the
    other share a run.  Sets that share a form and are not similar enough have
    fewer than c runs of it, which all come later, so a form makes no pairs.
    Runs within one component come first of all and are not joined.
    """
    runs = members.mapInArrow(_single_runs, "node long, component long, size long, run long")
    holders = runs.groupBy("run", "component").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.count("*").alias("holders"), F.max(F.struct("n", "component"))["component"].alias("main")).where("holders > 1")
    own = Window.partitionBy("node")
    before = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "run")) - 1
    # The size of the largest set with which this run is among the first ones; the small addition is for rounding.
    reach = (F.col("size") - before) * (1 + 1 / SIMILARITY) - F.col("size") + 1e-6
    first = written(runs.join(holders, "run").withColumn("reach", reach).where(F.col("reach") >= SIMILARITY * F.col("size")).select(
        "run", "node", "component", "size", "reach", (F.col("component") == F.col("main")).alias("in_main")), "rare-runs")
    small, large = first.where("reach >= size").alias("x"), first.alias("y")
    fits = F.expr("x.run = y.run and x.component <> y.component and y.size <= x.reach and x.size <= y.reach "
                  "and (x.size < y.size or x.size = y.size and x.node < y.node)")
    # One of each pair is outside the run's largest component, whose members are never matched with each other.
    found = small.where("not in_main").join(large, fits).select("x.node", F.col("y.node").alias("other")).unionByName(
        small.where("in_main").join(large.where("not in_main"), fits).select("x.node", F.col("y.node").alias("other")))
    return written(found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "rare-run-pairs")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for one, two in zip(batch.column("runs_a").to_pylist(), batch.column("runs_b").to_pylist()):
            both = np.concatenate([np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            near.append(common >= SIMILARITY * (len(both) - common))
        near = pa.array(near, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a").filter(near), batch.column("b").filter(near)], ["a", "b"])


def _row_key() -> Column:
    """The same for rows that agree in ``doc_id`` and text."""
    return F.xxhash64("doc_id", "text_key")


def near_components(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the sets that are linked by pairs of similar enough sets."""
    pairs, crowded = candidates(sets)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        sets.select("node", _row_key().alias("row_key")), "node")
    texts = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key")).select("text", _row_key().alias("row_key"))
    texts = texts.join(wanted, "row_key").groupBy("row_key").agg(F.first("node").alias("node"), F.first("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            runs, bounds = word_runs(*ta.flat_bytes(batch.column("text")))
            cuts = (bounds * 8).tolist()
            raw = runs.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["node", "runs"])

    full = written(texts.select("node", "text").mapInArrow(run, "node long, runs binary"), "word-runs")
    one, two = (full.select(F.col("node").alias(x), F.col("runs").alias(f"runs_{x}")) for x in "ab")

    def similar(pairs: DataFrame) -> DataFrame:
        return pairs.join(one, "a").join(two, "b").mapInArrow(_overlaps, "a long, b long")

    linked = written(components(similar(pairs)), "first-components")
    crowded = crowded.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = crowded.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = written(crowded.join(apart, ["band", "key"], "left_semi").select("node", "component").distinct(), "crowded")
    if members.isEmpty():
        return linked
    more = similar(rare_run_pairs(members.join(full, "node")))
    return components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every document: its class of near-duplicates, named by the smallest ``doc_id`` in it.

    Documents are linked when the Jaccard similarity of their sets of five-word
    runs is 0.8 or more; a class holds all that are linked directly or through
    others.  Copies share one set and are compared once.  ``kept`` is true for
    one row of each class.  Null texts, and texts without words, are alone.
    """
    seen = written(sketches(documents).withColumn("row", F.monotonically_increasing_id()), "sketches")
    sets = written(
        seen.where("set_key is not null").groupBy("set_key", "set_more")
        .agg(F.min(F.struct("doc_id", "row", "text_key")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .select("set_key", "set_more", "first", "first.doc_id", "first.text_key", "copies", "bands", F.monotonically_increasing_id().alias("node")),
        "distinct-sets",
    )
    linked = sets.select("node", "first", "copies").join(near_components(documents, sets), "node")
    best = linked.groupBy("component").agg(F.min("first").alias("class_first"), F.sum("copies").alias("class_size"))
    classes = linked.select("node", "component").join(best, "component").drop("component")
    classes = sets.select("set_key", "set_more", "node", "first", "copies").join(classes, "node", "left").select(
        "set_key", "set_more", F.coalesce("class_first", "first").alias("first"), F.coalesce("class_size", "copies").alias("class_size"))
    members = seen.select("doc_id", "row", "text_key", "set_key", "set_more").join(classes, ["set_key", "set_more"]).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_key")
    alone = seen.where("set_key is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"), "text_key")
    return members.unionByName(alone)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, with its own columns."""
    return rows_of(documents, near_duplicates(documents).where("kept"))
