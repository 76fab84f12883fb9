"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import written

#: Links that one task joins up in memory, 16 bytes each.
TASK_LINKS = 1 << 20


def joined_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node but the smallest of its component to that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    top = np.arange(len(nodes))
    while (top[one] != top[two]).any():
        low = np.minimum(top[one], top[two])
        np.minimum.at(top, top[one], low)
        np.minimum.at(top, top[two], low)
        while (top != top[top]).any():
            top = top[top]
    under = top != np.arange(len(nodes))
    return nodes[under], nodes[top[under]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = (np.concatenate([x, batch.column(c).to_numpy()]) for x, c in ((a, "a"), (b, "b")))
        if len(a) >= TASK_LINKS:
            a, b = joined_up(a, b)
            if len(a) >= TASK_LINKS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                a = b = np.zeros(0, np.int64)
    a, b = joined_up(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link upwards, to a node that has none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("up")),
                                          F.struct(F.col("b").alias("node"), F.col("b").alias("up")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.min("up").alias("low"), F.max("up").alias("high")).where("low <> high").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``(a, b)``.

    Tasks first join up the links that they hold, as many as fit in memory.
    Where components reach over several tasks, a round points the larger
    neighbours of every node, then the smaller ones, to the smallest node in
    reach.  Neighbours are never collected: the smallest one is an aggregate,
    joined back to the links.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    while True:
        tasks = links.count() // TASK_LINKS + 1
        links = written(links.coalesce(tasks).mapInArrow(_contract, "a long, b long"), "links")
        if tasks == 1 or _settled(links):
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = written(larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")),
        )).alias("link")).select("link.*").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.distinct().unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
