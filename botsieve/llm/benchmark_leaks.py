"""Benchmark decontamination: find passages of test items in documents and remove them, in Spark expressions only.

A window is ``WINDOW`` consecutive words of an item, or all words of a shorter
one.  Whatever window occurs in a document is a leak.  One scan finds them:

1. Each document is cut into blocks of half a window.  Wherever a window
   occurs, it covers one such block whole, so only one hash for every few words
   is looked up in the set of all half windows of the benchmark.
2. Around each block found, the windows that cover it are compared with those of
   the benchmark, word by word.

Texts stay where they are read: only hits, and one small row for each document,
are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import text_key, written

WINDOW = 10

#: The sets of half windows and of windows are sent to all tasks up to these sizes (about 100 MB each), and joined by a shuffle beyond.
MOST_SENT_BLOCKS, MOST_SENT_WINDOWS = 2_000_000, 300_000

_APART = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # ASCII characters other than digits and letters part words


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"[{_APART}]+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct ``window`` of the items, as an array of words, with the ``items`` that hold it."""
    split = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
    cut = F.expr(f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), i -> slice(words, i, {window}))")
    return split.where(F.size("words") > 0).select("item", F.explode(cut).alias("window")).groupBy("window").agg(
        F.collect_set("item").alias("items"))


def _sent(table: DataFrame, most: int) -> DataFrame:
    return F.broadcast(table) if table.count() <= most else table


def _hits(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """For each distinct ``doc_id`` and text: ``n_words``, ``copies``, positions of ``hit_words`` and ``item_ids``."""
    windows = written(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = [r[0] for r in windows.select(F.size("window")).distinct().collect()]  # at most one for each length up to ``window``
    halves = {length: (length + 1) // 2 for length in lengths}
    blocks = windows.sparkSession.createDataFrame([], "block long")
    for length, half in halves.items():
        inner = F.expr(f"transform(sequence(1, {half}), i -> xxhash64(array_join(slice(window, i, {half}), ' '), {length}))")
        blocks = blocks.union(windows.where(F.size("window") == length).select(F.explode(inner)))
    blocks = written(blocks.distinct(), "benchmark-blocks")

    scanned = documents.select("doc_id", text_key(F.col("text")).alias("key"), words(F.col("text")).alias("words"))
    # A document's first row has no length: it stands for the document itself and passes both joins unmatched.
    rows = ["array(struct(key as block, 0 as length, size(words) as start, '' as around))"]
    for length, half in halves.items():
        # Each half window of the document as one text, the last one perhaps shorter.
        one = ", ".join(f"get(words, {half} * i + {k})" for k in range(half))
        scanned = scanned.withColumn(f"cut{length}", F.expr(
            f"transform(slice(sequence(0, size(words)), 1, ceil(size(words) / {half})), i -> concat_ws(' ', {one}))"))
        rows.append(f"""transform(cut{length}, (block, i) -> struct(xxhash64(block, {length}) as block, {length} as length,
            greatest(i - 1, 0) * {half} as start, concat_ws(' ', get(cut{length}, i - 1), block, get(cut{length}, i + 1)) as around))""")
    looked_up = scanned.select("doc_id", "key", F.inline(F.concat(*map(F.expr, rows)))).join(
        _sent(blocks.withColumn("known", F.lit(True)), MOST_SENT_BLOCKS), "block", "left").where("length = 0 or known")
    looked_up = looked_up.withColumn("around", F.split("around", " "))

    # The mark in front keeps a document's own row apart from any window, and such rows from meeting in one task.
    near = F.expr("""if(length = 0, array(struct(start, array(concat('#', key)) as window)),
        transform(slice(sequence(0, greatest(size(around) - length + 1, 0)), 1, greatest(size(around) - length + 1, 0)),
            i -> struct(start + i as start, slice(around, i + 1, length) as window)))""")
    compared = looked_up.select("doc_id", "key", "length", F.inline(near)).join(
        _sent(windows, MOST_SENT_WINDOWS), "window", "left").where("length = 0 or items is not null")
    own = F.col("length") == 0
    found = compared.groupBy("doc_id", "key").agg(
        F.max(F.when(own, F.col("start"))).cast("long").alias("n_words"), F.count_if(own).cast("int").alias("copies"),
        F.collect_set(F.when(~own, F.struct("start", "length"))).alias("hits"), F.collect_set("items").alias("items"),
    )
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    return found.select("doc_id", "key", "n_words", "copies", F.sort_array(F.array_distinct(covered)).alias("hit_words"),
                        F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, which words lie in a passage of the benchmark and which items these come from.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``n_words``, ``hit_words`` (positions from 0,
    ascending) and ``item_ids`` (as strings, in order), one row for each row of
    ``documents``, repeated ones too.  Null and empty texts have no words; an item
    without words leaks nowhere, and one without an id has the id ''.
    """
    hits = _hits(documents, benchmark, window)
    return hits.select("doc_id", "n_words", "hit_words", "item_ids", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("col")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, whole_documents: bool = False) -> DataFrame:
    """The documents without the passages that the benchmark holds too, or without the documents that have any.

    A removed word takes the characters between it and the word before along.
    All columns stay as they are but ``text``; documents without a leak keep theirs.
    """
    leaks = _hits(documents, benchmark, window).where(F.size("hit_words") > 0).select("doc_id", "key", "hit_words")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col("doc_id").alias("id"), F.col("text").alias("body"))
    same = rows["id"].eqNullSafe(leaks["doc_id"]) & (text_key(rows["body"]) == leaks["key"])
    if whole_documents:
        return rows.join(leaks, same, "left_anti").select("row.*")
    pieces = F.split("body", f"(?<=[^{_APART}])(?=[{_APART}])")  # each word with what parts it from the word before
    # Stretches to keep lie between the hit words: from one word after a hit to the next hit.
    cut = rows.join(leaks, same, "left").withColumn("pieces", F.when(F.col("hit_words").isNotNull(), pieces))
    kept = F.expr("""transform(concat(array(-1), hit_words), (at, i) ->
        array_join(slice(pieces, at + 2, coalesce(get(hit_words, i), size(pieces)) - at - 1), ''))""")
    text = F.when(F.col("pieces").isNull(), F.col("body")).otherwise(F.array_join(kept, ""))
    return cut.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
