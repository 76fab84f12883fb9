"""Exact duplicates by naming blocks.

Each text, without its white space, is cut into blocks of a fixed size.  Equal
blocks get one integer name by sorting; then adjacent names are paired and the
pairs are named the same way, level by level, until one name stands for the
whole text.  Two texts end with the same name only if all their blocks are
equal.  Only names travel between the levels, so a level handles half as many
rows as the one before, and a text leaves as soon as it has one name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import without_white_space
from .stored import rows_of, text_key, written

BLOCK_BYTES = 4096


def _codes(block: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(str(salt)).cast("binary"), block)))


def _blocks(size: int) -> Column:
    last = F.expr(f"greatest(cast(ceil(length(_bytes) / {size}) as int), 1) - 1")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("_bytes"), i * size + 1, F.lit(size)))


def _named(keys: DataFrame, name: str) -> DataFrame:
    """Distinct keys in sorted order with an ascending integer ``name``."""
    return written(keys.orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id()), name)


def text_names(documents: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: its ``doc_id``, text measures, and ``level`` and ``name``, equal for equal texts.

    Blocks travel by a short code; that equal codes always stand for equal
    blocks is checked on the blocks themselves, and codes are drawn anew with
    another salt should two blocks ever share one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = documents.select(
        "doc_id", F.char_length(body).cast("long").alias("n_chars"), text_key(body).alias("text_key"),
        without_white_space(body).cast("binary").alias("_bytes"),
    )
    salt = 0
    while True:
        coded = bare.withColumn("_blocks", _blocks(block_bytes))
        seen = (
            coded.select(F.explode("_blocks").alias("block"))
            .groupBy(_codes(F.col("block"), salt).alias("code"))
            .agg(F.min("block").alias("low"), F.max("block").alias("high"))
            .select("code", (F.col("low") != F.col("high")).alias("shared"))
        )
        names = _named(seen, "block-names")
        if names.where("shared").isEmpty():
            break
        salt += 1
    rows = written(
        coded.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "text_key",
            F.sha2("_bytes", 256).alias("text_sha256"),
            F.transform("_blocks", lambda b: _codes(b, salt)).alias("codes"),
        ),
        "text-codes",
    )
    open_names = (
        rows.select("row", F.size("codes").alias("left"), F.posexplode("codes").alias("at", "code"))
        .join(names.select("code", "name"), "code")
        .select("row", "left", "at", "name")
    )
    most = rows.agg(F.max(F.size("codes"))).first()[0] or 1
    done, level = [], 0
    while True:
        done.append(open_names.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
        if most == 1:
            break
        pairs = written(
            open_names.where("left > 1")
            .groupBy("row", F.expr("at div 2").cast("int").alias("at"))
            .agg(
                F.max("left").alias("left"),
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("one"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("two"),
            )
            .withColumn("left", F.expr("(left + 1) div 2").cast("int")),
            "name-pairs",
        )
        names = _named(pairs.select("one", "two").distinct(), "pair-names")
        open_names = pairs.join(names, ["one", "two"]).select("row", "left", "at", "name")
        most, level = (most + 1) // 2, level + 1
    named = done[0]
    for part in done[1:]:
        named = named.unionAll(part)
    return rows.drop("codes").join(named, "row")


def exact_duplicates(documents: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every document: which of its equals stays, and how many there are.

    Texts are equal when they differ in white space only; null equals empty.
    The text with the most code points stays, then the smallest ``doc_id``
    (null first); of repeated rows one stays.  Copies are counted before they
    are shuffled, so a text that fills a third of the table is no burden.
    """
    named = written(text_names(documents, text, block_bytes), "text-names")
    groups = named.groupBy("level", "name").agg(
        F.min(F.struct((-F.col("n_chars")).alias("short"), "doc_id", "row")).alias("stays"),
        F.count("*").alias("group_size"),
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256", "text_key",
    )


def drop_exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that stay, with their own columns."""
    report = exact_duplicates(documents.select("doc_id", "text"), "text", block_bytes)
    return rows_of(documents, report.where("kept"))
