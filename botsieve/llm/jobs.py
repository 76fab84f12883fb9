"""Corpus jobs over a folder of tables: ``job(spark, folder)`` reads whole tables and returns a result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    benchmark_leaks, byte_bpe, chat, exact_dedup, html_text, language_model, licenses, near_dedup, packing, quality, resampling, suffix_dedup,
)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and sum up what came back.

    ``turns_sha256`` covers role and text of each turn, a line each;
    ``loss_chars`` and ``loss_sha256`` all text under the loss mask.
    """
    chats = chat.with_trained_texts(chat.format_chats(turns))
    read = chats.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("loss", F.array_join("trained", ""))
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    read = byte_bpe.encode(read_table(spark, folder, "documents"), ranks, with_decoded=True)
    return read.select(
        "doc_id", F.expr("length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of at most 4,096 tokens."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the class of near-duplicates that it is in."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains without it."""
    left = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model trained on six in seven of them."""
    return language_model.score(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and a digest of the items they come from."""
    leaks = benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark, with every document's weight and score."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
