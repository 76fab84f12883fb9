"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once and read it back.

    Later steps start from these files, so a lost executor costs only its own
    tasks, and values such as row numbers stay the same in every later use.
    """
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells apart rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def rows_of(documents: DataFrame, stays: DataFrame) -> DataFrame:
    """The documents that ``stays`` names by ``doc_id`` and ``text_key``, with their own columns.

    Of rows that agree in both, the smallest one stays.
    """
    stays = stays.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"),
        F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"),
    )
    same = (keyed["key"] == stays["_key"]) & keyed["id"].eqNullSafe(stays["_id"])
    return keyed.join(stays, same, "left_semi").groupBy("key", "id").agg(F.min("_row").alias("_row")).select("_row.*")
