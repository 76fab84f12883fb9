"""Blocklist history table, idempotent per micro-batch.

Accepted entries of micro-batch ``N`` are stored under ``batch_id=N``; a
replay of ``N`` overwrites them.  Entries written by earlier batches are the
store's live state: a batch consults those still alive at its first write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

ENTRY_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("ip", StringType()),
    StructField("value", StringType()),
    StructField("blocked_at", TimestampType()),
    StructField("expires_at", TimestampType()),
    StructField("batch_id", LongType()),
])


def write_entries(entries: DataFrame, path: str, batch_id: int) -> None:
    out = entries.select("key", "ip", "value", "blocked_at", "expires_at").withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """All stored entries, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(ENTRY_SCHEMA).parquet(path)
    except Exception as err:  # the folder does not exist before the first write
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], ENTRY_SCHEMA)
        raise


def entries_before(spark: SparkSession, path: str, batch_id: int, alive_after=None) -> DataFrame:
    """Entries written by batches before ``batch_id`` (and alive after an instant)."""
    e = read_entries(spark, path).where(F.col("batch_id") < batch_id)
    if alive_after is not None:
        e = e.where(F.col("expires_at") > alive_after)
    return e
