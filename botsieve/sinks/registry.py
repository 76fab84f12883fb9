"""Parquet registry of window profiles, idempotent per micro-batch.

The registry folder is partitioned by ``window_date`` (UTC date of the
window start) and, below it, by the micro-batch id that wrote the rows.
Writing a batch replaces exactly that batch's partitions, so a replayed
micro-batch leaves the registry as it was, while every other batch's rows
stay - an append-only table under at-least-once delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..functions.events import utc_day
from ..sources.tables import REGISTRY_SCHEMA

PROFILE_COLUMNS = ("ip", "window_start", "window_end", "events", "clicks", "views", "category_ids")

#: Rows of a date that go to one file when a stream with state writes them.
ROWS_IN_FILE = 250_000


def write_profiles(profiles: DataFrame, path: str, batch_id: int) -> None:
    """Append the profiles of micro-batch ``batch_id``; a replay overwrites its own rows."""
    out = profiles.select(*PROFILE_COLUMNS).withColumn("window_date", utc_day("window_start")) \
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    # Few files for each date, several for a large one.
    if profiles.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        out = out.hint("rebalance", F.col("window_date"))
    else:  # streams with state run without adaptive execution, and only that heeds the hint
        files = out.groupBy("window_date").agg(F.ceil(F.count(F.lit(1)) / ROWS_IN_FILE).alias("_files"))
        out = out.join(F.broadcast(files), "window_date", "left")
        out = out.repartition("window_date", F.pmod(F.xxhash64("ip", "window_start"), "_files")).drop("_files")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_date", "batch_id").parquet(path))


def registry_schema() -> StructType:
    fields = [f for f in REGISTRY_SCHEMA.fields if f.name != "batch_id"]
    return StructType(fields + [StructField("window_date", DateType()), StructField("batch_id", LongType())])


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The whole registry: the profile columns, ``window_date`` and ``batch_id``."""
    return spark.read.schema(registry_schema()).parquet(path)
