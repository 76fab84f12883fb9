"""Stored tables of the detector, one Parquet table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from ..session import table_path

# Wire event, as a producer sends it.
WIRE_SCHEMA = StructType([
    StructField("unix_time", LongType()),
    StructField("category_id", LongType()),
    StructField("ip", StringType()),
    StructField("type", StringType()),
])

# A message-queue record as a stream source delivers it.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# A closed window profile in the registry.
REGISTRY_SCHEMA = StructType([
    StructField("ip", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("events", LongType()),
    StructField("clicks", LongType()),
    StructField("views", LongType()),
    StructField("category_ids", ArrayType(LongType())),
    StructField("batch_id", LongType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Wire events with their arrival time ``received_at``."""
    return read_table(spark, folder, "click_events")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def registry_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_profiles")


def blocklist_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blocklist_entries")


def rule_presets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_presets")


def ip_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_labels")
