"""Publishing collector log lines as topic messages.

Each non-empty line becomes one message: the line written as a JSON string,
or, with ``envelope``, inside ``{"schema": {"type": "string", "optional":
false}, "payload": <line>}``.  Messages of one file share a key (the file
name), so they land in one partition and keep their line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENVELOPE_SCHEMA_TYPE = "string"


def json_string(text: str | Column) -> Column:
    """A text encoded as a JSON string literal (with Spark's JSON writer)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def message_value(line: str = "line", envelope: bool = False) -> Column:
    if not envelope:
        return json_string(line)
    return F.to_json(F.struct(
        F.struct(F.lit(ENVELOPE_SCHEMA_TYPE).alias("type"), F.lit(False).alias("optional")).alias("schema"),
        F.col(line).alias("payload"),
    ))


def log_messages(lines: DataFrame, envelope: bool = False) -> DataFrame:
    """``file_name, line_no, value`` for every non-empty line."""
    return lines.where(F.col("line") != "").select("file_name", "line_no", message_value("line", envelope).alias("value"))


def publish(messages: DataFrame, topic: str, *, bootstrap: str | None = None, folder: str | None = None,
            partitions: int = 3) -> None:
    """Write messages to ``topic`` in line order per file.

    With ``bootstrap`` the records go to Kafka; otherwise Kafka-shaped rows
    (``key, value, topic, partition, offset, timestamp``) are written to
    ``folder``, with offsets numbered per partition in line order.
    """
    keyed = messages.withColumn("key", F.col("file_name").cast("binary")).withColumn(
        "partition", F.pmod(F.hash("file_name"), F.lit(partitions)))
    if bootstrap:
        (keyed.repartition("file_name").sortWithinPartitions("file_name", "line_no")
            .select("key", F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))
            .write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save())
        return
    if not folder:
        raise ValueError("give a Kafka bootstrap address or a folder")
    # Offsets: each file gets a base (the line counts of the partition's
    # earlier files, from a table of one row per file) plus its line number.
    files = keyed.groupBy("partition", "file_name").agg(F.max("line_no").alias("_lines"))
    before = Window.partitionBy("partition").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_base", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    ordered = keyed.join(files.select("partition", "file_name", "_base"), ["partition", "file_name"]) \
        .withColumn("offset", (F.col("_base") + F.col("line_no") - 1).cast("long"))
    (ordered.select("key", F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
                    F.col("partition").cast("int").alias("partition"), "offset",
                    F.current_timestamp().alias("timestamp"))
        .write.mode("append").parquet(folder))
