"""Key-value delivery from executors and the registry's replay safety."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from botsieve.plans import stores
from botsieve.session import shared_folder
from botsieve.sinks import keyvalue
from botsieve.sinks import registry as registry_sink


class CountingClient(keyvalue.RecordingClient):
    """Notes its requests in a file of its own, named after the task."""

    folder = ""

    def __init__(self):
        from pyspark import TaskContext

        self.file = open(f"{self.folder}/{TaskContext.get().partitionId()}", "a")

    def set_if_absent(self, key, value, ttl_seconds):
        self.file.write(f"{key} {ttl_seconds}\n")

    def close(self):
        self.file.close()


def test_each_request_goes_out_from_a_task_and_is_logged(spark, tmp_path):
    rows = [("member", "logs", f"text {i}") for i in range(50)] + [("entry", "bots_a", "v"), ("entry", "bots_a", "v")]
    commands = spark.createDataFrame(rows, "kind string, name string, value string").repartition(4)
    client = type("Client", (CountingClient,), {"folder": str(tmp_path)})
    log = keyvalue.request_log(f"{shared_folder(spark)}/tests/kv-{uuid.uuid4().hex}")
    for _ in range(2):  # a replayed batch is sent again, but logged once
        keyvalue.deliver(commands, client, 10, log, batch_id=7)
    out = log.read(spark)
    assert out.count() == 52 and out.where((F.col("command") == "SET_NX") & (F.col("key") == "bots_a")).count() == 2
    sent = "".join(path.read_text() for path in tmp_path.iterdir())
    assert sent.split("\n")[:-1] == ["bots_a 10"] * 4


def test_write_key_value_job_covers_sets_and_entries(spark, sf001):
    out = stores.write_key_value(spark, sf001)
    commands = {r.command for r in out.select("command").distinct().collect()}
    assert commands == {"SADD", "SET_NX"}


def test_registry_replay_of_a_batch_adds_nothing(spark):
    rows = [("a", 0, 2, 1, 1, [1, 2]), ("b", 300, 1, 0, 1, [3])]
    profiles = spark.createDataFrame(rows, "ip string, s long, events long, clicks long, views long, category_ids array<long>") \
        .select("ip", F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds(F.col("s") + 600).alias("window_end"),
                "events", "clicks", "views", "category_ids")
    path = f"{shared_folder(spark)}/tests/registry-{uuid.uuid4().hex}"
    registry_sink.write_profiles(profiles, path, 3)
    registry_sink.write_profiles(profiles, path, 3)
    registry_sink.write_profiles(profiles.limit(1), path, 4)
    assert registry_sink.read_profiles(spark, path).count() == 3


def test_registry_written_without_adaptive_execution_has_few_files_for_each_date(spark, tmp_path):
    start = F.timestamp_seconds(F.col("id") % 20 * 86400)
    profiles = spark.range(0, 800, 1, 8).select(
        F.col("id").cast("string").alias("ip"), start.alias("window_start"), start.alias("window_end"),
        *(F.lit(1).cast("long").alias(c) for c in ("events", "clicks", "views")), F.array(F.col("id")).alias("category_ids"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        registry_sink.write_profiles(profiles, f"{tmp_path}/registry", 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(list(tmp_path.glob("registry/*/*/*.parquet"))) == 20
    assert registry_sink.read_profiles(spark, f"{tmp_path}/registry").count() == 800
