"""Shared steps of the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.events import to_events
from ..operators.sessions import enable_local_session_merge
from ..session import use_utc
from ..sources import tables


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC times, early session merging in streams, RocksDB state.

    Stream state grows with addresses times open windows; RocksDB keeps it
    off the JVM heap and checkpoints it incrementally.  A query restarted from
    an existing checkpoint keeps the state store it was created with.
    """
    use_utc(spark)
    enable_local_session_merge(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)


def click_event_rows(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid click events of the folder's ``click_events`` table."""
    prepare(spark)
    return to_events(tables.click_events(spark, folder), keep=keep)
