"""Session helpers: time zone and the shared folder for job outputs.

Jobs that write tables or run streams need a folder every executor can reach.
They use the folder the cluster names in ``spark.checkpoint.dir``; a caller
that runs on a laptop sets that option (tests do).  Each run takes a fresh,
uniquely named sub-folder, so no run ever touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All detector times are UTC; render and truncate them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or run "
            "streams need a folder shared by all executors"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{shared_folder(spark)}/botsieve/{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_stream_path(folder: str, name: str) -> str:
    """The same table for a stream, whether it is one file or a folder of files.

    Streams accept a single file only through a pattern, so this is one that
    matches the table's name and nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
