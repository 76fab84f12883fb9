"""Console sink for debugging: up to ten untruncated rows per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEBUG_ROWS = 10


def write_console(stream: DataFrame, output_mode: str = "append", rows: int = DEBUG_ROWS,
                  checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch of ``stream`` to standard output.

    Every task picks its own first rows, so the driver gets no more than it prints.
    Tasks still run to their end: a stream's state is stored only then.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("_place", F.monotonically_increasing_id())
        line = "-" * 43
        print(f"{line}\nBatch: {batch_id}\n{line}")
        numbered.orderBy("_place").limit(rows).drop("_place").show(rows, truncate=False)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
