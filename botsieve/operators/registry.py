"""The profile registry: compaction and upsert of stored window profiles.

A registry row is a closed window profile written by micro-batch
``batch_id``.  A replayed batch may write exact copies, and a corrected
profile is written again by a later batch.  Compaction keeps one row per
``(ip, window_start, window_end)``: the highest ``batch_id``, ties to the
larger ``events``, then the larger ``clicks``.  It is a partial-then-final
``max`` aggregation, so hot addresses need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_KEY = ("ip", "window_start", "window_end")


def compact(registry: DataFrame) -> DataFrame:
    """One row per key: ``ip, window_start, window_end, events, clicks, views, category_ids, batch_id``."""
    best = F.max(F.struct(
        F.col("batch_id"), F.col("events"), F.col("clicks"), F.col("views"),
        F.sort_array("category_ids").alias("category_ids"),
    )).alias("best")
    return registry.groupBy(*REGISTRY_KEY).agg(best).select(
        *REGISTRY_KEY, "best.events", "best.clicks", "best.views", "best.category_ids", "best.batch_id")


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh profiles replace stored ones with the same key; others stay.

    ``source`` tells where each row's values come from.
    """
    values = ("events", "clicks", "views", "category_ids")
    s = stored.select(*REGISTRY_KEY, *[F.col(v).alias(f"s_{v}") for v in values])
    f = fresh.select(*REGISTRY_KEY, *[F.col(v).alias(f"f_{v}") for v in values], F.lit(True).alias("_fresh"))
    j = s.join(f, list(REGISTRY_KEY), "full_outer")
    is_fresh = F.col("_fresh").isNotNull()
    return j.select(
        *REGISTRY_KEY,
        *[F.when(is_fresh, F.col(f"f_{v}")).otherwise(F.col(f"s_{v}")).alias(v) for v in values],
        F.when(is_fresh, F.lit("events")).otherwise(F.lit("registry")).alias("source"),
    )
