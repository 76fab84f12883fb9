"""Choosing the three rule limits by reviewed addresses.

An address is flagged if any of its windows breaks a rule, so only its largest
values matter: it escapes exactly if none of them exceeds its limit and no window is
without views.  Reviewed addresses are counted by these three values.  Running sums
along each of the three in turn then say, for every combination of limits, how many
bots and users escape.  Only values that occur are tried as limits, since results
change nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LIMITS = ("event_limit", "ratio_limit", "category_limit")


def largest_values(profiles: DataFrame) -> DataFrame:
    """Per address, its largest event count, click ratio and category count, and whether a window has no views."""
    return profiles.groupBy("ip").agg(
        F.max("events").alias("event_limit"),
        F.max(F.expr("if(views = 0, 0, clicks div greatest(views, 1))")).alias("ratio_limit"),
        F.max(F.size("category_ids")).alias("category_limit"),
        F.bool_or(F.col("views") == 0).alias("always"),
    )


def best_limits(values: DataFrame, labels: DataFrame) -> DataFrame:
    """The limits with the highest F1 score over ``labels`` (``ip, is_bot``), of equal ones the smallest; one row.

    ``values`` comes from :func:`largest_values`; addresses without events are never flagged.
    """
    bots, users = F.count_if("is_bot"), F.count_if(~F.col("is_bot"))
    reviewed = labels.join(values, "ip", "left").fillna(0, _LIMITS).fillna(False, ["always"])
    cells = reviewed.where(~F.col("always")).groupBy(*_LIMITS).agg(bots.alias("fn"), users.alias("tn"))
    all_of = reviewed.agg(bots.alias("bots"), users.alias("users"))
    tried = cells.agg(*(F.array_union(F.array(F.lit(0).cast(cells.schema[c].dataType)), F.collect_set(c)).alias(c) for c in _LIMITS))
    for limit in _LIMITS:
        tried = tried.withColumn(limit, F.explode(limit))
    escaped = tried.join(cells, [*_LIMITS], "left").fillna(0, ["fn", "tn"])
    for limit in _LIMITS:
        up_to = Window.partitionBy(*(c for c in _LIMITS if c != limit)).orderBy(limit).rowsBetween(Window.unboundedPreceding, 0)
        escaped = escaped.withColumns({c: F.sum(c).over(up_to) for c in ("fn", "tn")})
    counted = escaped.join(F.broadcast(all_of)).withColumns({"tp": F.col("bots") - F.col("fn"), "fp": F.col("users") - F.col("tn")})
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    return counted.select(*_LIMITS, "tp", "fp", "fn", "tn", f1.alias("f1")).orderBy(F.desc("f1"), *_LIMITS).limit(1)
