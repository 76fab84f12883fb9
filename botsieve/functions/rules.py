"""The three bot rules as column expressions over a profile.

* high rate:        ``events > event_limit``
* high click ratio: ``views = 0`` or ``clicks div views > ratio_limit``
  (integer division, so 7 clicks to 2 views is a ratio of 3)
* many categories:  ``size(category_ids) > category_limit``

``score`` counts the rules that fire; a profile with ``score > 0`` is a bot.
Limits may be Python integers or columns (one limit per row, e.g. per preset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import RuleLimits

FLAG_COLUMNS = ("high_rate", "high_click_ratio", "many_categories")


def _lit(v: int | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def high_rate(limit: int | Column, events: str = "events") -> Column:
    return F.col(events) > _lit(limit)


def high_click_ratio(limit: int | Column, clicks: str = "clicks", views: str = "views") -> Column:
    """``views = 0 OR clicks div views > limit``; never divides by zero.

    For non-negative counts ``clicks div views > limit`` is the same as
    ``clicks >= (limit + 1) * views``, which needs no division.
    """
    c, v = F.col(clicks), F.col(views)
    return (v == 0) | (c >= (_lit(limit) + 1) * v)


def many_categories(limit: int | Column, n_categories: Column | None = None) -> Column:
    n = n_categories if n_categories is not None else F.size("category_ids")
    return n > _lit(limit)


def score_of(*flags: Column) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + f.cast("int")
    return total


def with_flags(profiles: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Adds the three flags and ``score`` to a profile frame."""
    return (
        profiles.withColumn("high_rate", high_rate(limits.event_limit))
        .withColumn("high_click_ratio", high_click_ratio(limits.ratio_limit))
        .withColumn("many_categories", many_categories(limits.category_limit))
        .withColumn("score", score_of(*(F.col(c) for c in FLAG_COLUMNS)))
    )
