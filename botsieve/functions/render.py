"""Text renderings stored by the detector's sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def profile_summary(
    ip: str = "ip", events: str = "events", clicks: str = "clicks", views: str = "views",
    n_categories: Column | None = None,
) -> Column:
    """``ip: <ip>, event rate: <n>, clicks: <n>, views: <n>, categories: <set size>``.

    The window is not part of the text.
    """
    n = n_categories if n_categories is not None else F.size("category_ids")
    return F.format_string(
        "ip: %s, event rate: %d, clicks: %d, views: %d, categories: %d",
        F.col(ip), F.col(events), F.col(clicks), F.col(views), n,
    )


def event_summary(ts: str = "event_time") -> Column:
    """One-line text of a single event with its counters.

    ``ip: <ip>, unix_time: <yyyy-MM-dd HH:mm:ss.S>, event rate: 1, clicks: <0|1>,
    views: <0|1>, categories: <category id>``; the time is rendered in the
    session time zone (UTC for the detector) with one fraction digit.  Years
    past 9999 print without a sign, as plain digits.
    """
    when = F.regexp_replace(F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss.S"), r"^\+", "")
    return F.format_string(
        "ip: %s, unix_time: %s, event rate: %d, clicks: %d, views: %d, categories: %d",
        F.col("ip"), when,
        F.col("events"), F.col("clicks"), F.col("views"), F.col("category_id"),
    )


def lookup_key(prefix: str | None, ip: str = "ip") -> Column:
    """Blocklist key ``<prefix>_<ip>``; a null prefix gives the bare address."""
    return F.concat_ws("_", F.lit(prefix).cast("string"), F.col(ip))
