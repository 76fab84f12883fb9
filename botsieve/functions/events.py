"""Column expressions over wire events.

A wire event carries ``unix_time`` (epoch seconds), ``category_id``, ``ip``
and ``type``.  An event is valid when all four are present.  Only the exact
action ``click`` is a click; every other string, ``CLICK`` and `` click``
included, counts as a view.  Addresses are exact text and never normalised.

Time arithmetic is done on epoch microseconds so that it is independent of the
session time zone and exact for any instant Spark can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIRE_FIELDS = ("unix_time", "category_id", "ip", "type")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

#: Most microseconds from the epoch that a timestamp can hold.
FARTHEST_MICROS = 2**63 - 1


def is_valid_event() -> Column:
    """True when all four wire fields are present."""
    cond = F.lit(True)
    for name in WIRE_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_invalid(df: DataFrame) -> DataFrame:
    """Keep rows whose four wire fields are all non-null; repeats stay."""
    return df.where(is_valid_event())


def epoch_to_timestamp(col: str | Column = "unix_time", unit: str = "seconds") -> Column:
    """Integer epoch time to a timestamp, in seconds (default) or milliseconds.

    A millisecond value read as seconds lands far ahead; a value that no
    timestamp can hold, such as microseconds read as seconds, gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    convert = {"seconds": F.timestamp_seconds, "milliseconds": F.timestamp_millis}[_known(unit)]
    return F.when(_fits(c, unit), convert(c))


def _known(unit: str) -> str:
    if unit not in ("seconds", "milliseconds"):
        raise ValueError(f"unit must be 'seconds' or 'milliseconds', not {unit!r}")
    return unit


def _fits(epoch: Column, unit: str, spare_micros: int = 0) -> Column:
    """Whether a timestamp can hold this epoch time, with room to move it by ``spare_micros``."""
    most = (FARTHEST_MICROS - spare_micros) // (MICROS_PER_SECOND if _known(unit) == "seconds" else 1000)
    return epoch.between(-most, most)


def click_flag(col: str = "type") -> Column:
    """1 for the exact action ``click``, else 0, as bigint."""
    return (F.col(col) == F.lit("click")).cast("long")


def to_events(df: DataFrame, unit: str = "seconds", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid wire rows as events: ``event_time, category_id, ip, type`` (+ ``keep``).

    Rows with a time that no timestamp can hold, windows around it included, are dropped.
    """
    return drop_invalid(df).where(_fits(F.col("unix_time"), unit, 366 * MICROS_PER_DAY)).select(
        epoch_to_timestamp("unix_time", unit).alias("event_time"),
        "category_id",
        "ip",
        "type",
        *keep,
    )


def with_counters(events: DataFrame) -> DataFrame:
    """Adds ``events = 1`` and 0/1 ``clicks`` and ``views``."""
    clicks = click_flag("type")
    return events.withColumns(
        {"events": F.lit(1).cast("long"), "clicks": clicks, "views": F.lit(1).cast("long") - clicks}
    )


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _exact_div(multiple: Column, unit: int) -> Column:
    """Integer quotient of a long that is an exact multiple of ``unit``."""
    return (multiple.cast("decimal(38,0)") / F.lit(unit)).cast("long")


def floor_to(ts: str | Column, unit_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``unit_micros`` since the epoch."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def hour_aligned_bucket(ts: str | Column, minutes: int = 10) -> Column:
    """Start of the hour-aligned bucket of ``ts``.

    The time is truncated to the minute, then moved back by
    ``minute_of_hour mod minutes`` minutes, so buckets restart every UTC hour;
    for sizes that do not divide 60 the last bucket of an hour is short.
    """
    if minutes <= 0:
        raise ValueError("bucket size must be positive")
    m = _micros(ts)
    minute_start = m - F.pmod(m, F.lit(MICROS_PER_MINUTE))
    in_hour = F.pmod(minute_start, F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(minute_start - F.pmod(in_hour, F.lit(minutes * MICROS_PER_MINUTE)))


def hour_aligned_bucket_end(bucket_start: str | Column, minutes: int = 10) -> Column:
    """``bucket_start + minutes``, cut at the next full hour."""
    m = _micros(bucket_start)
    hour_end = m - F.pmod(m, F.lit(MICROS_PER_HOUR)) + F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(F.least(m + F.lit(minutes * MICROS_PER_MINUTE), hour_end))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    m = _micros(ts)
    return F.date_from_unix_date(_exact_div(m - F.pmod(m, F.lit(MICROS_PER_DAY)), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return floor_to(ts, MICROS_PER_HOUR)


def plus_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """``ts`` moved by a whole number of seconds."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(_micros(ts) + s.cast("long") * F.lit(MICROS_PER_SECOND))
