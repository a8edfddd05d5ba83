"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long by a positive constant.

    ``x - pmod(x, d)`` is an exact multiple of ``d``, so the quotient is exact
    even where a floating-point ``floor(x / d)`` would round across a boundary.
    """
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def wall_clock(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a time without a zone; null if it is none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(ms)


def epoch_ms_to_day(ms: str | Column) -> Column:
    """The UTC calendar day of an epoch-millisecond instant.

    1553126399999 gives 2019-03-20 and 1553126400000 gives 2019-03-21,
    whatever the session time zone.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(_floor_div(ms, MS_PER_DAY).cast("int"))


def hour_index(ts: str | Column) -> Column:
    """Whole UTC hours since the epoch of a timestamp; numbers replay batches."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _floor_div(F.unix_micros(ts), MICROS_PER_HOUR)
