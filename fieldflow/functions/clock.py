"""The match clock: picosecond times, event time and the halves of play.

Times are 64-bit picosecond counts (about 1.1e16); they exceed 2^53, so they are never
converted to doubles. Event time is the picosecond count divided by 10^9, truncated,
read as milliseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PS_PER_MS = 1_000_000_000
PS_PER_SECOND = 1_000_000_000_000
PS_PER_MINUTE = 60 * PS_PER_SECOND


def event_ms(ts_ps: Column | None = None) -> Column:
    """Milliseconds since the epoch: picoseconds integer-divided by 10^9."""
    ts_ps = F.col("ts_ps") if ts_ps is None else ts_ps
    return int_div(ts_ps, PS_PER_MS)


def int_div(column: Column, divisor: int) -> Column:
    """Integer division of a long, truncating, without a round trip through a double."""
    return F.call_function("div", column, F.lit(divisor))


def event_time(ts_ps: Column | None = None) -> Column:
    """Event time as a timestamp, for event-time windows and watermarks."""
    return F.timestamp_millis(event_ms(ts_ps))
