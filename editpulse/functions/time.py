"""Time buckets that do not depend on the session time zone.

Windows come from ``F.window``, which aligns to the Unix epoch in microseconds,
so 10-second, hourly and sliding windows are the same in every time zone.
Dates and hours are derived from ``unix_micros`` for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

BATCH = "10 seconds"          # the feed's batch interval
HOUR = "1 hour"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_col(ts="ts", size: str = BATCH, slide: str | None = None) -> Column:
    """Epoch-aligned ``[start, end)`` window struct; sliding when ``slide`` is set."""
    if slide is None or slide == size:
        return F.window(_col(ts), size)
    return F.window(_col(ts), size, slide)


def utc_date(ts="ts") -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts="ts") -> Column:
    """Hour of the day, 0 to 23, of an instant in UTC."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def flatten_window(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace a ``window`` struct by leading ``window_start, window_end`` columns."""
    rest = [c for c in df.columns if c != window]
    return df.select(F.col(f"{window}.start").alias("window_start"),
                     F.col(f"{window}.end").alias("window_end"), *rest)
