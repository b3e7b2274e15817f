"""Sums of size changes that no single wrong value can overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide(value: str | Column) -> Column:
    """A 64-bit number with room for sums and for the size of the smallest one."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(28,0)")


def exact_sum(value: str | Column) -> Column:
    """The sum as bigint; null where the sum itself lies beyond 64 bits."""
    return F.sum(wide(value)).try_cast("bigint")
