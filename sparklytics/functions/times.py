"""Strict time parsing and formatting (session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact trade-time layout: year, month, day, 24-hour hour, minute, second.
COMPACT_PATTERN = "yyyyMMddHHmmss"

# Report layout with a 12-hour clock hour and no AM/PM marker.
TWELVE_HOUR_PATTERN = "yyyy-MM-dd hh:mm:ss"


def parse_compact_time(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` to a timestamp; anything but 14 digits of a real time is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{14}$"),
                  F.try_to_timestamp(c, F.lit(COMPACT_PATTERN)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC; null stays null."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def format_twelve_hour(epoch_s: Column | str) -> Column:
    """Render epoch seconds as ``yyyy-MM-dd hh:mm:ss`` with the 12-hour clock."""
    epoch_s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.date_format(F.timestamp_seconds(epoch_s), TWELVE_HOUR_PATTERN)
