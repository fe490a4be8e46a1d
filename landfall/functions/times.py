"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), 86_400).cast("int")
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of the given ``duration``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )
