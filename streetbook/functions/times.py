"""UTC timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def utc_clock(instant: Column | str) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` holding its UTC date and time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
