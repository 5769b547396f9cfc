"""Time-zone-safe time expressions.

``hour()``, ``month()`` and ``date_format()`` on a TIMESTAMP follow the
session time zone. The operators here must not depend on how a cluster's
session is configured, so they convert an instant to a wall-clock
TIMESTAMP_NTZ in an explicit zone first and read fields from that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def local_wall_clock(ts: Column, zone: str | Column) -> Column:
    """The wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), zone_col, utc_wall_clock(ts))


def utc_minute_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mmZ`` in UTC, truncated to the minute."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm'Z'")


def month_start_utc(yyyymm: Column, months_ahead: int = 0) -> Column:
    """The first instant (UTC) of the month ``yyyyMM`` plus ``months_ahead``."""
    ym = yyyymm.try_cast("int")
    index = F.floor(ym / 100) * 12 + (ym % 100 - 1) + months_ahead
    year = F.floor(index / 12).cast("int")
    month = (F.pmod(index, F.lit(12)) + 1).cast("int")
    return F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def utc_month_number(ts: Column) -> Column:
    """Months since year 0 of an instant's UTC month, so that neighbours differ by one."""
    wall = utc_wall_clock(ts)
    return F.year(wall) * 12 + F.month(wall) - 1
