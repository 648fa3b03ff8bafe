"""Date and time column functions.

Timestamps are instants.  Functions that need a calendar day take it in UTC
(or an explicit zone) so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c: str | Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def wall_clock(c: str | Column, zone: str) -> Column:
    """The instant as a zone-less wall-clock time in ``zone``."""
    # through UTC: the session's zone may repeat an hour
    utc = F.make_dt_interval(secs=(F.unix_micros(_col(c)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + utc)


def format_in_zone(c: str | Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render an instant as wall-clock text of ``zone`` (24-hour clock by default)."""
    return F.date_format(wall_clock(c, zone), fmt)


def parse_us_date(c: str | Column) -> Column:
    """Read ``month/day/yyyy`` text (leading zeros optional) as a date.

    Any other layout, text such as ``N/A`` and impossible dates give null.
    """
    v = _col(c)
    return F.when(v.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(v, "M/d/yyyy"))


def day_start_utc(c: str | Column) -> Column:
    """Midnight UTC of a date, as an instant."""
    return F.timestamp_seconds(date_epoch_seconds(c))


def date_epoch_seconds(c: str | Column) -> Column:
    """Seconds from 1970-01-01T00:00:00Z to midnight UTC of a date."""
    return F.unix_date(_col(c)).cast("bigint") * F.lit(86400)


def in_last_days(day: str | Column, as_of: dt.date, days: int) -> Column:
    """Day on or after ``as_of`` minus ``days`` days; null days never qualify."""
    return _col(day) >= F.lit(as_of - dt.timedelta(days=days))


def since_month_start(day: str | Column, as_of: dt.date, months: int) -> Column:
    """Day on or after the first day of the month ``months`` months before ``as_of``."""
    start = F.trunc(F.add_months(F.lit(as_of), -months), "month")
    return _col(day) >= start


def date_distance(later: str | Column, earlier: str | Column) -> tuple[Column, Column]:
    """Signed whole days and fractional months from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier)), F.months_between(_col(later), _col(earlier))
