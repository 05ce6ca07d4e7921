"""Date and time expressions over epoch seconds and dates.

Raw logs carry epoch seconds (UTC). Every expression here is independent of
the session time zone: calendar parts in a zone are computed from the zone's
offset at each instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(epoch, zone: str = "UTC") -> Column:
    """Epoch seconds shifted by ``zone``'s UTC offset at that instant."""
    epoch = _col(epoch)
    if zone.upper() == "UTC":
        return epoch
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), zone))


def epoch_date(epoch, zone: str = "UTC") -> Column:
    """Calendar date of an epoch-seconds value in ``zone``."""
    return F.date_from_unix_date(
        F.floor(local_seconds(epoch, zone) / SECONDS_PER_DAY).cast("int"))


def epoch_hour(epoch, zone: str = "UTC") -> Column:
    """Hour of day (0-23) of an epoch-seconds value in ``zone``."""
    return F.floor(F.pmod(local_seconds(epoch, zone), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def yyyymmdd(date) -> Column:
    """Date as 8-character ``yyyyMMdd`` text."""
    return F.date_format(_col(date), "yyyyMMdd")


def day_offsets(date, left: int, right: int) -> Column:
    """Array of the dates at offsets ``left`` (included) to ``right`` (excluded)."""
    date = _col(date)
    return F.transform(F.sequence(F.lit(left), F.lit(right - 1)), lambda k: F.date_add(date, k))


def parse_compact_date(text) -> Column:
    """Parse ``yyyyMMdd`` text; malformed text gives null."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit("yyyyMMdd")))


def parse_dashed_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text; malformed text gives null."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd")))


def add_months_days(date, months: int, days: int) -> Column:
    """Calendar addition: months first (day clipped to month end), then days."""
    return F.date_add(F.add_months(_col(date), months), days)


def _last_weekday_of_month(month_end: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    dow = F.dayofweek(month_end)
    return F.when(dow == 1, F.date_sub(month_end, 2)).when(dow == 7, F.date_sub(month_end, 1)) \
        .otherwise(month_end)


def business_month_end_back(date) -> Column:
    """Latest last-weekday-of-month on or before ``date``."""
    date = _col(date)
    this_month = _last_weekday_of_month(F.last_day(date))
    prev_month = _last_weekday_of_month(F.date_sub(F.trunc(date, "month"), 1))
    return F.when(this_month <= date, this_month).otherwise(prev_month)


def business_month_end_forward(date) -> Column:
    """Earliest last-weekday-of-month on or after ``date``."""
    date = _col(date)
    this_month = _last_weekday_of_month(F.last_day(date))
    next_month = _last_weekday_of_month(F.last_day(F.add_months(F.trunc(date, "month"), 1)))
    return F.when(this_month >= date, this_month).otherwise(next_month)


def month_starts_between(start, end) -> Column:
    """First days of months in [start, end], in order (a mid-month start rolls forward)."""
    start, end = _col(start), _col(end)
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    n = F.months_between(F.trunc(end, "month"), first).cast("int")
    return F.when(first > end, F.array().cast("array<date>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), lambda k: F.add_months(first, k)))


def month_ends_between(start, end) -> Column:
    """Last days of months in [start, end], in order."""
    start, end = _col(start), _col(end)
    first = F.last_day(start)
    n = F.months_between(F.trunc(end, "month"), F.trunc(start, "month")).cast("int")
    all_ends = F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))),
                           lambda k: F.last_day(F.add_months(first, k)))
    return F.filter(all_ends, lambda d: d <= end)


def sundays_between(start, end) -> Column:
    """Sundays in [start, end], in order."""
    start, end = _col(start), _col(end)
    first = F.when(F.dayofweek(start) == 1, start).otherwise(F.next_day(start, "Sun"))
    return F.when(first > end, F.array().cast("array<date>")).otherwise(
        F.sequence(first, end, F.expr("INTERVAL 7 DAYS")))
