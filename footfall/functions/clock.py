"""Calendar arithmetic on epoch milliseconds.

Everything here is integer arithmetic or works on dates, so no result depends on the time zone of the
session or of the machine.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_date,
    unix_millis,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
HALF_DAY_MS = 12 * HOUR_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

Instant = datetime | str | int

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_ms(instant: Instant) -> int:
    """Epoch milliseconds of a datetime, an ISO text or a number of ms. Times without a zone are UTC."""
    if isinstance(instant, str):
        instant = int(instant) if instant.isdigit() else datetime.fromisoformat(instant)
    if isinstance(instant, int):
        return instant
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return (instant - _EPOCH) // timedelta(milliseconds=1)


def epoch_ms_to_date(ms: int) -> date:
    """The UTC date of one instant."""
    return (_EPOCH + timedelta(milliseconds=ms)).date()


def dates_between(first_ms: int, last_ms: int) -> list[date]:
    """The UTC dates from that of one instant to that of another."""
    return [
        epoch_ms_to_date(day * DAY_MS)
        for day in range(first_ms // DAY_MS, last_ms // DAY_MS + 1)
    ]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """The last multiple of ``step_ms`` at or before ``ms``."""
    return _to_column(ms) - pmod(ms, lit(step_ms))


def half_day_start(ms: Column | str) -> Column:
    """The last midnight or noon at or before ``ms``."""
    return floor_to(ms, HALF_DAY_MS)


def hour_of_day(ms: Column | str) -> Column:
    """The hour from 0 to 23."""
    return (pmod(ms, lit(DAY_MS)) / HOUR_MS).cast("int")


def date_of(ms: Column | str) -> Column:
    """The date that holds ``ms``."""
    return date_from_unix_date(floor(_to_column(ms) / DAY_MS).cast("int"))


def month_start(ms: Column | str) -> Column:
    """The first millisecond of the month that holds ``ms``."""
    return unix_date(trunc(date_of(ms), "month")).cast("bigint") * DAY_MS


def to_local_ms(ms: Column | str, zone: str) -> Column:
    """``ms`` shifted by the offset that ``zone`` had then, so that the functions above give local periods."""
    if zone == "UTC":
        return _to_column(ms)
    return unix_millis(from_utc_timestamp(timestamp_millis(ms), zone))


def as_event_time(micros: Column) -> Column:
    """Any number of microseconds as a time for a watermark, shifted since watermarks drop all up to 1970."""
    return timestamp_micros(micros + (1 << 62))


def calendar_periods(ms: Column | str) -> Column:
    """A generator of ``(grain, period_start)`` for the hour, the day and the month that hold ``ms``."""
    starts = {
        "hour": floor_to(ms, HOUR_MS),
        "day": floor_to(ms, DAY_MS),
        "month": month_start(ms),
    }
    periods = [
        struct(lit(grain).alias("grain"), timestamp_millis(start).alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))
