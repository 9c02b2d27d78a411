"""Instants, fixed-offset periods and Central European local time as columns.

All arithmetic is done on epoch microseconds, so no result depends on the
session time zone or on calendar interval semantics around DST changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import FIRST_EPOCH_MS, LAST_EPOCH_MS

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US
LABEL_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


# ---------------------------------------------------------------- parameters

def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 instant with an explicit offset, e.g. 2025-11-01T00:00+01:00."""
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        raise ValueError(f"instant {text!r} carries no offset")
    return parsed


def epoch_micros(instant: datetime) -> int:
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * SECOND_US + delta.microseconds


def offset_minutes(instant: datetime) -> int:
    offset = instant.utcoffset() or timedelta(0)
    return int(offset.total_seconds() // 60)


def offset_text(minutes: int) -> str:
    """'+01:00' for 60 minutes, 'Z' for a zero offset."""
    if minutes == 0:
        return "Z"
    sign = "+" if minutes > 0 else "-"
    return f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"


@dataclass(frozen=True)
class Period:
    """A period ``(start, end]``, open at the start and closed at the end.

    The offset of ``start`` is the fixed offset used for day ends and labels.
    """

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, start: str, end: str) -> "Period":
        return cls(parse_instant(start), parse_instant(end))

    @classmethod
    def between(cls, start_us: int, end_us: int) -> "Period":
        """The period between two instants in epoch microseconds, at UTC."""
        epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
        return cls(epoch + timedelta(microseconds=start_us), epoch + timedelta(microseconds=end_us))

    @property
    def start_us(self) -> int:
        return epoch_micros(self.start)

    @property
    def end_us(self) -> int:
        return epoch_micros(self.end)

    @property
    def offset_minutes(self) -> int:
        return offset_minutes(self.start)

    @property
    def day_count(self) -> int:
        """Number of 24-hour day ends after start until one reaches end."""
        span = self.end_us - self.start_us
        return max(0, -(-span // DAY_US))

    def start_literal(self) -> Column:
        return F.timestamp_micros(F.lit(self.start_us))

    def end_literal(self) -> Column:
        return F.timestamp_micros(F.lit(self.end_us))


# ---------------------------------------------------------------- instants

def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Epoch milliseconds to an instant; null outside the years 1 to 9999."""
    return F.when(epoch_ms.between(FIRST_EPOCH_MS, LAST_EPOCH_MS), F.timestamp_millis(epoch_ms))


def day_start(period_end: Column) -> Column:
    """The start of a 24-hour period from its end."""
    return from_micros(micros(period_end) - F.lit(DAY_US))


def floor_div(value: Column, divisor: int) -> Column:
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def iso_label(ts: Column, minutes: int) -> Column:
    """Render an instant as yyyy-MM-dd'T'HH:mm:ss.SSS plus offset text.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    local = micros(ts) + F.lit(minutes * 60 * SECOND_US)
    days = floor_div(local, DAY_US)
    of_day = F.pmod(local, F.lit(DAY_US))
    hours = floor_div(of_day, HOUR_US)
    mins = floor_div(F.pmod(of_day, F.lit(HOUR_US)), 60 * SECOND_US)
    secs = floor_div(F.pmod(of_day, F.lit(60 * SECOND_US)), SECOND_US)
    millis = floor_div(F.pmod(of_day, F.lit(SECOND_US)), 1000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%03d%s",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        hours, mins, secs, millis, F.lit(offset_text(minutes)),
    )


def parse_label(label: Column) -> Column:
    """Parse an ISO-8601 label with its offset back into an instant; null for other text."""
    return F.try_to_timestamp(label, F.lit(LABEL_PATTERN))


# ---------------------------------------------------------------- Central European time

def _last_sunday(year: Column, month: int) -> Column:
    last = F.make_date(year, F.lit(month), F.lit(31))
    return F.date_sub(last, F.dayofweek(last) - F.lit(1))


def cet_offset_us(ts: Column) -> Column:
    """Offset of Central European time at an instant, in microseconds.

    +02:00 from the last Sunday of March 01:00 UTC until the last Sunday of
    October 01:00 UTC, +01:00 otherwise.
    """
    us = micros(ts)
    year = F.year(F.date_from_unix_date(floor_div(us, DAY_US).cast("int")))
    summer_from = F.unix_date(_last_sunday(year, 3)).cast("long") * F.lit(DAY_US) + F.lit(HOUR_US)
    summer_until = F.unix_date(_last_sunday(year, 10)).cast("long") * F.lit(DAY_US) + F.lit(HOUR_US)
    return F.when((us >= summer_from) & (us < summer_until), F.lit(2 * HOUR_US)).otherwise(F.lit(HOUR_US))


def cet_wall_us(ts: Column) -> Column:
    """Wall-clock time in Central European time, as microseconds since the epoch."""
    return micros(ts) + cet_offset_us(ts)


def cet_local_date(ts: Column) -> Column:
    return F.date_from_unix_date(floor_div(cet_wall_us(ts), DAY_US).cast("int"))


def cet_midnight_us(local_date: Column) -> Column:
    """The instant of the local midnight that opens a local date, in microseconds.

    Clocks change at 02:00 or 03:00 local time, never at midnight, so the
    offset at midnight follows from the date alone.
    """
    year = F.year(local_date)
    summer = (local_date > _last_sunday(year, 3)) & (local_date <= _last_sunday(year, 10))
    offset = F.when(summer, F.lit(2 * HOUR_US)).otherwise(F.lit(HOUR_US))
    return F.unix_date(local_date).cast("long") * F.lit(DAY_US) - offset


def in_cet_year(ts: Column, year: int) -> Column:
    """True for ends of periods inside a Central European calendar year.

    The bounds are constants, so scans can skip other years. Years open in winter, at 23:00 UTC.
    """
    first, last = (int(datetime(y, 12, 31, 23, tzinfo=timezone.utc).timestamp()) * SECOND_US for y in (year - 1, year))
    return (ts > from_micros(F.lit(first))) & (ts <= from_micros(F.lit(last)))


def cet_period_date(ts: Column) -> Column:
    """The local date of the period that an end-stamped instant closes.

    A summary stamped at a local midnight describes the day before it, so
    the instant one microsecond earlier decides the date.
    """
    return cet_local_date(from_micros(micros(ts) - F.lit(1)))
