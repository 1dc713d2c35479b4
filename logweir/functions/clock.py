"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.records import as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Elapsed(NamedTuple):
    total_seconds: Column
    days: Column
    hours: Column
    minutes: Column
    seconds: Column


def epoch_micros(dt: datetime) -> int:
    return (dt - _EPOCH) // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def wall_clock() -> Column:
    """Return the executor's system time per row; ``current_timestamp`` is fixed per batch."""
    now_ms = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return F.timestamp_millis(now_ms.cast("bigint"))


def truncating_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_micros``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return truncating_div(F.pmod(F.unix_micros(timestamp), F.lit(DAY)), HOUR).cast(
        "int"
    )


def format_iso_utc(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC; ``date_format`` uses the session zone."""
    micros = F.unix_micros(as_column(timestamp))

    def pad_field(period: int, unit: int, width: int = 2) -> Column:
        value = truncating_div(F.pmod(micros, F.lit(period)), unit)
        return F.lpad(value.cast("string"), width, "0")

    time = F.concat_ws(
        ":", pad_field(DAY, HOUR), pad_field(HOUR, MINUTE), pad_field(MINUTE, SECOND)
    )
    fraction = pad_field(SECOND, 1, width=6)
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit("T"), time, F.lit("."), fraction
    )


def parse_utc(text: Column) -> Column:
    """Parse a timezone-naive ISO timestamp as UTC, truncated to microseconds; null if invalid."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    parsed_ntz = text.try_cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, parsed_ntz))


def elapsed(start: Column | str, end: Column | str) -> Elapsed:
    """Return ``end - start``, floored to seconds and split into components with the same sign."""
    total_seconds = floor_div(micros_between(start, end), SECOND)
    return Elapsed(
        total_seconds=total_seconds,
        days=truncating_div(total_seconds, 86_400),
        hours=(truncating_div(total_seconds, 3_600) % 24).cast("int"),
        minutes=(truncating_div(total_seconds, 60) % 60).cast("int"),
        seconds=(total_seconds % 60).cast("int"),
    )
