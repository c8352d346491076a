"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_to(col: Column, step: int) -> Column:
    """Round an integer column down to a multiple of ``step`` (also below zero)."""
    return col - F.pmod(col, F.lit(step))


def ceil_to(col: Column, step: int) -> Column:
    """Round an integer column up to a multiple of ``step``."""
    return floor_to(col + F.lit(step - 1), step)


def epoch_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def epoch_micros(ts: Column) -> Column:
    """A timestamp as epoch microseconds."""
    return F.unix_micros(ts)


def utc_day(millis: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MS_PER_DAY)).cast("int"))


def millis_to_timestamp(millis: Column) -> Column:
    return F.timestamp_millis(millis)


def utc_hour_of_millis(millis: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_millis(floor_to(millis, MS_PER_HOUR))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its whole UTC hour, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(floor_to(micros, MS_PER_HOUR * 1000))
