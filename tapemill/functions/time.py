"""UTC time arithmetic on epoch microseconds.

``date_trunc`` and ``to_date`` depend on the session time zone. These helpers do not, and they compile to
plain integer arithmetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _floor_micros(ts: Column | str, period: int) -> Column:
    micros = unix_micros(ts)
    return micros - pmod(micros, lit(period))


def floor_timestamp(ts: Column | str, period: int) -> Column:
    """Truncate ``ts`` to the start of its UTC period (such as ``MINUTE``)."""
    return timestamp_micros(_floor_micros(ts, period))


def period_index(ts: Column | str, period: int) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    return call_function("div", _floor_micros(ts, period), lit(period))


def period_start(index: Column, period: int) -> Column:
    """Return the start timestamp of the period at ``index``. Inverse of `period_index`."""
    return timestamp_micros(index.cast("bigint") * period)


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_moment(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC. Naive values are assumed to be UTC, and ``None`` returns the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def floor_datetime(dt: datetime | None, period: int) -> datetime:
    """Truncate ``dt`` to the start of its UTC period."""
    dt = utc_moment(dt)
    return dt - (dt - EPOCH) % timedelta(microseconds=period)
