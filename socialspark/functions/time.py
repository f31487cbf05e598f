"""Event-time column functions.  Windows are epoch aligned and half open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HALF_HOUR_MS = 30 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_ms(ts: Column | str, size_ms: int) -> Column:
    """Epoch milliseconds of the start of the ``size_ms`` window holding ``ts``."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def window_start(ts: Column | str, size_ms: int) -> Column:
    return F.timestamp_millis(floor_ms(ts, size_ms))


def window_end(ts: Column | str, size_ms: int) -> Column:
    """End ``E`` of the window ``[E - size, E)`` that holds ``ts``."""
    return F.timestamp_millis(floor_ms(ts, size_ms) + F.lit(size_ms))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def iso_seconds(ts: Column | str) -> Column:
    """UTC ``yyyy-MM-ddTHH:mm:ssZ``; needs a UTC session (see ``session.use_utc``)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_millis(ts: Column | str) -> Column:
    """UTC ``yyyy-MM-ddTHH:mm:ss.SSSZ``; needs a UTC session."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def ms_between(later: Column | str, earlier: Column | str) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_millis(later) - F.unix_millis(earlier)
