"""Tumbling event-time windows aligned to 1970-01-01 00:00:00 UTC and half-open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, window_us: int) -> Column:
    """Start of the window holding `ts`: ts rounded down to a multiple of the window length.

    Computed on whole microseconds, so a time one microsecond before a boundary stays in the
    earlier window and a time exactly on it starts the next one.
    """
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(window_us)))


def window_end(start: Column | str, window_us: int) -> Column:
    """Exclusive end of the window that starts at `start`."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(window_us))
