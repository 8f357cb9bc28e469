"""Calendar helpers.  Months are bucketed in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(c: Column | str) -> Column:
    """Shift an instant so that session-zone rendering shows its UTC time."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def utc_month(c: Column | str) -> Column:
    """UTC calendar month of an instant as ``YYYY-MM``."""
    return F.date_format(utc_wall_clock(c), "yyyy-MM")


def utc_date(c: Column | str) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(c))


def utc_text(c: Column | str) -> Column:
    """An instant's UTC date and time as text.  Counted from the epoch without
    a zone, so hours that the session zone skips come out right."""
    since = F.make_dt_interval(secs=F.unix_micros(_col(c)).cast("decimal(20,0)") / 1_000_000)
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
