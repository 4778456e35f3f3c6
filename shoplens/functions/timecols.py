"""Date and hour columns cut from epoch milliseconds or from order time strings.

Log times are epoch milliseconds. Their calendar date and two-digit hour are
computed arithmetically, so the result never depends on the session time zone;
another zone is applied explicitly with ``from_utc_timestamp``.

Order times are strings ``yyyy-MM-dd HH:mm:ss``; the date and hour are cut from
the text with no zone shift, and only strings of exactly that shape count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Exact shape of an order creation time: yyyy-MM-dd HH:mm:ss with real field ranges.
ORDER_TIME_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) "
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def local_millis(ts: Column, tz: str = "UTC") -> Column:
    """Epoch ms shifted so that UTC arithmetic yields the wall clock of ``tz``."""
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return ts
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ts), tz))


def ms_to_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of epoch ms in ``tz``."""
    return F.date_from_unix_date(F.floor(local_millis(ts, tz) / F.lit(MS_PER_DAY)).cast("int"))


def ms_to_hour(ts: Column, tz: str = "UTC") -> Column:
    """Two-digit hour ('00'-'23') of epoch ms in ``tz``."""
    hour = F.floor(F.pmod(local_millis(ts, tz), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def is_order_time(text: Column) -> Column:
    """True when the string is exactly ``yyyy-MM-dd HH:mm:ss`` and a real date."""
    return (
        text.isNotNull()
        & text.rlike(ORDER_TIME_PATTERN)
        & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    )


def order_date(text: Column) -> Column:
    """Date part of an order time string (no zone shift)."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def order_hour(text: Column) -> Column:
    """Two-digit hour cut from an order time string."""
    return F.substring(text, 12, 2)


def order_millis(text: Column) -> Column:
    """Epoch ms of an order time string read as UTC, whatever the session's zone."""
    part = lambda start: F.substring(text, start, 2).cast("long")
    seconds = F.unix_date(order_date(text)).cast("long") * 86_400 + part(12) * 3_600 + part(15) * 60 + part(18)
    return seconds * 1000
