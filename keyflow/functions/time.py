"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
MINUTE_MS = 60_000
# Stands for an unbounded end time (a lock request never removed, a live session).
INFINITE_MS = 9_223_372_036_854_775_807


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis(ts: str | Column) -> Column:
    """TIMESTAMP -> epoch milliseconds (BIGINT)."""
    return F.unix_millis(_col(ts))


def from_millis(ms: str | Column) -> Column:
    """Epoch milliseconds -> TIMESTAMP."""
    return F.timestamp_millis(_col(ms))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(millis(ts) / F.lit(DAY_MS)).cast("int"))


def floor_ms(ms: str | Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` interval holding ``ms`` (epoch aligned)."""
    return F.floor(_col(ms) / F.lit(width_ms)).cast("long") * F.lit(width_ms)


def parse_instant(value) -> int:
    """An instant given as epoch ms, ``datetime`` or ISO text (UTC) -> epoch ms."""
    import datetime as _dt
    if isinstance(value, (int,)):
        return int(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp() * 1000)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    return int(round(parsed.timestamp() * 1000))
