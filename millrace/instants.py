"""Timestamp helpers for run start times, watermarks and window bounds."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

Instant = datetime | str

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_RELATIVE_TIME_PATTERN = re.compile(r"\*-(\d+)([mhd])")
_RELATIVE_UNITS = {"m": MINUTE, "h": HOUR, "d": DAY}


def to_utc(instant: Instant) -> datetime:
    """Convert a datetime or ISO string to an aware UTC datetime. Naive inputs are treated as UTC."""
    parsed = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(timezone.utc)


def now() -> datetime:
    return datetime.now(timezone.utc)


def max_instant(*instants: Instant | None) -> datetime | None:
    """Return the latest instant, ignoring ``None``. Used to keep cursors from moving backwards."""
    return max(
        (to_utc(instant) for instant in instants if instant is not None), default=None
    )


def to_micros(instant: Instant) -> int:
    return (to_utc(instant) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def resolve_time(expression: str | None, run_start: Instant) -> datetime:
    """Resolve ``*-10m``, ``*-2h``, ``*-7d`` or an ISO timestamp, falling back to ``run_start``."""
    text = (expression or "").strip()
    try:
        if relative := _RELATIVE_TIME_PATTERN.fullmatch(text):
            return to_utc(run_start) - int(relative[1]) * _RELATIVE_UNITS[relative[2]]
        return to_utc(text)
    except (ValueError, OverflowError):
        return to_utc(run_start)
