"""Report date filters. All bounds are calendar days compared on ``event_date``,
the store's partition column, so they prune partitions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def filter_date_range(raids: DataFrame, start=None, end=None) -> DataFrame:
    """Events whose day lies in ``[start, end]``, whole end day included; open bounds allowed."""
    start_d, end_d = _as_date(start), _as_date(end)
    out = raids
    if start_d is not None:
        out = out.filter(F.col("event_date") >= F.lit(start_d))
    if end_d is not None:
        out = out.filter(F.col("event_date") <= F.lit(end_d))
    return out


def last_days_start(days, now: dt.datetime) -> dt.date | None:
    """Start day of a 'last N days' filter, or None for ``All``.

    ``days`` must be a positive integer (or its decimal text) or ``All`` in any case.
    """
    if isinstance(days, str):
        text = days.strip()
        if text.lower() == "all":
            return None
        if not re.fullmatch(r"[0-9]+", text):
            raise ValueError(f"days must be a positive integer or 'All', not {days!r}")
        days = int(text)
    if isinstance(days, bool) or not isinstance(days, int) or days <= 0:
        raise ValueError(f"days must be a positive integer or 'All', not {days!r}")
    return now.date() - dt.timedelta(days=days)


def filter_last_days(raids: DataFrame, days, now: dt.datetime) -> DataFrame:
    """Events since midnight ``days`` days before ``now``; no upper bound."""
    return filter_date_range(raids, start=last_days_start(days, now))


# Named look-back presets in the order they are tried: (text, days, years).
PRESETS = [
    ("7 Days", 7, 0),
    ("14 Days", 14, 0),
    ("30 Days", 30, 0),
    ("60 Days", 60, 0),
    ("90 Days", 90, 0),
    ("180 Days", 180, 0),
    ("1 Year", 0, 1),
    ("2 Years", 0, 2),
]


def _minus_months(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.year * 12 + (day.month - 1) - months, 12)
    m += 1
    last = (dt.date(y + (m // 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def preset_start(preset: str | None, now: dt.datetime) -> dt.date | None:
    """Start day of the first preset the text contains (case-sensitive); None keeps all."""
    for text, days, years in PRESETS:
        if preset and text in preset:
            if years:
                return _minus_months(now.date(), 12 * years)
            return now.date() - dt.timedelta(days=days)
    return None


def filter_preset(raids: DataFrame, preset: str | None, now: dt.datetime) -> DataFrame:
    return filter_date_range(raids, start=preset_start(preset, now))
