"""Date text parsing.

Accepted shapes: ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``yyyy/M/d`` and ``yyyyMMdd``,
each optionally followed by `` HH:mm:ss``.  Text is matched against these
shapes before parsing, so numbers such as ``1234`` are never read as years.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: dashed, slashed (one- or two-digit month and day) or
# compact eight digits, optionally with a time of day.
DATE_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}|[0-9]{8})"
                r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")


def is_date_text(text: Column) -> Column:
    return F.trim(text).rlike(DATE_PATTERN)


def parse_datetime(text: Column) -> Column:
    """Date text to ``timestamp_ntz``; null when it has none of the shapes or is invalid."""
    t = F.trim(text)
    fmt_list = [
        ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
        ("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
        ("^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
        ("^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy/M/d HH:mm:ss"),
        ("^[0-9]{8}$", "yyyyMMdd"),
        ("^[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyyMMdd HH:mm:ss"),
    ]
    out = None
    for pattern, fmt in fmt_list:
        parsed = F.try_to_timestamp(t, F.lit(fmt)).cast("timestamp_ntz")
        out = F.when(t.rlike(pattern), parsed) if out is None else out.when(t.rlike(pattern), parsed)
    return out


def parse_datetime_literal(value) -> _dt.datetime | None:
    """A literal (text, date or datetime) as a naive datetime, or None."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    if not isinstance(value, str):
        return None
    text = value.strip()
    if not re.match(DATE_PATTERN, text):
        try:
            return _dt.datetime.fromisoformat(text).replace(tzinfo=None)
        except ValueError:
            return None
    date_part, _, time_part = text.partition(" ")
    if "-" in date_part:
        y, m, d = date_part.split("-")
    elif "/" in date_part:
        y, m, d = date_part.split("/")
    else:
        y, m, d = date_part[:4], date_part[4:6], date_part[6:]
    try:
        hh, mm, ss = (int(x) for x in time_part.split(":")) if time_part else (0, 0, 0)
        return _dt.datetime(int(y), int(m), int(d), hh, mm, ss)
    except ValueError:
        return None
