"""Calendar attributes of a day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(c: str | Column) -> list[Column]:
    """Three-letter day and month names, year and quarter of a day."""
    d = _col(c)
    return [
        F.date_format(d, "EEE").alias("day_name"),
        F.date_format(d, "MMM").alias("month_name"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def monday_of(c: str | Column) -> Column:
    """The Monday on or before a day (ISO week start)."""
    return F.date_trunc("week", _col(c).cast("timestamp_ntz")).cast("date")


def format_event_time(c: str | Column) -> list[Column]:
    """Renderings used when producing feeds: ISO time with a literal ``Z``, the day, and the compact day."""
    t = _col(c)
    return [
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.date_format(t, "yyyy-MM-dd").alias("event_date"),
        F.date_format(t, "yyyyMMdd").alias("day_stamp"),
    ]
