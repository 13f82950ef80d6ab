"""Lenient parsers for the raw feeds, written as native column expressions.

Every parser returns NULL for text it cannot read instead of failing the job, so a
single bad row never stops a load; callers decide whether such rows are kept,
quarantined or counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order export times: ISO date and time with a space or a T, optional fraction.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# Click times: ISO with a T, optional fraction, optional Z or numeric offset.
CLICK_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:?\d{2})?$"
EPOCH_PATTERN = r"^[0-9]+$"



def epoch_ntz() -> Column:
    """Midnight of 1970-01-01 as timestamp_ntz, the origin of epoch times."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_order_time_text(c: str | Column) -> Column:
    """True when the text is all digits or an ISO time with a real calendar value."""
    return _col(c).rlike(EPOCH_PATTERN) | order_time(c).isNotNull()


def whole_micros(nanos: str | Column) -> Column:
    """Nanoseconds as whole microseconds, rounded down; whole numbers throughout, as a double would lose digits."""
    nanos = _col(nanos)
    return F.call_function("div", nanos - F.pmod(nanos, F.lit(1_000)), F.lit(1_000))


def order_time(c: str | Column) -> Column:
    """Order export time as timestamp_ntz.

    ISO text is read as wall-clock time. All-digit text is epoch time whose unit
    follows its length: up to 11 digits seconds, up to 14 milliseconds, up to 17
    microseconds, longer nanoseconds. Digits are tested first because a plain
    cast would read ``2026`` as a year. Anything else, and impossible calendar
    values, give NULL.
    """
    text = _col(c)
    n = F.length(text)
    digits = text.try_cast("bigint")
    micros = (
        F.when(n <= 11, digits * F.lit(1_000_000))
        .when(n <= 14, digits * F.lit(1_000))
        .when(n <= 17, digits)
        .otherwise(whole_micros(digits))
    )
    from_epoch = F.timestamp_add("MICROSECOND", micros, epoch_ntz())
    return (
        F.when(text.rlike(EPOCH_PATTERN), from_epoch)
        .when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    )


def valid_click_time_text(c: str | Column) -> Column:
    """True when click time text is readable: ISO shape and a real calendar value."""
    return click_time(c).isNotNull()


def click_time(c: str | Column) -> Column:
    """Click event time as wall-clock timestamp_ntz.

    A trailing ``Z`` or offset is dropped without shifting the clock, because the
    producers append ``Z`` to local times. Unreadable text gives NULL.
    """
    return F.regexp_extract(_col(c), CLICK_TIME_PATTERN, 1).try_cast("timestamp_ntz")  # no match gives an empty text, which is no time


def rate_decimal(c: str | Column) -> Column:
    """Rate text as decimal(15,4): half-up rounding, exponents allowed, NULL on junk or overflow."""
    return _col(c).try_cast("decimal(15,4)")


def rate_date(c: str | Column) -> Column:
    """Quote date text as a date; only full ``yyyy-MM-dd`` text is accepted."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def norm_event_type(c: str | Column) -> Column:
    """Event type trimmed and lower-cased, so ``PAGE_VIEW `` counts as ``page_view``."""
    return F.lower(F.trim(_col(c)))
