"""Column expressions shared by every layer: lenient parsers, hashed keys, calendar parts."""

from shoplake.functions.calendar import calendar_parts, monday_of
from shoplake.functions.keys import date_id, surrogate_key
from shoplake.functions.parsing import (
    click_time,
    norm_event_type,
    order_time,
    rate_date,
    rate_decimal,
    valid_click_time_text,
    valid_order_time_text,
)

__all__ = [
    "calendar_parts",
    "click_time",
    "date_id",
    "monday_of",
    "norm_event_type",
    "order_time",
    "rate_date",
    "rate_decimal",
    "surrogate_key",
    "valid_click_time_text",
    "valid_order_time_text",
]
