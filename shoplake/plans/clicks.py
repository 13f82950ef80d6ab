"""Clean click events for behavioural analytics.

Events come from both layouts (JSON Lines rows and elements of valid JSON-array
files). ``event_time`` reads the timestamp text as wall-clock time, dropping a
trailing ``Z`` or offset without shifting; records without a readable time are
left out of the analytics (they are reported by the quarantine jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.parsing import click_time, norm_event_type
from shoplake.sources.feeds import click_records

# Fields whose equality makes two click records repeats of one another.
REPEAT_FIELDS = ("event_id", "user_id", "event_type", "timestamp", "device")


def timed_events(click_events: DataFrame, click_payloads: DataFrame) -> DataFrame:
    """Records of both layouts with a readable ``event_time``; repeats kept."""
    records = click_records(click_events, click_payloads)
    return records.withColumn("event_time", click_time("timestamp")).where(F.col("event_time").isNotNull())


def distinct_events(click_events: DataFrame, click_payloads: DataFrame, normalize_type: bool = False) -> DataFrame:
    """Timed events with repeats counted once (equal id, user, type, time text and device).

    With ``normalize_type`` the event type is trimmed and lower-cased before the
    comparison. Deduplication is a hash aggregate with a map-side step.
    """
    ev = timed_events(click_events, click_payloads)
    if normalize_type:
        ev = ev.withColumn("event_type", norm_event_type("event_type"))
    return ev.dropDuplicates(list(REPEAT_FIELDS))


def identified_events(click_events: DataFrame, click_payloads: DataFrame) -> DataFrame:
    """Distinct timed events of identified users, event type normalised."""
    ev = distinct_events(click_events, click_payloads, normalize_type=True)
    return ev.where(F.col("user_id").isNotNull())
