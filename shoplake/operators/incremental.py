"""Incremental load semantics: high-water marks, upserts, appends and insert-if-absent.

A load run reads only folders whose ``event_date`` is strictly later than the
greatest ``event_date`` already in its target (the high-water mark); an empty or
missing target counts as a first run and loads everything. Late folders, at or
below the mark when they land, are therefore never loaded by these runs.

:func:`replay_runs` evaluates that rule for a whole landing history at once. One
run happens per landing day ``L`` and sees every file landed by ``L``. By
induction, the mark after run ``L`` equals the greatest ``event_date`` among rows
landed on or before ``L``, so the mark before run ``L`` is a running maximum over
landing days and each row is loaded exactly when its ``event_date`` exceeds the
mark before its own landing day. The per-day marks are one small aggregate
(bounded by the number of landing days), joined back by broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def high_water_mark(target: DataFrame | None, col: str = "event_date") -> dt.date | None:
    """Greatest value of ``col`` in the target; None for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(col).alias("m")).first()["m"]


def above_mark(batch: DataFrame, mark, col: str = "event_date") -> DataFrame:
    """Rows strictly later than the mark; all rows when there is no mark (first run)."""
    if mark is None:
        return batch
    return batch.where(F.col(col) > F.lit(mark))


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in the batch and insert the rest; never delete.

    The batch must already hold one row per key. Rows with a NULL key part never
    match, so they are all kept on both sides.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys).where(_no_null(keys)).distinct()
    return target.join(batch_keys, list(keys), "left_anti").unionByName(batch)


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add the batch rows with no deduplication."""
    return batch if target is None else target.unionByName(batch)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows whose key is not yet present; the existing row always wins.

    Of batch rows that share a key, one is inserted. Rows with a NULL key part
    match nothing and are all inserted.
    """
    batch = batch.where(_no_null(keys)).dropDuplicates(list(keys)).unionByName(batch.where(~_no_null(keys)))
    if target is None:
        return batch
    return target.unionByName(batch.join(target.select(*keys), list(keys), "left_anti"))


def _no_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def landing_day(col: str = "landed_at") -> Column:
    """The day a file arrived, which names the load run that first sees it."""
    return F.to_date(F.col(col))


def run_marks(rows: DataFrame, landed_col: str = "landed_at", event_col: str = "event_date") -> DataFrame:
    """Per landing day: ``mark_before`` and ``mark_after`` of the high-water-mark rule.

    One row per landing day present in ``rows``; the window runs over that small
    aggregate only.
    """
    per_day = rows.groupBy(landing_day(landed_col).alias("landing_day")).agg(
        F.max(event_col).alias("_day_max")
    )
    w = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_day_max").over(w)
    return per_day.select(
        "landing_day",
        before.alias("mark_before"),
        F.greatest(F.coalesce(before, F.col("_day_max")), F.col("_day_max")).alias("mark_after"),
    )


def collect_marks(marks: DataFrame) -> DataFrame:
    """The per-landing-day marks as a small literal table, computed once.

    The schedule has one row per landing day, so it is bounded by the calendar,
    not by the data; collecting it proves its size and avoids recomputing the
    aggregate in every join that uses it.
    """
    rows = marks.select("landing_day", "mark_before", "mark_after").collect()
    return marks.sparkSession.createDataFrame(rows, "landing_day date, mark_before date, mark_after date")


def replay_runs(
    rows: DataFrame,
    landed_col: str = "landed_at",
    event_col: str = "event_date",
    marks: DataFrame | None = None,
) -> DataFrame:
    """Tag every row with its landing day, the mark before that run and whether it loads.

    Adds ``landing_day``, ``mark_before`` and ``loaded``. Pass ``marks`` to use
    marks computed over other rows (for example both click layouts together).
    """
    if marks is None:
        marks = run_marks(rows, landed_col, event_col)
    schedule = F.broadcast(collect_marks(marks).select("landing_day", "mark_before"))
    tagged = rows.withColumn("landing_day", landing_day(landed_col))
    joined = tagged.join(schedule, "landing_day", "left")
    loaded = F.col("mark_before").isNull() | (F.col(event_col) > F.col("mark_before"))
    return joined.withColumn("loaded", loaded)
