"""Inactivity-gap sessionization that stays balanced when one user is very busy.

A plain ``Window.partitionBy(user).orderBy(time)`` puts every event of a user in
one task, so a crawler holding a large share of all clicks would serialize the
job. Here events are partitioned by ``(user, time bucket)`` instead:

1. per bucket, the latest event time of the user's previous non-empty bucket is
   found from a per-bucket aggregate (one row per user and active bucket);
2. within a bucket, each event is compared with the event before it (or with
   that carried time for the bucket's first event) to flag session starts;
3. per bucket, starts are counted and the last start kept; running sums over the
   bucket aggregate give each bucket the number of earlier sessions and the start
   of the session still open when it begins;
4. each event then gets its session index and start time from those offsets and
   a running count within its bucket.

Only the small per-bucket aggregates are windowed per user. Range frames make
events with equal times share one session whatever their order among ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MINUTES = 30
DEFAULT_BUCKET = "hour"


def sessionize(
    events: DataFrame,
    user_col: str = "user_id",
    time_col: str = "event_time",
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``session_start`` (time of the session's first event) and ``session_index`` (1, 2, ... per user).

    A new session starts at a user's first event and whenever the gap to the
    previous event exceeds ``gap_minutes``; a gap of exactly ``gap_minutes`` stays
    in the session. Rows need a non-null user and time.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    t = F.col(time_col)
    ev = events.withColumn("_bucket", F.date_trunc(bucket, t).cast("timestamp_ntz"))
    keys = [user_col, "_bucket"]

    # 1. latest time of the previous active bucket, per (user, bucket)
    per_bucket = ev.groupBy(*keys).agg(F.max(t).alias("_bmax"))
    by_user = Window.partitionBy(user_col).orderBy("_bucket")
    prev_max = per_bucket.select(*keys, F.lag("_bmax").over(by_user).alias("_prev_bucket_max"))

    # 2. session starts within each bucket
    in_bucket = Window.partitionBy(*keys).orderBy(t)
    flagged = ev.join(prev_max, keys).withColumn(
        "_prev", F.coalesce(F.lag(t).over(in_bucket), F.col("_prev_bucket_max"))
    )
    flagged = flagged.withColumn(
        "_is_start", F.col("_prev").isNull() | (t > F.col("_prev") + gap)
    ).drop("_prev", "_prev_bucket_max")

    # 3. offsets carried from earlier buckets
    starts = flagged.groupBy(*keys).agg(
        F.sum(F.col("_is_start").cast("int")).alias("_n_starts"),
        F.max(F.when(F.col("_is_start"), t)).alias("_last_start"),
    )
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(
        *keys,
        F.coalesce(F.sum("_n_starts").over(before), F.lit(0)).alias("_starts_before"),
        F.max("_last_start").over(before).alias("_open_start"),
    )

    # 4. per event index and start
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = flagged.join(offsets, keys).select(
        *[c for c in events.columns],
        F.coalesce(F.max(F.when(F.col("_is_start"), t)).over(upto), F.col("_open_start")).alias(
            "session_start"
        ),
        (F.col("_starts_before") + F.sum(F.col("_is_start").cast("int")).over(upto))
        .cast("int")
        .alias("session_index"),
    )
    return out
