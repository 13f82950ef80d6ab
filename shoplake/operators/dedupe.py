"""Keep one row per key by an explicit preference order.

Implemented as ``groupBy(keys).agg(max_by(struct(row), struct(order)))``: a hash or
sort aggregate with a partial (map-side) step, so a busy key is combined within
each task before the shuffle instead of being sorted whole in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    tie_break_all: bool = True,
) -> DataFrame:
    """Per key, the row with the greatest ``order_by`` tuple; column order is kept.

    With ``tie_break_all`` the remaining columns extend the order so that the pick
    is deterministic even between rows that agree on ``order_by``. NULL keys form
    one group, as in ``GROUP BY``; callers that must keep NULL-key rows apart split
    them off first (see :func:`latest_per_key_keep_null`).
    """
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if tie_break_all:
        order = order + [F.col(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def latest_per_key_keep_null(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """As :func:`latest_per_key`, but rows with any NULL key part are all kept, since NULL never matches."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    keyed = df.where(~has_null)
    return latest_per_key(keyed, keys, order_by).unionByName(df.where(has_null))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Per key, the row with the smallest ``order_by`` tuple (remaining columns break ties)."""
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by] + [F.col(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)
