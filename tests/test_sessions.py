"""Bucketed sessionization equals a brute-force per-user scan, busy users and bucket edges included."""

from __future__ import annotations

import datetime as dt
import random

from shoplake.operators.sessions import sessionize


def brute_force(events, gap=dt.timedelta(minutes=30)):
    out = {}
    by_user = {}
    for u, eid, t in events:
        by_user.setdefault(u, []).append((t, eid))
    for u, evs in by_user.items():
        evs.sort()
        index, start, prev = 0, None, None
        for t, eid in evs:
            if prev is None or t - prev > gap:
                index, start = index + 1, t
            out[(u, eid)] = (start, index)
            prev = t
    return out


def _events(seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    events = []
    n = 0
    for user, count in (("hot", 600), ("a", 40), ("b", 25), ("c", 1)):
        t = base + dt.timedelta(minutes=rnd.randint(0, 50))
        for _ in range(count):
            step = rnd.choice([0, 1, 5, 29, 30, 31, 59, 60, 61, 120, 400])
            t = t + dt.timedelta(minutes=step, microseconds=rnd.choice([0, 0, 1]))
            n += 1
            events.append((user, f"e{n}", t))
    # exactly 30 minutes across an hour boundary, and equal times
    events += [("d", "d1", base.replace(hour=5, minute=45)), ("d", "d2", base.replace(hour=6, minute=15)),
               ("d", "d3", base.replace(hour=6, minute=15)), ("d", "d4", base.replace(hour=6, minute=45, microsecond=1))]
    return events


def test_matches_brute_force(spark):
    for seed in (1, 2, 3):
        events = _events(seed)
        df = spark.createDataFrame(events, "user_id string, event_id string, event_time timestamp_ntz")
        got = {(r.user_id, r.event_id): (r.session_start, r.session_index) for r in sessionize(df).collect()}
        assert got == brute_force(events)


def test_minute_buckets_give_the_same_sessions(spark):
    events = _events(7)
    df = spark.createDataFrame(events, "user_id string, event_id string, event_time timestamp_ntz")
    got = {(r.user_id, r.event_id): (r.session_start, r.session_index) for r in sessionize(df, bucket="minute").collect()}
    assert got == brute_force(events)
