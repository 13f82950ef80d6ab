"""Models: k-means recovers planted groups, the forecast recovers a planted trend, propensity beats chance held out."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake.jobs import models


def test_segments_recover_planted_groups(spark):
    # made-up customers in four clearly different behaviour groups
    rnd = random.Random(3)
    rows = []
    groups = [(1, 20.0, 2), (30, 3000.0, 5), (2, 40.0, 400), (60, 9000.0, 900)]
    for g, (orders, revenue, clicks) in enumerate(groups):
        for i in range(40):
            jitter = 1 + rnd.uniform(-0.1, 0.1)
            rows.append((f"{g}-{i}", int(orders * jitter) or 1, revenue * jitter, int(clicks * jitter), 5))
    df = spark.createDataFrame(rows, "customer_id string, orders bigint, revenue_usd double, click_events bigint, active_days bigint")
    df = df.withColumn("avg_order_usd", F.col("revenue_usd") / F.col("orders"))
    out = models.segment_customers(df, k=4).collect()
    assert len(out) == len(rows)
    by_group = {}
    for r in out:
        by_group.setdefault(r.customer_id.split("-")[0], set()).add(r.segment)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 4


def test_forecast_recovers_trend_and_weekday_effect(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for d in range(70):
        day = start + dt.timedelta(days=d)
        effect = 50.0 if day.weekday() == 5 else -10.0 if day.weekday() == 0 else 0.0
        rows.append(("EUR", day, 100.0 + 2.0 * d + effect))
    daily = spark.createDataFrame(rows, "currency string, day date, revenue_usd double")
    out = {r.day: r.forecast_usd for r in models.forecast_revenue(daily, 14).collect()}
    assert len(out) == 14
    # the weekday effects are not centred, so the fitted line absorbs their mean; check the shape instead
    days = sorted(out)
    diffs = [out[b] - out[a] for a, b in zip(days, days[1:])]
    plain = [d for a, b, d in zip(days, days[1:], diffs) if a.weekday() not in (0, 5) and b.weekday() not in (0, 5)]
    assert all(abs(d - 2.0) < 0.5 for d in plain)
    saturday = [d for d in days if d.weekday() == 5][0]
    friday = saturday - dt.timedelta(days=1)
    assert out[saturday] - out[friday] > 40


def test_propensity_beats_chance_on_held_out_sessions(spark, small_root):
    sessions = models.session_features(spark, small_root)
    _, scored, auc = models.train_propensity(sessions, dt.date(2024, 3, 1))
    assert scored.where("split = 'test'").count() > 100
    assert auc > 0.6


def test_features_are_computed_once(spark, tiny_root, capsys):
    for job, step in ((models.checkout_propensity_model, "Window"), (models.customer_segments_kmeans, "Join")):
        job(spark, tiny_root).explain()
        assert step not in capsys.readouterr().out
