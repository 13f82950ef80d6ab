"""The daily chain on stored tables: a worked three-day history, replay equality, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.jobs import gold
from shoplake.operators.quality import quality_report
from shoplake.plans import history
from shoplake.plans.catch_up import refreshed
from shoplake.plans.refresh import LOADS, SILVER_TABLES, RawFeeds, daily_refresh, load_tables, refresh_history, stored_tables
from shoplake.plans.revenue import star_revenue_by_day
from shoplake.plans.storage import Warehouse, upsert_partitioned
from shoplake.sources.tables import feeds
from tests import golden
from tests.conftest import data_dir


def _profiles(dim):
    out = {}
    for r in dim.collect():
        out.setdefault(r["customer_profile"], set()).add(r["customer_id"])
    return out


def _usd(tables):
    rows = star_revenue_by_day(tables["fact_orders"], tables["dim_exchange_rates"]).collect()
    return {r["date_id"]: (r["revenue_usd"], r["unconverted_count"]) for r in rows}


def test_golden_three_days(spark):
    raw = RawFeeds.from_landing(*golden.landing_tables(spark))
    wh = tempfile.mkdtemp(prefix="wh-golden-")
    expected_rows = {
        1: dict(silver_orders=2, silver_clickstream=2, silver_exchange_rate=2, dim_exchange_rates=2),
        2: dict(silver_orders=4, silver_clickstream=3, silver_exchange_rate=4, dim_exchange_rates=4),
        3: dict(silver_orders=5, silver_clickstream=5, silver_exchange_rate=5, dim_exchange_rates=6),
    }
    expected_profiles = {
        1: {"both_systems": {"2"}, "core_system_only": {"1"}, "clickstream_only": {"3"}},
        2: {"both_systems": {"1", "2"}, "core_system_only": {"4"}, "clickstream_only": {"3"}},
        3: {"both_systems": {"1", "2", "4"}, "core_system_only": {"5"}, "clickstream_only": {"3", None}},
    }
    for n, day in enumerate([golden.D1, golden.D2, golden.D3], start=1):
        report = daily_refresh(spark, raw, wh, day + dt.timedelta(days=1))
        tables = stored_tables(Warehouse(spark, wh))
        for name, rows in expected_rows[n].items():
            assert tables[name].count() == rows, (n, name)
        assert tables["fact_orders"].count() == expected_rows[n]["silver_orders"]
        assert tables["fact_clickstream"].count() == expected_rows[n]["silver_clickstream"]
        assert _profiles(tables["dim_customer"]) == expected_profiles[n]
        usd = _usd(tables)
        assert usd["2024-01-01"][0] == Decimal("20.00")
        if n >= 2:
            assert usd["2024-01-02"][0] == (Decimal("10.00") if n == 2 else Decimal("9.47"))
        unconverted = sum(v[1] for v in usd.values())
        assert unconverted == {1: 0, 2: 1, 3: 2}[n]
        failed = {(r.table_name, r.column_name, r.check_name) for r in report.where("not passed").collect()}
        assert len(failed) == {1: 0, 2: 0, 3: 5}[n], failed
    assert failed == {
        ("dim_customer", "customer_id", "not_null"),
        ("dim_exchange_rates", "exchange_rate_to_usd", "not_null"),
        ("fact_clickstream", "event_id", "not_null"),
        ("dim_exchange_rates", "rate_sk", "unique"),
        ("fact_orders", "rate_sk", "relationships"),
    }


def test_golden_update_empties_old_partition(spark):
    raw = RawFeeds.from_landing(*golden.landing_tables(spark))
    wh = tempfile.mkdtemp(prefix="wh-move-")
    daily_refresh(spark, raw, wh, dt.date(2024, 1, 2))
    daily_refresh(spark, raw, wh, dt.date(2024, 1, 3))
    silver = Warehouse(spark, wh).read("silver_orders")
    o1 = silver.where("order_id = 'o1'").collect()
    assert len(o1) == 1 and o1[0]["status"] == "Shipped" and o1[0]["event_date"] == golden.D2
    # day 1 still holds o2, so it was rewritten rather than emptied
    assert silver.where(F.col("event_date") == golden.D1).count() == 1


def test_repeat_and_restart_change_nothing(spark):
    raw = RawFeeds.from_landing(*golden.landing_tables(spark))
    straight = tempfile.mkdtemp(prefix="wh-straight-")
    for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)):
        daily_refresh(spark, raw, straight, day)
    stopped = tempfile.mkdtemp(prefix="wh-stopped-")
    daily_refresh(spark, raw, stopped, dt.date(2024, 1, 2))
    # a run stopped after its silver loads, then started again with the same date
    load_tables(Warehouse(spark, stopped), raw.landed_by(dt.date(2024, 1, 3)), SILVER_TABLES)
    daily_refresh(spark, raw, stopped, dt.date(2024, 1, 3))
    daily_refresh(spark, raw, stopped, dt.date(2024, 1, 4))
    daily_refresh(spark, raw, stopped, dt.date(2024, 1, 4))
    _assert_same_tables(spark, straight, stopped)


def _assert_same_tables(spark, one, other):
    a, b = stored_tables(Warehouse(spark, one)), stored_tables(Warehouse(spark, other))
    assert set(a) == set(b)
    for name in a:
        cols = a[name].columns
        assert a[name].exceptAll(b[name].select(*cols)).count() == 0, name
        assert b[name].select(*cols).exceptAll(a[name]).count() == 0, name


def test_a_run_stopped_inside_any_write_leaves_the_old_version(spark, monkeypatch):
    raw, day = RawFeeds.from_landing(*golden.landing_tables(spark)), dt.date(2024, 1, 3)
    straight, cut = (tempfile.mkdtemp(prefix="wh-cut-") for _ in range(2))
    for root in (straight, cut):
        daily_refresh(spark, raw, root, dt.date(2024, 1, 2))
    daily_refresh(spark, raw, straight, day)
    publish, tables = Warehouse._publish, Warehouse(spark, cut)
    for table in [n for n in LOADS if n != "dim_date"]:

        def stop(self, name, *rest):
            if name == table:
                raise InterruptedError
            publish(self, name, *rest)

        before = sorted(map(str, tables.read(table).collect()))
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "_publish", stop)
            with pytest.raises(InterruptedError):
                daily_refresh(spark, raw, cut, day)
        assert sorted(map(str, tables.read(table).collect())) == before
    daily_refresh(spark, raw, cut, day)
    _assert_same_tables(spark, straight, cut)


def test_a_table_read_earlier_keeps_its_version(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-version-"))
    wh.rebuild("orders", spark.sql("SELECT 'o1' AS order_id, DATE'2024-01-01' AS event_date"), "event_date")
    old = wh.read("orders")
    upsert_partitioned(wh, "orders", spark.sql("SELECT 'o1' AS order_id, DATE'2024-01-02' AS event_date"), ["order_id"])
    assert [r.event_date for r in old.collect()] == [golden.D1]
    assert [r.event_date for r in wh.read("orders").collect()] == [golden.D2]


def test_every_run_keeps_one_set_of_results(spark):
    raw, root = RawFeeds.from_landing(*golden.landing_tables(spark)), tempfile.mkdtemp(prefix="wh-results-")
    for day in (2, 3, 3):
        daily_refresh(spark, raw, root, dt.date(2024, 1, day))
    kept = Warehouse(spark, root).read("quality_results").groupBy("landing_day").count()
    assert {tuple(r) for r in kept.collect()} == {(dt.date(2024, 1, 2), 18), (dt.date(2024, 1, 3), 18)}


def test_rebuild_leaves_no_old_partition(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-rebuild-"))
    for day in ("2024-01-01", "2024-01-02"):
        wh.rebuild("orders", spark.sql(f"SELECT 'o1' AS order_id, DATE'{day}' AS event_date"), "event_date")
    assert [tuple(r) for r in wh.read("orders").collect()] == [("o1", golden.D2)]


def test_upsert_keeps_other_rows_without_a_date(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-null-"))
    schema = "order_id string, status string, event_date date"
    upsert_partitioned(wh, "orders", spark.createDataFrame([("o1", "a", None), ("o2", "a", None)], schema), ["order_id"])
    upsert_partitioned(wh, "orders", spark.createDataFrame([("o1", "b", golden.D1)], schema), ["order_id"])
    assert {tuple(r) for r in wh.read("orders").collect()} == {("o1", "b", golden.D1), ("o2", "a", None)}
    upsert_partitioned(wh, "orders", spark.createDataFrame([("o2", "b", golden.D1)], schema), ["order_id"])
    assert {tuple(r) for r in wh.read("orders").collect()} == {("o1", "b", golden.D1), ("o2", "b", golden.D1)}


def test_empty_target_is_a_first_run(spark):
    raw = RawFeeds.from_landing(*golden.landing_tables(spark))
    wh = tempfile.mkdtemp(prefix="wh-empty-")
    w = Warehouse(spark, wh)
    nothing = spark.createDataFrame([], golden.ORDER_SCHEMA).select(
        "order_id", "customer_id", F.lit(None).cast("timestamp_ntz").alias("order_date"), "total_amount",
        "currency", "status", "payment_method", "event_date",
    )
    w.rebuild("silver_orders", nothing, "event_date")
    assert w.mark("silver_orders") is None
    load_tables(w, raw.landed_by(dt.date(2024, 1, 4)), SILVER_TABLES)
    assert w.read("silver_orders").count() == 5


def test_stored_runs_equal_replay_on_real_history(spark):
    root = os.path.join(data_dir(), "sf0.001")
    until = dt.date(2024, 1, 6)
    cut = F.to_date("landed_at") <= F.lit(until)
    of, ce, cp, rf = (t.where(cut) for t in feeds(spark, root, "order_feed", "click_events", "click_payloads", "rate_files"))
    wh = tempfile.mkdtemp(prefix="wh-real-")
    refresh_history(spark, RawFeeds.from_landing(of, ce, cp, rf), wh)
    stored = stored_tables(Warehouse(spark, wh))
    replayed = {
        "silver_orders": history.silver_orders_final(of),
        "silver_clickstream": history.silver_clickstream_final(ce, cp),
        "silver_exchange_rate": history.silver_rates_final(rf),
        "dim_customer": history.dim_customer_final(of, ce, cp),
        "dim_exchange_rates": history.dim_exchange_rates_final(rf),
        "fact_orders": history.fact_orders_final(of),
        "fact_clickstream": history.fact_clickstream_final(ce, cp),
    }
    for name, want in replayed.items():
        got = stored[name].select(*want.columns)
        assert got.count() == want.count() > 0, name
        assert got.exceptAll(want).count() == 0, name
        assert want.exceptAll(got).count() == 0, name
    assert quality_report(spark, stored).count() == 18


def test_stored_tables_caught_up_equal_full_replay(spark, tiny_root):
    stored = stored_tables(refreshed(spark, tiny_root, stop_after_silver=True))
    for name, want in gold.replayed_tables(spark, tiny_root).items():
        got = stored[name].select(*want.columns)
        assert got.count() == want.count(), name
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
